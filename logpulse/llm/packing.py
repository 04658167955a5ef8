"""Packing documents into token sequences that keep the mixture of sources.

Every source is a queue of documents. In each round of a deficit round-robin a
queue is credited with its share of one sequence, in fractions of a token, and
hands out as many whole tokens as its credit covers; the rest of the credit is
carried on. So every sequence holds every source in its target share, give or
take a few tokens, until a queue runs dry.

What a queue has handed out after any number of rounds follows from its share
and its length alone. Tasks therefore place their documents independently: the
credit a queue carries into a task's first round is computed, not handed over.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.common import in_slices
from logpulse.sources.workspace import read_back

#: Tokens of one sequence.
LENGTH = 2048
#: Id that ends every document.
END_ID = 1
#: More queues than this are refused: their totals are kept by every task.
MAX_QUEUES = 10_000
#: Credit is counted in parts of a token: 2 to this power.
CREDIT_BITS = 16
#: How byte-level vocabularies of this kind split text into words.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Runs of white space too long for the pattern above. Like there, a run leaves its
#: last character to the word that follows.
LONG_SPACE = re.compile(f"({SPACE}{{5000,}}(?={SPACE}|\\Z))")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and their ids from a byte-level BPE file of ``tokenizers``.

    Ids must rise in the order in which words were merged, as they do in trained
    vocabularies. Such files write every byte as one visible character: itself if
    it has one, else the next character from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    words = content["model"]["vocab"].items()
    return {bytes(byte_of[c] for c in word): number for word, number in words if word not in special}


class Encoder:
    """Text to the ids that ``tokenizers`` gives for the same vocabulary, in a
    quarter of the time."""

    def __init__(self, vocabulary: Mapping[bytes, int]):
        make = lambda pattern: tiktoken.Encoding(
            "byte-level", pat_str=pattern, mergeable_ranks=dict(vocabulary), special_tokens={}
        )
        self.text, self.one_word = make(WORDS), make(r"(?s).+")

    def __call__(self, text: str) -> list[int]:
        ids = []
        for n, part in enumerate(LONG_SPACE.split(text)):
            ids += (self.one_word if n % 2 else self.text).encode_ordinary(part)
        return ids


class Rounds:
    """Where every token of every queue goes, given the queues' lengths and weights."""

    def __init__(self, totals: list[int], weights: list[float], length: int = LENGTH):
        self.length = length
        self.totals = np.array(totals, np.int64)
        shares = np.array(weights, float) / (sum(weights) or 1)
        self.credit = np.maximum(np.rint(shares * length * 2**CREDIT_BITS), 1).astype(np.int64)
        self.last = -(-(self.totals << CREDIT_BITS) // self.credit)
        size = int(self.totals.sum())
        self.full, rest = divmod(size, length)
        # What is left at the end fills sequences whose lengths are powers of two.
        sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.tail = self.full * length + np.cumsum([0, *sizes])

    def handed_out(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that every queue (columns) has handed out before each round."""
        return np.minimum(self.totals, np.minimum(rounds[:, None], self.last) * self.credit >> CREDIT_BITS)

    def place(self, queue: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut runs of tokens, each at place ``first`` of its queue, into pieces:
        the run of each piece, its start in the run, length, sequence and offset."""
        credit = self.credit[queue]
        round_of = lambda at: -(-((at + 1) << CREDIT_BITS) // credit) - 1
        low, high = round_of(first), round_of(first + size - 1)
        run, step = _repeat(high - low + 1)
        rounds, own = low[run] + step, queue[run]
        known, at = np.unique(rounds, return_inverse=True)
        before, mine, after = (np.empty(len(run), np.int64) for _ in range(3))
        order = np.argsort(at, kind="stable")
        block = max(1, 2**20 // len(self.totals))
        for start in range(0, len(known), block):
            now, then = self.handed_out(known[start : start + block]), self.handed_out(known[start : start + block] + 1)
            # Earlier queues have had their turn in this round, the others have not.
            ahead = np.cumsum(then, 1) - then + np.cumsum(now[:, ::-1], 1)[:, ::-1]
            a, b = np.searchsorted(at[order], [start, start + block])
            here = order[a:b]
            place = at[here] - start, own[here]
            before[here], mine[here], after[here] = ahead[place], now[place], then[place]
        begin, end = np.maximum(first[run], mine), np.minimum((first + size)[run], after)
        position = before + begin - mine
        return self._cut(run, begin - first[run], end - begin, position)

    def _cut(self, run, start, size, position) -> tuple[np.ndarray, ...]:
        """Cut pieces where a sequence ends."""
        low, high = self._sequence(position), self._sequence(position + size - 1)
        piece, step = _repeat(high - low + 1)
        sequence = low[piece] + step
        begin = np.maximum(position[piece], self._begin(sequence))
        end = np.minimum((position + size)[piece], self._begin(sequence + 1))
        return run[piece], start[piece] + begin - position[piece], end - begin, sequence, begin - self._begin(sequence)

    def _sequence(self, position: np.ndarray) -> np.ndarray:
        late = self.full + np.searchsorted(self.tail, position, "right") - 1
        return np.where(position < self.tail[0], position // self.length, late)

    def _begin(self, sequence: np.ndarray) -> np.ndarray:
        late = self.tail[np.clip(sequence - self.full, 0, len(self.tail) - 1)]
        return np.where(sequence < self.full, sequence * self.length, late)


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, with a number from 0 within it."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def pack(
    documents: DataFrame,
    vocabulary: str,
    weights: Mapping[str | None, float] | None = None,
    length: int = LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``vocabulary`` is the path
    of a byte-level BPE file. Returns one row per piece of a document: ``doc_id,
    source, start, length, doc_tokens, sequence_id, offset`` and ``ids``, the piece's
    token ids as little-endian unsigned 32-bit numbers.

    ``weights`` gives the sources' target shares of a sequence; a source without one
    has the smallest weight given. A source that runs dry leaves its place to the
    others, so with weights far from what the table holds, the last sequences lack
    some sources. Without weights, each source has its share of all tokens, and the
    mixture stays the same to the end. All sequences are full, except that the
    last ones have lengths that are powers of two.

    A null text counts as empty and has the end id only. Rows without a source form
    a source of their own. Rows that repeat are packed as often as they occur. An
    empty table gives no pieces.
    """
    spark = documents.sparkSession
    tokens = read_back(tokenize(documents, read_vocabulary(vocabulary), end_id), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Read back from files, whose size tells Spark whether to broadcast them.
    parts = read_back(parts.withColumn("ahead", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "token-counts")
    totals = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).limit(MAX_QUEUES + 1).collect()
    if len(totals) > MAX_QUEUES:
        raise ValueError(f"more than {MAX_QUEUES} sources: give documents a coarser source column")
    found = {row["source"]: row["tokens"] for row in totals}
    names = sorted(found, key=lambda name: (name is not None, name or ""))
    wanted = found if weights is None else {name: weights.get(name, min(weights.values())) for name in names}
    rounds = Rounds([found[name] for name in names], [wanted[name] for name in names], length)
    ahead = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), "ahead")
    placed = tokens.join(ahead, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    placed = placed.select("doc_id", "source", (F.col("ahead") + F.col("before")).alias("first"), "ids")
    schema = T.StructType(
        [
            placed.schema["doc_id"],
            placed.schema["source"],
            *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return placed.mapInArrow(_pieces(rounds, {name: n for n, name in enumerate(names)}), schema)


def tokenize(documents: DataFrame, vocabulary: Mapping[bytes, int], end_id: int = END_ID) -> DataFrame:
    """The ids of every document with its source, the task that read it (``part``)
    and the number of tokens of its source that this task read before it."""
    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("source", T.StringType()),
            T.StructField("part", T.LongType()),
            T.StructField("before", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, read, part = Encoder(vocabulary), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                before, ids = [], []
                for source, text in zip(rows["source"].to_pylist(), in_slices(rows["text"], 16)):
                    own = np.array([*encode(text or ""), end_id], "<u4")
                    before.append(read[source])
                    read[source] += len(own)
                    ids.append(own.tobytes())
                counted = [[part] * len(ids), before, [len(own) // 4 for own in ids]]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["source"], *map(pa.array, counted), pa.array(ids, pa.binary())], schema.names
                )

    return documents.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(run, schema)


def _pieces(rounds: Rounds, queues: dict[str | None, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                rows = batch.slice(begin, 1024)
                ids = rows["ids"].to_pylist()
                size = np.array([len(own) // 4 for own in ids], np.int64)
                queue = np.array([queues[name] for name in rows["source"].to_pylist()])
                run, start, length, sequence, offset = rounds.place(queue, rows["first"].to_numpy(), size)
                cut = [ids[n][4 * a : 4 * (a + k)] for n, a, k in zip(run.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(run)),
                        rows["source"].take(pa.array(run)),
                        *map(pa.array, (start, length, size[run], sequence, offset)),
                        pa.array(cut, pa.binary()),
                    ],
                    ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return run


def sequences(pieces: DataFrame) -> DataFrame:
    """Training sequences from the pieces of :func:`pack`: ``sequence_id``, ``length``
    and ``ids``, all token ids in order. A sequence holds few pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
