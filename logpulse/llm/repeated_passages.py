"""Removal of repeated passages with a distributed, sparse suffix array.

Of all suffixes of all texts, only those are kept that start at the smallest
hashed token (a run of ``TOKEN`` bytes) of some stretch of ``length`` bytes.
Two equal stretches choose the same token, so none is missed. The suffixes are
range-partitioned by their leading tokens with sampled splitters, each range is
sorted, and neighbours are compared. A frequent passage is spread over several
ranges, because the place of a suffix is part of its key.

A suffix stands for the stretches that chose it, mostly some 40 of them with
successive starts. If all their bytes equal an earlier suffix's, they are all
repeats. Where suffixes share the first token only, as at the ends of a
passage, or where a range ends, blocks of a few stretches are sorted and
compared in the same way, and then, where blocks share only their middle, the
single stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.common import cut_lineage, sample_at_most, unused_name

LENGTH = 100
TOKEN = 20
#: Bytes of a text that are hashed at a time; longer texts take several turns.
PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15 | 5
BYTE_VALUES = np.random.default_rng(23).integers(0, 2**64, 256, np.uint64)
#: Stands for what lies before and after a text.
OUTSIDE = np.uint64(0x2545F4914F6CDD1D)
PLACE_BITS = np.uint64((1 << 18) - 1)
#: Stretches in a block.
BLOCK = 8
#: Documents whose suffixes the splitters are taken from, about, and ranges for
#: each shuffle partition.
SAMPLED_DOCUMENTS = 3_000
RANGES = 8
#: Rows that a task hands on at a time, about.
TABLE_ROWS = 50_000


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 4096, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Hasher:
    """Hashes of any stretch of a piece of text, from running sums."""

    up, down = _powers(BASE), _powers(pow(BASE, -1, 2**64))

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29)) ^ (ends - starts).astype(np.uint64)


def suffixes(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Leading token, content, first and last start of the stretches, and place
    of every suffix that is kept."""
    data = np.frombuffer(text, np.uint8)
    found = []
    for offset in range(0, len(data) - length + 1, PIECE):
        piece = data[offset : offset + PIECE + length - 1]
        hasher = Hasher(BYTE_VALUES[piece])
        at = np.arange(len(piece) - TOKEN + 1)
        tokens = hasher.of(at, at + TOKEN)
        lowest, width = (tokens & ~PLACE_BITS) | at.astype(np.uint64), 1
        choices = length - TOKEN + 1
        while width < choices:
            step = min(width, choices - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        chosen = (lowest & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.append(first[1:], len(chosen)) - 1
        place = chosen[first]
        found.append((tokens[place], hasher.of(first, last + length), first + offset, last + offset, place + offset))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def find_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges (``first``, ``end``) of a text
    that are covered by stretches of ``length`` bytes that also start earlier:
    in a document with a smaller id, or further ahead in the same one.

    Spans may overlap and reach a few bytes over the ends of the text. Documents
    without any are left out, as are those without an id. Rows that repeat id
    and text count as one document. ``length`` is less than 60,000.
    """
    texts = documents.where(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("text"))

    def of_texts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        held, doc_ids, counts = [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            held.append(suffixes(text, length))
            doc_ids.append(doc_id)
            counts.append(len(held[-1][0]))
            if sum(counts) > TABLE_ROWS or len(held) == 500:
                yield _rows(np.repeat(doc_ids, counts), *map(np.concatenate, zip(*held)))
                held, doc_ids, counts = [], [], []
        if held:
            yield _rows(np.repeat(doc_ids, counts), *map(np.concatenate, zip(*held)))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                for own in places:
                    start, end = own["first"] - BLOCK, own["last"] + length + BLOCK
                    part = text[max(start, 0) : end]
                    found.append((doc_id, own["at"], own["first"], own["last"], len(text), part))
            yield pd.DataFrame(found, columns=["doc_id", "at", "first", "last", "size", "part"])

    whole = _compare(texts, of_texts)
    places = whole.where("NOT repeated").select("doc_id", F.struct("at", "first", "last").alias("place"))
    places = places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    near = f"doc_id {kind}, at int, first int, last int, size int, part binary"
    near = cut_lineage(texts.join(places, "doc_id").mapInPandas(surroundings, near))
    blocks = _compare(near, lambda batch: _in_pieces(batch, _block_rows, length))
    unsure = blocks.where("NOT repeated").groupBy("doc_id", "at").agg(F.collect_set("first").alias("blocks"))
    single = _compare(near.join(unsure, ["doc_id", "at"]), lambda batch: _in_pieces(batch, _single_rows, length))
    # At the ends of the ranges, one row per range and end is left to compare.
    earliest = F.min(F.struct("doc_id", "first")).over(Window.partitionBy("token", "content"))
    ends = single.where("NOT repeated").withColumn("earliest", earliest)
    ends = ends.where(F.struct("doc_id", "first") != F.col("earliest")).drop("earliest")
    repeats = whole.where("repeated").union(blocks.where("repeated")).union(single.where("repeated")).union(ends)
    span = F.struct("first", (F.col("last") + length).alias("end"))
    return repeats.groupBy("doc_id").agg(F.collect_set(span).alias("spans"))


def _rows(doc_id, token, content, first, last, at) -> pd.DataFrame:
    token, content = token.view(np.int64), content.view(np.int64)
    return pd.DataFrame({"token": token, "content": content, "doc_id": doc_id, "first": first, "last": last, "at": at})


def _in_pieces(batch: pd.DataFrame, rows_of, length: int) -> Iterator[pd.DataFrame]:
    """Hash the surroundings of many suffixes at once, each padded to its full width."""
    held, size = [], 0
    for row in batch.itertuples(index=False):
        width = row.last - row.first + length + 2 * BLOCK
        if held and size + width > PIECE:
            yield rows_of(held, length)
            held, size = [], 0
        held.append((size, row))
        size += width
    if held:
        yield rows_of(held, length)


def _hasher(held: list, length: int) -> Hasher:
    values = []
    for _, row in held:
        before = max(0, BLOCK - row.first)
        after = row.last - row.first + length + 2 * BLOCK - before - len(row.part)
        own = BYTE_VALUES[np.frombuffer(row.part, np.uint8)]
        values += [np.full(before, OUTSIDE), own, np.full(after, OUTSIDE)] if before or after else [own]
    return Hasher(np.concatenate(values))


def _block_rows(held: list, length: int) -> pd.DataFrame:
    """Blocks are counted from the suffix's place, so that equal surroundings
    are cut alike. Their token is what all stretches of the block share."""
    starts = [np.arange(row.first - (row.first - row.at) % BLOCK, row.last + 1, BLOCK) for _, row in held]
    counts = [len(own) for own in starts]
    first = np.concatenate(starts)
    shift = np.repeat([offset - row.first + BLOCK for offset, row in held], counts)
    own, hasher = first + shift, _hasher(held, length)
    doc_id, at = (np.repeat([getattr(row, name) for _, row in held], counts) for name in ("doc_id", "at"))
    token, content = hasher.of(own + BLOCK - 1, own + length), hasher.of(own, own + length + BLOCK - 1)
    return _rows(doc_id, token, content, first, first + BLOCK - 1, at)


def _single_rows(held: list, length: int) -> pd.DataFrame:
    starts = [(np.array(row.blocks)[:, None] + np.arange(BLOCK)).ravel() for _, row in held]
    starts = [own[(own >= 0) & (own <= row.size - length)] for own, (_, row) in zip(starts, held)]
    counts = [len(own) for own in starts]
    first = np.concatenate(starts)
    own = first + np.repeat([offset - row.first + BLOCK for offset, row in held], counts)
    hasher = _hasher(held, length)
    doc_id, at = (np.repeat([getattr(row, name) for _, row in held], counts) for name in ("doc_id", "at"))
    return _rows(doc_id, hasher.of(own, own + length), hasher.of(own, own + TOKEN), first, first, at)


def _compare(source: DataFrame, rows_of) -> DataFrame:
    """Sort the rows that ``rows_of`` makes of each batch by token, content and
    place. Return those whose content is also earlier (``repeated``) and, as not
    repeated, the first of each content whose token has other contents or lies
    at the end of a range."""
    keys = ["token", "content", "doc_id", "first"]
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"token bigint, content bigint, doc_id {kind}, first int, last int, at int"

    def unplaced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from rows_of(batch)

    sampled = sample_at_most(source, SAMPLED_DOCUMENTS, F.col("doc_id")).mapInPandas(unplaced, columns)
    sampled = sampled.select(*keys).toPandas().sort_values(keys, ignore_index=True)
    ranges = RANGES * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = sampled.iloc[np.linspace(0, len(sampled) - 1, min(ranges, len(sampled))).astype(int)]
    tokens = splitters["token"].to_numpy(np.int64)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in unplaced(batches):
            token = rows["token"].to_numpy()
            place = np.searchsorted(tokens, token, "right")
            frequent = np.flatnonzero(place != np.searchsorted(tokens, token, "left"))
            if len(frequent):
                # Splitters share these tokens, so the rest of the key decides.
                both = pd.concat([splitters, rows.iloc[frequent][keys]], ignore_index=True)
                order = both.sort_values(keys).index.to_numpy()
                passed, own = np.cumsum(order < len(splitters)), order >= len(splitters)
                place[frequent[order[own] - len(splitters)]] = passed[own]
            yield _packed(rows).assign(range=place)

    packed = f"token bigint, content bigint, doc_id {kind}, where bigint"
    rows = source.mapInPandas(placed, f"{packed}, range int").repartition("range")
    rows = rows.sortWithinPartitions("range", "token", "content", "doc_id", "where")
    return cut_lineage(rows.mapInPandas(_neighbours, f"{packed}, repeated boolean").select(*_unpacked(), "repeated"))


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """``first`` and the distances to ``last`` and ``at`` in one number, which takes
    half the bytes in the exchange and sorts by ``first``."""
    first = rows["first"].astype("int64")
    where = first * (1 << 32) + (rows["last"] - first) * (1 << 16) + (rows["at"] - first + BLOCK)
    return rows[["token", "content", "doc_id"]].assign(where=where)


def _unpacked() -> list[Column]:
    first, part = F.shiftright("where", 32), F.lit(0xFFFF)
    last = first + F.shiftright("where", 16).bitwiseAND(part)
    at = first + F.col("where").bitwiseAND(part) - BLOCK
    places = (place.cast("int").alias(name) for name, place in (("first", first), ("last", last), ("at", at)))
    return [F.col("token"), F.col("content"), F.col("doc_id"), *places]


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    run_first = group_first = None  # first rows of the current content and token
    waiting = False  # whether group_first is still to be returned
    for batch in batches:
        if not len(batch):
            continue
        held = 0 if run_first is None else 2
        if held:
            batch = pd.concat([group_first, run_first, batch], ignore_index=True)
        token, content, part = (batch[name].to_numpy() for name in ("token", "content", "range"))
        new_part = np.append(True, part[1:] != part[:-1])
        new_group = new_part | np.append(True, token[1:] != token[:-1])
        new_run = new_group | np.append(True, content[1:] != content[:-1])
        order = np.arange(len(batch))
        of_run = np.maximum.accumulate(np.where(new_run, order, 0))
        of_group = np.maximum.accumulate(np.where(new_group, order, 0))
        doc_id, first = batch["doc_id"].to_numpy(), batch["where"].to_numpy() >> 32
        repeated = (doc_id != doc_id[of_run]) | (first != first[of_run])
        unsure = new_run & ~new_group
        unsure[of_group[unsure]] = True
        unsure[new_part] = True
        unsure[of_group[np.flatnonzero(new_part[1:])]] = True
        if held:
            repeated[:2] = unsure[1] = False
            unsure[0] = waiting
        yield batch[repeated | unsure].drop(columns="range").assign(repeated=repeated[repeated | unsure])
        last = of_group[-1]
        waiting = not unsure[last] and (waiting or last >= held)
        group_first, run_first = batch.iloc[[last]], batch.iloc[[of_run[-1]]]
    if waiting:
        yield group_first.drop(columns="range").assign(repeated=False)


def merged(spans, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, within a text of ``size`` bytes."""
    out: list[tuple[int, int]] = []
    spans = spans if spans is not None else ()
    for first, end in sorted((max(span["first"], 0), min(span["end"], size)) for span in spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def digest(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of
    the bytes that stay, ``kept_sha256``. A null text counts as empty."""

    def measure(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            text = text or b""
            own = merged(own, len(text))
            removed = sum(end - first for first, end in own)
            rows.append((len(text), removed, len(own), hashlib.sha256(without(text, own)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"
    measured = F.pandas_udf(measure, kind).asNondeterministic()(F.col("text").cast("binary"), "spans")
    found = documents.select("doc_id", "text").join(find_repeats(documents, length), "doc_id", "left")
    return found.select("doc_id", measured.alias("digest")).select("doc_id", "digest.*")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut from ``text``, without those of
    which nothing but white space is left. A character that is cut in two goes."""

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        texts = texts.map(lambda text: text or b"", na_action=None)
        return texts.combine(spans, lambda text, own: without(text, merged(own, len(text))).decode(errors="ignore"))

    spans, rest = unused_name(documents, "spans"), unused_name(documents, "rest")
    found = documents.join(find_repeats(documents, length).withColumnRenamed("spans", spans), "doc_id", "left")
    left = F.pandas_udf(cut, "string").asNondeterministic()(F.col("text").cast("binary"), spans)
    found = found.withColumn(rest, F.when(F.col(spans).isNotNull(), left))
    found = found.where(F.col(spans).isNull() | F.col(rest).rlike(r"[^ \s]"))
    return found.withColumn("text", F.coalesce(rest, "text")).select(*documents.columns)
