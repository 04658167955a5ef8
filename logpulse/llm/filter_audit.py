"""How filters interact: what each one removes, alone and after others.

For every part of a corpus (its languages, say) and every filter there is a posting
list: the sorted ids of the documents that fail. Ranges of ids are handled one by
one. In each range the lists of every set of filters are merged into their union,
galloping over runs of ids that only one list holds, and compared with the lists of
marked documents. Sizes of ranges add up, and those of all sets of filters say what
every filter removes at every place in every order.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import in_slices
from logpulse.sources.workspace import read_back

#: The id that stands for documents without one.
NO_ID = -(2**63)
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """The text filters that a text fails, as bits: fewer than 200 words (1), fewer
    than half of the words distinct (2), over 3% capitals (4), a symbol (8)."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * characters) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def find_failures(documents: DataFrame, part: str = "lang") -> DataFrame:
    """``part, doc_id, fails`` of every document: the bits of :func:`text_failures`,
    and 16 if a document with a smaller id has the same text.

    Nulls count as an empty text, an empty part and one id below all others. Rows
    that share part and id count as one document, which fails what any of them fails.
    """

    def judge(texts: pa.Array) -> pa.Array:
        rows = [(text_failures(text or b""), blake2b(text or b"", digest_size=16).digest()) for text in in_slices(texts)]
        fails, digests = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["fails", "digest"])

    judged = F.arrow_udf(judge, "fails int, digest binary").asNondeterministic()
    rows = documents.select(
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
        judged(F.col("text").cast("binary")).alias("judged"),
    )
    rows = read_back(rows.select("part", "doc_id", "judged.*"), "failures")
    # The first document of every text is looked up by its id: very frequent texts are no hot keys then.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    rows = rows.join(first, ["doc_id", "digest"], "left").withColumn("fails", F.col("fails").bitwiseOR(copy))
    return rows.groupBy("doc_id", "part").agg(F.bit_or("fails").alias("fails"))


def gallop(ids: Sequence[int], value: int, start: int) -> int:
    """The first place from ``start`` on whose id isn't below ``value``, in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < value:
        start, step = start + step, 2 * step
    return bisect_left(ids, value, start, min(start + step, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """Merge sorted lists of ids; an id in several lists is kept once."""
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if ids]
    heapq.heapify(heads)
    merged = []
    while len(heads) > 1:
        head, n, at = heads[0]
        # The next id that another list holds; up to there this one is alone.
        other = min(heads[1:3])[0]
        end = at + 1 if head == other else gallop(lists[n], other, at)
        if head != other:
            merged += lists[n][at:end]
        if end < len(lists[n]):
            heapq.heapreplace(heads, (lists[n][end], n, end))
        else:
            heapq.heappop(heads)
    for _, n, at in heads:
        merged += lists[n][at:]
    return merged


def difference_size(ids: Sequence[int], others: Sequence[int]) -> int:
    """How many of the sorted ``ids`` aren't among the sorted ``others``."""
    left, at = 0, 0
    for n, value in enumerate(ids):
        at = gallop(others, value, at)
        if at == len(others):
            return left + len(ids) - n
        left += others[at] != value
    return left


def union_sizes(failures: DataFrame, filters: str, marks: Sequence[str] = ()) -> DataFrame:
    """For every part and set of filters (as bits): ``documents``, all of the part,
    ``removed``, those that fail a filter of the set, and of these the number that
    has each of the ``marks``, which are boolean columns of ``failures``."""
    counts = ["documents", "removed", *marks]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            # Rows are sorted, so each part has a range of ids in the batch.
            for part, rows in batch.groupby("part", sort=False):
                ids = rows["doc_id"].tolist()
                postings = [rows["doc_id"][rows["fails"] & 1 << n > 0].tolist() for n in range(len(filters))]
                marked = [rows["doc_id"][rows[mark]].tolist() for mark in marks]
                for chosen in range(1 << len(filters)):
                    gone = union([own for n, own in enumerate(postings) if chosen >> n & 1])
                    hit = [len(own) - difference_size(own, gone) for own in marked]
                    found.append((part, chosen, len(ids), len(gone), *hit))
            yield pd.DataFrame(found, columns=["part", "filters", *counts])

    in_order = failures.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    sizes = in_order.mapInPandas(run, ", ".join(["part string, filters int", *(f"{name} long" for name in counts)]))
    return sizes.groupBy("part", "filters").agg(*(F.sum(name).alias(name) for name in counts))


def audit(failures: DataFrame, filters: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does at its place in every order of the filters.

    ``failures`` has one row per ``part`` and ``doc_id`` with ``fails``, whose bits
    stand for the letters of ``filters``, and the boolean columns ``marks``. Returns
    per ``part``, ``filter_order`` and ``step`` the documents ``kept`` after the step
    and ``removed`` by it, those that fail its filter but were removed before
    (``redundant``) or fail no other (``unique_fails``), the removed ones with each
    mark (``<mark>_lost``) and ``shapley``: what the filter removes, summed over all
    orders. All orders are listed, so give few filters. No rows give no result.
    """
    everything = (1 << len(filters)) - 1
    names = ["kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley"]

    def report(sizes: pd.DataFrame) -> pd.DataFrame:
        part, by_set = sizes["part"].iloc[0], sizes.set_index("filters")
        total = int(by_set["documents"].iloc[0])
        removed = by_set["removed"].to_dict()
        lost = [by_set[mark].to_dict() for mark in marks]
        shapley = defaultdict(int)
        for n in range(len(filters)):
            for before in (chosen for chosen in removed if not chosen >> n & 1):
                orders = factorial(before.bit_count()) * factorial(len(filters) - 1 - before.bit_count())
                shapley[n] += orders * (removed[before | 1 << n] - removed[before])
        rows = []
        for order in permutations(range(len(filters))):
            before = 0
            for step, n in enumerate(order, 1):
                after = before | 1 << n
                gone = removed[after] - removed[before]
                unique = removed[everything] - removed[everything & ~(1 << n)]
                hit = [own[after] - own[before] for own in lost]
                row = (total - removed[after], gone, removed[1 << n] - gone, unique, *hit, shapley[n])
                rows.append((part, "".join(filters[k] for k in order), step, *row))
                before = after
        return pd.DataFrame(rows, columns=["part", "filter_order", "step", *names])

    schema = ", ".join(["part string, filter_order string, step int", *(f"{name} long" for name in names)])
    # A group has one row per set of filters.
    return union_sizes(failures, filters, marks).groupBy("part").applyInPandas(report, schema)
