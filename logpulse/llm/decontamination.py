"""Benchmark decontamination: find and remove test passages in training text.

The word windows of all benchmark items form a hash set that is sent to every
executor. Documents are scanned where they lie, without a shuffle.

Words are runs of digits, letters a-z after lower-casing A-Z, and all
characters outside ASCII; everything else separates words. An item shorter
than a window is one window of its own; an item without words has none.

A benchmark larger than ``MAX_INDEX_CHARS`` is scanned in several parts, each
with a hash set of bounded size, so no broadcast grows with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import in_slices, unused_name

WINDOW = 10
MAX_INDEX_CHARS = 20_000_000
OVERLAP_TYPE = (
    "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMALISED = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
    for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(NORMALISED).split() if text else []


class WindowSet:
    """The windows of some benchmark items, found by hash and then compared."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.owners: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = words_of(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)
            size = min(width, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                window = ids[start : start + size].tobytes()
                self.owners.setdefault(size, {}).setdefault(window, set()).update([item] if item else [])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged runs (first word, last word) that lie in a window, and the items."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        runs, items = [], set()
        for size, owners in self.owners.items():
            if len(words) < size:
                continue
            for start in np.flatnonzero(known[size:] - known[:-size] == size).tolist():
                owner = owners.get(ids[start : start + size].tobytes())
                if owner is not None:
                    runs.append((start, start + size - 1))
                    items |= owner
        merged: list[tuple[int, int]] = []
        for first, last in sorted(runs):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return merged, items


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, column: str = "overlap"
) -> DataFrame:
    """Add ``overlap``, or ``column``: the number of words of ``text``, the runs of words
    that occur in a window of the benchmark, and the ids of its items, as text.

    ``benchmark`` has ``item_id`` and ``text``. A text that is null or has no
    words has no runs. Rows that repeat in either table are treated alike, and
    items that share an id count as one. Words of an item without an id are
    hit, but no id is reported for it. An empty benchmark hits nothing; words
    are counted all the same.
    """
    out = documents.withColumn(
        column,
        F.struct(
            F.lit(0).cast("bigint").alias("n_words"),
            F.array().cast("array<struct<first: int, last: int>>").alias("spans"),
            F.array().cast("array<string>").alias("items"),
        ),
    )
    for part in _parts(benchmark):
        out = out.withColumn(column, _scan(WindowSet(part, width))(F.col("text").cast("binary"), column))
    return out


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, remove: str = "documents"
) -> DataFrame:
    """Drop every document that holds a benchmark window or, with
    ``remove="spans"``, cut the hit words out of its text and keep the rest. All
    columns stay, whatever their names."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    column = unused_name(documents, "overlap")
    found, spans = find_overlap(documents, benchmark, width, column), F.col(f"{column}.spans")
    if remove == "documents":
        return found.where(F.size(spans) == 0).select(*documents.columns)
    text = F.when(F.size(spans) == 0, F.col("text")).otherwise(
        F.pandas_udf(cut_spans, "string")(F.col("text").cast("binary"), spans)
    )
    return found.withColumn("text", text).select(*documents.columns)


def cut_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    return text.combine(spans, _cut)


def _cut(text: bytes | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return None if text is None else text.decode()
    at = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for span in spans:
        kept.append(text[end : at[span["first"]][0]])
        end = at[span["last"]][1]
    return b"".join([*kept, text[end:]]).decode()


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The items, in lists whose texts stay below ``MAX_INDEX_CHARS`` bytes or
    are a single item."""
    part, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        text = bytes(text) if text is not None else None
        if part and size + len(text or b"") > MAX_INDEX_CHARS:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text or b"")
    yield part


def _scan(index: WindowSet):
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(in_slices(texts), in_slices(before)):
            words = words_of(text)
            runs, items = index.find(words)
            if earlier["spans"]:
                marked = np.zeros(len(words) + 2, bool)
                for first, last in [*runs, *((s["first"], s["last"]) for s in earlier["spans"])]:
                    marked[first + 1 : last + 2] = True
                edges = np.flatnonzero(marked[1:] != marked[:-1]).tolist()
                runs = [(a, b - 1) for a, b in zip(edges[::2], edges[1::2])]
            rows.append(
                {
                    "n_words": len(words),
                    "spans": [{"first": a, "last": b} for a, b in runs],
                    "items": sorted({*items, *earlier["items"]}),
                }
            )
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(
            rows,
            pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]),
        )

    return F.arrow_udf(scan, OVERLAP_TYPE).asNondeterministic()
