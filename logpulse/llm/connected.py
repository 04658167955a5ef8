"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import gather

#: Links that a task joins into trees at a time.
LINKS_AT_ONCE = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``id``, ``root`` for every id that is linked to a smaller one, with
    the smallest id it can reach; ``links`` has columns ``a`` and ``b``.

    Every task first hangs the ids of its own links onto the smallest that these
    reach. Turns then join what tasks found apart: each hangs the neighbours of
    every id onto the smallest of them, first the larger neighbours, then the
    smaller ones, until every id hangs directly on the end of its chain. Turns
    grow with the logarithm of the longest chain. Minima are combined before
    rows are exchanged, so an id with very many links is no bottleneck.
    """
    hung = _hang(links.where("a != b").select(F.col("a").alias("id"), F.col("b").alias("root")))
    while not _is_flat(hung):
        both = hung.union(hung.select("root", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("low"))
        larger = both.where("root > id").join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        larger = larger.distinct()
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "id").where("root != low").select(F.col("root").alias("id"), "low")
        hung = _hang(smaller.union(lowest).distinct().withColumnRenamed("low", "root"))
    return hung


def _hang(links: DataFrame) -> DataFrame:
    """The links of each partition as trees of depth one."""

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= LINKS_AT_ONCE:
                yield tree_of(held)
                held, rows = [], 0
        if rows:
            yield tree_of(held)

    def tree_of(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        ids, places = np.unique(np.concatenate([rows["id"], rows["root"]]), return_inverse=True)
        groups = Groups(len(ids))
        for one, other in zip(places[: len(rows)].tolist(), places[len(rows) :].tolist()):
            groups.join(one, other)
        roots = np.array([groups.root(at) for at in range(len(ids))], int)
        moved = roots != np.arange(len(ids))
        return pd.DataFrame({"id": ids[moved], "root": ids[roots[moved]]})

    return gather(gather(links).mapInPandas(trees, links.schema))


def _is_flat(hung: DataFrame) -> bool:
    """Whether every id hangs once, and on one that doesn't hang itself."""
    ends = hung.select("id", F.lit(1).alias("hangs")).union(hung.select("root", F.lit(0)).distinct())
    counts = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("rows"))
    return counts.where("hangs > 1 OR hangs = 1 AND rows > 1").isEmpty()


class Groups:
    """Union-find over the row numbers of one small group."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, at: int) -> int:
        while self.parent[at] != at:
            self.parent[at] = at = self.parent[self.parent[at]]
        return at

    def join(self, one: int, other: int) -> None:
        one, other = sorted((self.root(one), self.root(other)))
        self.parent[other] = one
