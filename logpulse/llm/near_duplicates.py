"""Near-duplicate groups by a chosen-path set similarity join.

Documents are sets of word shingles. Equal sets are one from the start. Of the
rest, only signatures of minwise tokens take part in the search: every tree
sends a document down a path of selected minwise tokens, and documents at the
same node are candidates. Small nodes are compared exhaustively; large ones
link what resembles a pivot and branch along further tokens for the rest, chosen
by the node itself. Independent trees are repeated so often that a pair at the
threshold meets in one with a probability above 0.99999.

Candidates are then confirmed on their full shingle sets. Each candidate group
is compared in blocks of bounded size. Blocks of a large group share some pivot
documents that tie them together, and whatever the pivots do not tie to the
bulk of the group is compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import cut_lineage, gather
from logpulse.llm.connected import Groups, connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Minwise tokens in a signature, one byte each; trees, and tokens on the path
#: to a tree's first nodes (trees x path = signature: trees are independent).
SIGNATURE = 96
TREES = 24
PATH = 4
#: Largest node that is compared exhaustively; further levels below a larger
#: one, branches at each, and tokens on each branch.
NODE_ROWS = 64
LEVELS = 2
BRANCHES = 2
BRANCH_TOKENS = 2
#: Share of equal tokens from which a pair is a candidate. Pairs at the
#: similarity of 0.8 hardly ever fall below it.
CANDIDATE_SHARE = 0.6
#: In a large node, sets this close to its pivot are not followed further: by the
#: triangle inequality all their partners resemble the pivot enough to be linked.
CLOSE_SHARE = 0.8
PIVOT_SHARE = 0.5
#: Documents that are confirmed together, and pivots per large group.
BLOCK_ROWS = 128
PIVOTS = 4
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``size`` words, A-Z lower-cased;
    a shorter text is one run."""
    words = text.lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = hashes[: len(words) - size + 1].copy()
    for step in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[step : len(words) - size + 1 + step]
    return np.unique((runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))


def signature(tokens: np.ndarray) -> bytes:
    lowest = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(tokens), 2048):
        values = np.multiply.outer(MULTIPLIERS, tokens[start : start + 2048])
        lowest = np.minimum(lowest, values.min(axis=1))
    return ((lowest >> np.uint64(20)) & np.uint64(255)).astype(np.uint8).tobytes()


def find_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that a
    chain of links reaches) and ``kept`` (whether that is the document's own).

    Two documents are linked when their sets' intersection is at least
    ``similarity_percent`` of the union. A text that is null or has no words is
    linked with nothing. Rows that repeat an id count as one document if their
    texts are alike; a null id is never linked.
    """
    sketched = cut_lineage(_sketch(documents, shingle_words))
    sets = sketched.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
    sets = gather(sets.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    groups = connected_components(_candidates(sets.select("id", "signature")))
    links = _confirm(documents, groups, shingle_words, similarity_percent)
    roots = connected_components(links)
    members = sets.select("content", "id").join(roots, "id", "left")
    members = members.select("content", F.coalesce("root", "id").alias("component_id"))
    return (
        sketched.drop("signature")
        .join(members, "content", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents without all but the one with the smallest id of each group."""
    groups = find_groups(documents.select("doc_id", "text"), **options)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def _sketch(documents: DataFrame, shingle_words: int) -> DataFrame:
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tokens = shingles(text, shingle_words)
            content = xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
            rows.append((len(tokens), content, signature(tokens) if len(tokens) else None))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "signature"])

    kind = "struct<n_shingles: bigint, content: binary, signature: binary>"
    sketched = F.pandas_udf(sketch, kind).asNondeterministic()(F.col("text").cast("binary"))
    return documents.select("doc_id", sketched.alias("sketch")).select("doc_id", "sketch.*")


def _candidates(sets: DataFrame) -> DataFrame:
    """Links between sets that share a node and look alike, never more of them
    than rows in the node."""
    paths = [
        F.xxhash64(F.lit(tree), F.substring("signature", 1 + tree * PATH, PATH)) for tree in range(TREES)
    ]
    nodes = sets.select("id", F.explode(F.array(*paths)).alias("node"))
    links = None
    for level in range(LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("rows"), F.min("id").alias("first")).where("rows > 1")
        sizes = cut_lineage(sizes)
        small = nodes.join(sizes.where(f"rows <= {NODE_ROWS}"), "node").select("id", "node")
        alike = _compare(small.join(sets, "id"))
        links = alike if links is None else links.union(alike)
        pivots = sizes.where(f"rows > {NODE_ROWS}")
        if pivots.isEmpty():
            return links
        pivots = pivots.join(sets.select(F.col("id").alias("first"), F.col("signature").alias("pivot")), "first")
        share = F.pandas_udf(_equal_share, "double").asNondeterministic()("signature", "pivot")
        large = nodes.join(pivots, "node").join(sets, "id").withColumn("share", share)
        followed = F.when(F.col("share") < CLOSE_SHARE, F.col("signature")).alias("signature")
        large = gather(large.select("id", "node", "first", "share", followed))
        links = links.union(large.where(f"share >= {PIVOT_SHARE}").select(F.col("id").alias("a"), F.col("first").alias("b")))
        large = large.where(f"share < {CLOSE_SHARE}")
        if level < LEVELS:
            branches = []
            for branch in range(BRANCHES):
                at = F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(SIGNATURE - BRANCH_TOKENS + 1)).cast("int") + 1
                tokens = F.substring(F.col("signature"), at, F.lit(BRANCH_TOKENS))
                branches.append(F.xxhash64("node", F.lit(branch), tokens))
            nodes = large.select("id", F.explode(F.array(*branches)).alias("node"))
    # Sets that agree on so many tokens are alike or will be told apart on confirmation.
    return links.union(large.select(F.col("id").alias("a"), F.col("first").alias("b")))


def _equal_share(one: pd.Series, other: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(column), np.uint8).reshape(len(one), -1) for column in (one, other))
    return pd.Series((left == right).mean(axis=1))


def _compare(members: DataFrame) -> DataFrame:
    """Compare the signatures of all pairs within each (small) node."""

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, ids = rows["node"].to_numpy(), rows["id"].to_numpy()
        tokens = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        groups, step = Groups(len(rows)), 1
        while (near := np.flatnonzero(nodes[step:] == nodes[:-step])).size:
            alike = (tokens[near] == tokens[near + step]).mean(axis=1) >= CANDIDATE_SHARE
            for one in near[alike].tolist():
                groups.join(one, one + step)
            step += 1
        roots = np.array([groups.root(at) for at in range(len(rows))], int)
        moved = roots != np.arange(len(rows))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]}).drop_duplicates()

    return _by_group(members, ["node"], links_of)


def _by_group(rows: DataFrame, keys: list[str], links_of) -> DataFrame:
    """Bring the rows of each group together, and get links from runs of whole groups."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = (batch[keys] != batch[keys].iloc[-1]).any(axis=1).to_numpy()
            rest = batch[~whole].reset_index(drop=True)
            if whole.any():
                yield links_of(batch[whole].reset_index(drop=True))
        if rest is not None:
            yield links_of(rest)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition(*keys).sortWithinPartitions(*keys, "id").mapInPandas(run, f"a {kind}, b {kind}")


def _confirm(documents: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between members of candidate groups whose full sets are similar."""
    members = groups.union(groups.select("root", "root").distinct())
    pivots = [F.min(F.struct(F.xxhash64("id", F.lit(n)), "id"))["id"].alias(f"pivot{n}") for n in range(PIVOTS)]
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), *pivots)
    members = cut_lineage(
        members.join(sizes.select("root", "blocks"), "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    ties = sizes.where("blocks > 1").select(
        "root", "blocks", F.explode(F.array_distinct(F.array(*(f"pivot{n}" for n in range(PIVOTS))))).alias("id")
    )
    plan = members.select("root", "block", "id").union(ties.select("root", every_block, "id")).distinct()
    links = cut_lineage(_confirm_blocks(documents, plan, shingle_words, percent))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # What the pivots left apart from the largest part of its group meets every block.
    parts = large.join(connected_components(links).withColumnRenamed("root", "part"), "id", "left")
    parts = cut_lineage(parts.withColumn("part", F.coalesce("part", "id")))
    bulk = parts.groupBy("root", "part").count().groupBy("root").agg(F.max(F.struct("count", "part"))["part"].alias("bulk"))
    apart = cut_lineage(parts.join(bulk, "root").where("part != bulk").select("root", "blocks", "id"))
    if apart.isEmpty():
        return links
    portions = apart.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("portions"))
    apart = apart.join(portions, "root").withColumn("portion", F.pmod(F.xxhash64("id", F.lit(1)), "portions"))
    every_portion = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("portions") - 1)).alias("portion")
    meeting = F.struct("block", "portion").alias("block")
    plan = (
        apart.select("root", every_block, "portion", "id").select("root", meeting, "id")
        .union(large.join(portions, "root").select("root", "block", every_portion, "id").select("root", meeting, "id"))
        .distinct()
        .withColumn("block", F.xxhash64("block"))
    )
    return links.union(_confirm_blocks(documents, plan, shingle_words, percent))


def _confirm_blocks(documents: DataFrame, plan: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare full sets within each block of ``plan`` (``root``, ``block``,
    ``id``), skipping pairs that are tied already."""

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["root", "block"], sort=False):
            ids = block["id"].to_numpy()
            sets = [shingles(text, shingle_words) for text in block["text"]]
            groups = Groups(len(ids))
            for one in range(1, len(ids)):
                for other in range(one):
                    small, large = sorted((len(sets[one]), len(sets[other])))
                    if 100 * small < percent * large or groups.root(one) == groups.root(other):
                        continue
                    common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                    if 100 * common >= percent * (small + large - common):
                        groups.join(one, other)
            found += [(ids[at], ids[groups.root(at)]) for at in range(len(ids)) if groups.root(at) != at]
        return pd.DataFrame(found, columns=["a", "b"], dtype=rows["id"].dtype)

    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    return _by_group(plan.join(texts, "id"), ["root", "block"], links_of)
