"""Manifest of a dataset as a Merkle tree, with a proof for every row.

The rows of each group are leaves in a fixed order. Every 16 consecutive nodes
are hashed into one until one is left: the group's root. The roots of all groups
form the root of the dataset in the same way. A row's proof lists the nodes beside
its path to the root, so a single row can be checked against the root alone.

A node's place in its tree is written in digits of base 16. Within blocks of 4096
nodes, one digit after the other is grouped away, and each parent keeps its children
as nested structs. The blocks are the leaves of the next, far smaller tree. On the
way back down, every block is grouped with the path above it and exploded again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.workspace import read_back

#: Bits of one digit: every parent has up to 16 children.
BITS = 4
#: Digits that are grouped away within one block.
DIGITS = 3
#: Characters of a hash.
WIDTH = 64
PROOF = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The hash of a row: of ``-`` for each null, else of the value's length in
    bytes as text, a colon and the value."""
    values = (column.cast("string") for column in columns)
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def siblings(proof: Column) -> Column:
    """The hashes that a proof names, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def build(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Prove every row: its columns with ``subroot`` (of its group), ``root`` and
    ``proof``, an array of ``left`` and ``right`` siblings from the leaf up.

    ``rows`` has ``leaf``, the row's hash, the column ``group`` and those that order
    the leaves of a group; all its columns are returned, so keep texts out of it.
    An input column that is named like an added one is replaced.

    Groups are ordered by name; nulls form a group, which comes first, as do nulls
    in the order. Rows that are equal in ``order`` are ordered by their hash, so the
    root doesn't depend on how the table is stored. An empty table gives no rows.
    """
    row = F.struct(*(F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof")))
    leaves = rows.select(
        F.col(group).alias("tree"), F.struct(*order).alias("order"), F.col("leaf").alias("hash"), row.alias("item")
    )
    groups = _roll_up(_ranked(leaves))
    # The last blocks hold a whole tree each; their hashes are the leaves of the upper tree.
    name = F.struct("tree")
    subroots = groups[-1].select(F.lit(0).alias("tree"), name.alias("order"), "node.hash", name.alias("item"))
    upper = _roll_up(_ranked(subroots))
    path = F.struct(F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("node.hash").alias("root"))
    tops = _descend(upper, upper[-1].select("tree", "block", path.alias("path")))
    path = F.col("path").withField("subroot", F.col("hash"))
    nodes = _descend(groups, tops.select("item.tree", F.lit(0).cast("bigint").alias("block"), path.alias("path")))
    return nodes.select("item.*", "path.subroot", "path.root", "path.proof")


def _ranked(nodes: DataFrame) -> DataFrame:
    """Number every tree's nodes from 0 by ``order`` and ``hash`` and count them.

    Sorted ranges are numbered on their own; a range starts where those before it
    end. So a tree with most of the rows is spread over many tasks."""
    keys = ["tree", "order", "hash"]
    ranges = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = read_back(
        ranges.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "leaves"
    )
    parts = ranges.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("_tree"),
        F.col("part").alias("_part"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"),
    )
    # Read back from files, whose size tells Spark whether to broadcast them.
    parts = read_back(parts, "leaf-counts")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return ranges.join(parts, same).select("tree", "n", (F.col("at") + F.col("shift")).alias("rank"), "hash", "item")


def _roll_up(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these blocks and so on, until every tree is one block."""
    levels = []
    while not levels or not levels[-1].where(F.col("n") > 1 << BITS * DIGITS).isEmpty():
        if levels:
            size = F.shiftright(F.col("n") + (1 << BITS * DIGITS) - 1, BITS * DIGITS)
            nodes = levels[-1].select("tree", size.alias("n"), F.col("block").alias("rank"), "node.hash", F.lit(0).alias("item"))
        levels.append(read_back(_blocks(nodes), "tree-blocks"))
    return levels


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of a tree: ``node`` holds its hash and, nested, its nodes."""
    digit = lambda level: F.shiftright("rank", BITS * level).bitwiseAND((1 << BITS) - 1).cast("int").alias(f"digit{level}")
    rows = nodes.select(
        "tree",
        "n",
        F.shiftright("rank", BITS * DIGITS).alias("block"),
        *(digit(level) for level in range(DIGITS)),
        F.struct("hash", "item").alias("node"),
    ).repartition("tree", "block")
    for level in range(DIGITS):
        rest = [f"digit{higher}" for higher in range(level + 1, DIGITS)]
        child = F.struct(F.col(f"digit{level}").alias("digit"), "node.*")
        run = rows.groupBy("tree", "n", "block", *rest).agg(F.array_sort(F.collect_list(child)).alias("children"))
        # A tree that is down to one node isn't hashed any further.
        parent = F.when(F.col("n") > 1 << BITS * level, digest(_hashes())).otherwise(F.col("children")[0]["hash"])
        rows = run.select("tree", "n", "block", *rest, F.struct(parent.alias("hash"), "children").alias("node"))
    return rows


def _hashes() -> Column:
    return F.array_join("children.hash", "")


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest level with their paths."""
    for blocks in reversed(levels):
        nodes = _unroll(blocks, above)
        above = nodes.select("tree", F.col("rank").alias("block"), "path")
    return nodes


def _unroll(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of the blocks with their ``rank`` and ``path``; ``above`` has every block's own path."""
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
    rows = both.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("n", "node", "path")))
    rows = rows.select("tree", "n", F.col("block").alias("rank"), "path", "node.children")
    for level in reversed(range(DIGITS)):
        rows = rows.select("*", _hashes().alias("run"), F.posexplode("children").alias("at", "node"))
        left = F.substring("run", F.lit(1), F.col("at") * WIDTH)
        right = F.substring("run", (F.col("at") + 1) * WIDTH + 1, F.length("run"))
        longer = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("path.proof"))
        proof = F.when(F.col("n") > 1 << BITS * level, longer).otherwise(F.col("path.proof"))
        rows = rows.select(
            "tree",
            "n",
            (F.shiftleft("rank", BITS) + F.col("at")).alias("rank"),
            F.col("path").withField("proof", proof).alias("path"),
            *(["node.children"] if level else ["node.hash", "node.item"]),
        )
    return rows
