"""Mixing sources to target weights.

Documents are the leaves' content in a tree, for example domain, language,
source. A token budget flows down the tree by the weights of the children. A
child that has too little text, even when repeated ``max_epochs`` times, is
used up, and its shortage goes to its siblings; only what a whole branch cannot
supply goes to the branch's own siblings.

Each leaf then yields its documents in a seeded order, whole epochs first, and
of the last epoch as many as the budget still covers. That place is found from
token sums per slice of the order, so no leaf is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.common import cut_lineage

MAX_EPOCHS = 4
#: Leaves a tree may have; their totals and shares are held by the Spark driver
#: and sent to every executor.
MAX_LEAVES = 100_000
#: Documents in one slice of a leaf's order, about.
SLICE_ROWS = 10_000

#: In a path of the weights: any name.
ANY = object()

Path = tuple[str | None | object, ...]


def share_out(budget: float, weights: list[float], supplies: list[float]) -> list[float]:
    """Split a budget by weights. What a child cannot supply is split again
    among the rest; children of weight 0 only serve when all others are used up."""
    given = [0.0] * len(weights)
    for group in ([i for i, w in enumerate(weights) if w > 0], [i for i, w in enumerate(weights) if w <= 0]):
        sizes = {i: weights[i] if weights[i] > 0 else supplies[i] for i in group if supplies[i] > 0}
        while sizes and budget > 0:
            unit = budget / sum(sizes.values())
            short = [i for i, size in sizes.items() if supplies[i] <= size * unit]
            for i in short or sizes:
                given[i] = supplies[i] if short else sizes[i] * unit
            budget -= sum(given[i] for i in short or sizes)
            sizes = {i: size for i, size in sizes.items() if i not in short} if short else {}
    return given


def weight_of(weights: dict[Path, float], path: Path) -> float | None:
    """The weight of the path itself or else of the first that fits with ``ANY``
    in it, where names near the root count before those below."""
    return next((weights[fit] for fit in product(*((name, ANY) for name in path)) if fit in weights), None)


def plan_leaves(tokens: dict[Path, int], weights: dict[Path, float], budget: float, max_epochs: int) -> dict[Path, float]:
    """Tokens to take from each leaf. Where no child of a node has a weight, the
    children weigh as many tokens as they hold."""

    def descend(node: Path, leaves: dict[Path, int], budget: float) -> dict[Path, float]:
        if node in leaves:
            return {node: budget}
        children: dict[Path, dict[Path, int]] = {}
        for leaf, size in leaves.items():
            children.setdefault(leaf[: len(node) + 1], {})[leaf] = size
        sums = [sum(below.values()) for below in children.values()]
        own = [weight_of(weights, child) for child in children]
        own = sums if all(weight is None for weight in own) else [weight or 0.0 for weight in own]
        parts = share_out(budget, own, [size * max_epochs for size in sums])
        return {k: v for (child, below), part in zip(children.items(), parts) for k, v in descend(child, below, part).items()}

    return descend((), tokens, budget) if tokens else {}


def token_count(text: str = "text") -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def mix(
    documents: DataFrame,
    levels: Sequence[str],
    weights: dict[Path, float],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The drawn rows of ``documents`` (``doc_id``, ``text`` and the columns
    ``levels`` from the root down), once per epoch they are drawn in, with
    ``n_tokens`` and ``epoch`` (from 1) added.

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to the
    weight among siblings; ``ANY`` in a path stands for every name without a
    weight of its own. ``budget`` is in tokens; by default as many as there
    are. A null level is a child like any other. Rows that share an id are drawn
    together. A leaf exceeds its part by less than one document.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_tokens", "epoch")
    leaf = F.array(*(F.col(level).cast("string") for level in levels))
    slim = cut_lineage(documents.select(leaf.alias("_leaf"), "doc_id", token_count().alias("n_tokens")))
    found = slim.groupBy("_leaf").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")).limit(MAX_LEAVES + 1)
    totals = {tuple(row["_leaf"]): (row["tokens"], row["rows"]) for row in found.collect()}
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves: group small sources before mixing")
    tokens = {path: size for path, (size, _) in totals.items()}
    parts = plan_leaves(tokens, weights, sum(tokens.values()) if budget is None else budget, max_epochs)
    plan = []
    for path, part in parts.items():
        whole = min(int(part // tokens[path]), max_epochs) if tokens[path] else int(part > 0 or budget is None)
        plan.append((list(path), whole, float(part - whole * tokens[path]), totals[path][1] // SLICE_ROWS + 1))
    schema = "_leaf array<string>, _whole int, _rest double, _slices bigint"
    shares = spark.createDataFrame(plan, schema)
    cuts = _last_epoch_ends(slim.join(F.broadcast(shares.where("_rest >= 1")), "_leaf"), seed)
    ends = {tuple(row["_leaf"]): (row["end"]["_place"], row["end"]["doc_id"]) for row in cuts.collect()}
    id_type = documents.schema["doc_id"].dataType.simpleString()
    shares = spark.createDataFrame(
        [(path, whole, *ends.get(tuple(path), (None, None))) for path, whole, *_ in plan],
        f"_leaf array<string>, _whole int, _end_place bigint, _end_id {id_type}",
    )
    last = F.col("_whole") + 1
    drawn_last = F.struct(_place(seed, last).alias("a"), F.col("doc_id").alias("b")) <= F.struct(
        F.col("_end_place").alias("a"), F.col("_end_id").alias("b")
    )
    epochs = F.when(F.col("_whole") > 0, F.sequence(F.lit(1), "_whole")).otherwise(F.array().cast("array<int>"))
    last_epoch = F.when(F.col("_end_place").isNotNull() & drawn_last, F.array(last)).otherwise(F.array().cast("array<int>"))
    return (
        documents.withColumn("_leaf", leaf)
        .join(F.broadcast(shares), "_leaf")
        .withColumn("n_tokens", token_count())
        .withColumn("epoch", F.explode(F.concat(epochs, last_epoch)))
        .select(*documents.columns, "n_tokens", "epoch")
    )


def _place(seed: int, epoch: Column) -> Column:
    """Where a document stands in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def _last_epoch_ends(rows: DataFrame, seed: int) -> DataFrame:
    """Per leaf the last document of its unfinished epoch."""
    place = _place(seed, F.col("_whole") + 1)
    part = F.floor((place.cast("double") / 2.0**64 + 0.5) * F.col("_slices"))
    rows = rows.select("_leaf", "_rest", "doc_id", "n_tokens", place.alias("_place"), part.alias("_slice"))
    in_order = Window.partitionBy("_leaf").orderBy("_slice")
    sums = rows.groupBy("_leaf", "_slice").agg(F.sum("n_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    edge = (
        sums.withColumn("_before", F.sum("_sum").over(in_order) - F.col("_sum"))
        .where("_before < _rest AND _rest <= _before + _sum")
        .select("_leaf", "_slice", "_before")
    )
    inside = Window.partitionBy("_leaf").orderBy("_place", "doc_id")
    return (
        rows.join(edge, ["_leaf", "_slice"])
        .withColumn("_sofar", F.col("_before") + F.sum("n_tokens").over(inside) - F.col("n_tokens"))
        .where("_sofar < _rest")
        .groupBy("_leaf")
        .agg(F.max(F.struct("_place", "doc_id")).alias("end"))
    )
