"""Endpoint transitions within host visits, and PageRank over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.analytics import host_rows
from logpulse.sources.workspace import read_back

CHECKPOINT_STEPS = 10
LINKS_PER_TASK = 100_000
# Share of the pages that must go for another turn of passing over pages.
WORTH_PASSING = 0.2


def endpoint_transitions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Weighted edges between endpoints of consecutive rows in host visits;
    see :func:`transitions_from_rows`."""
    return transitions_from_rows(host_rows(requests.where(F.col("endpoint") != "")), gap_seconds)


def transitions_from_rows(host_counts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Weighted edges (src, dst, weight): consecutive rows of a host visit,
    rows ordered by time then endpoint, repeated rows giving self-edges.

    ``host_counts`` holds rows counted per (host, time, endpoint), as
    :func:`host_rows` returns them. Inside a bucket of ``gap_seconds`` all consecutive rows belong to one visit; across
    buckets only the last row of the previous bucket and the first row of
    the next can be consecutive, and they are when the gap allows it."""
    rows = host_counts.withColumn("bucket", F.floor(F.col("t") / gap_seconds))
    repeats = rows.where(F.col("n") > 1).select(
        F.col("endpoint").alias("src"), F.col("endpoint").alias("dst"), (F.col("n") - 1).alias("weight")
    )
    in_bucket = Window.partitionBy("host", "bucket").orderBy("t", "endpoint")
    inner = (
        rows.withColumn("prev", F.lag("endpoint").over(in_bucket))
        .where(F.col("prev").isNotNull())
        .select(F.col("prev").alias("src"), F.col("endpoint").alias("dst"), F.lit(1).cast("bigint").alias("weight"))
    )
    ends = rows.groupBy("host", "bucket").agg(
        F.min(F.struct("t", "endpoint")).alias("first"), F.max(F.struct("t", "endpoint")).alias("last")
    )
    chain = Window.partitionBy("host").orderBy("bucket")
    prev_last = F.lag("last").over(chain)
    across = (
        ends.select(prev_last.alias("p"), "first")
        .where(F.col("p").isNotNull() & (F.col("first.t") - F.col("p.t") <= gap_seconds))
        .select(F.col("p.endpoint").alias("src"), F.col("first.endpoint").alias("dst"), F.lit(1).cast("bigint").alias("weight"))
    )
    edges = repeats.unionByName(inner).unionByName(across)
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges``
    (``src, dst, weight``); dangling nodes spread their rank evenly.

    What dangling nodes spread reaches all nodes alike, so ranks are in proportion to
    the values v(b) = 1 + damping * sum of v(a) * share(a, b), and a node without links
    has the value 1. Most pages of a site have a single page before or after them. These
    are passed over first (:func:`_pass_over`), which leaves far fewer pages and links to
    iterate; their own values follow from those of the pages before them."""
    n = nodes.count()
    names = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    names = read_back(names.withColumn("id", F.monotonically_increasing_id()), "nodes")
    sources = names.select(F.col("node").alias("src"), F.col("id").alias("from"))
    targets = names.select(F.col("node").alias("dst"), F.col("id").alias("to"))
    links = edges.join(sources, "src").join(targets, "dst")
    links = read_back(links.select(F.col("from").alias("src"), F.col("to").alias("dst"), "weight"), "links")
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("out"))
    links = links.join(out_weight, "src").select("src", "dst", (damping * F.col("weight") / F.col("out")).alias("share"))
    pages, links = _own_links_apart(names.select("id", F.lit(1.0).alias("base"), F.lit(0.0).alias("own")), links)

    passed, count = [], names.count()
    while count:
        removed, into, pages, links = _pass_over(pages, links)
        passed.append((removed, into))
        before, count = count, pages.count()
        if before - count < before * WORTH_PASSING:
            break
    values = pages.select("id", F.lit(1.0).alias("value"))
    if count:
        # An error in one value adds at most 1 / (1 - damping) times as much to all of them.
        values = _settled_values(pages, links, tolerance * n * (1 - damping) ** 2, max_iterations)
    for removed, into in reversed(passed):
        got = into.join(values.withColumnRenamed("id", "src"), "src")
        got = got.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("value")).alias("got"))
        value = (F.col("base") + F.coalesce("got", F.lit(0.0))) / (1 - F.col("own"))
        values = read_back(values.union(removed.join(got, "id", "left").select("id", value)), "values")
    linked, total = values.agg(F.count("*"), F.sum("value")).first()
    total = n - linked + (total or 0.0)
    ranks = names.join(values, "id").select("node", "value")
    return nodes.join(ranks, "node", "left").select("node", (F.coalesce("value", F.lit(1.0)) / total).alias("rank"))


def _own_links_apart(pages: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move the shares of links from a page to itself to the column ``own`` of ``pages``."""
    links = read_back(links, "links")
    found = links.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"), "share")
    own = F.col("own") + F.coalesce("share", F.lit(0.0))
    pages = pages.join(found, "id", "left").select("id", "base", own.alias("own"))
    return read_back(pages, "pages"), links.where(F.col("src") != F.col("dst"))


def _pass_over(pages: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Take out pages with at most one link in or at most one link out, and link the
    pages before them directly to those after them, so that all others keep their values.

    ``pages`` are ``id, base, own`` and ``links`` are ``src, dst, share``: a page's value is
    (base + sum of share * value of src) / (1 - own). Returns the pages taken out, the links
    into them, and the other pages and their links, which are never more than before.
    Of two such pages that are linked, one stays."""
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")),
        )
    )
    degrees = links.select(ends.alias("end")).groupBy("end.id").agg(
        F.least(F.sum("end.out"), F.sum("end.into")).alias("links")
    )
    single = read_back(pages.join(degrees, "id", "left").where("links IS NULL OR links <= 1").drop("links"), "single")
    both = links.join(single.select(F.col("id").alias("src")), "src", "left_semi")
    both = both.join(single.select(F.col("id").alias("dst")), "dst", "left_semi")
    stays = F.when(F.xxhash64("src") < F.xxhash64("dst"), F.col("src")).otherwise(F.col("dst"))
    removed = read_back(single.join(both.select(stays.alias("id")), "id", "left_anti"), "removed")

    passing = removed.select(F.col("id").alias("src"), "base", (1 / (1 - F.col("own"))).alias("gain"))
    marked = links.join(passing, "src", "left")
    marked = marked.join(removed.select(F.col("id").alias("dst"), F.lit(True).alias("ends")), "dst", "left")
    marked = read_back(marked, "marked")
    into = marked.where("ends").select("src", "dst", "share")
    onward = marked.where("gain IS NOT NULL").withColumn("share", F.col("share") * F.col("gain"))
    direct = into.join(
        onward.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("share").alias("onward")), "dst"
    ).select("src", F.col("to").alias("dst"), (F.col("share") * F.col("onward")).alias("share"))
    kept = marked.where("ends IS NULL AND gain IS NULL").select("src", "dst", "share")
    brought = onward.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("base") * F.col("share")).alias("brought"))
    base = F.col("base") + F.coalesce("brought", F.lit(0.0))
    others = pages.join(removed, "id", "left_anti").join(brought, "id", "left").select("id", base.alias("base"), "own")
    merged = kept.union(direct).groupBy("src", "dst").agg(F.sum("share").alias("share"))
    return removed, into, *_own_links_apart(others, merged)


def _settled_values(pages: DataFrame, links: DataFrame, limit: float, max_iterations: int) -> DataFrame:
    """Values of ``pages`` (see :func:`_pass_over`), iterated as Spark jobs until all
    changes of a step together are at most ``limit``.

    Before each step all values are scaled alike, so that their sum fits the equations;
    without it the sum alone would take most of the steps. Links keep their place over all
    steps, partitioned by source. Values are checkpointed to the shared folder every
    :data:`CHECKPOINT_STEPS` steps, so plans stay small and a lost executor costs those steps."""
    none = F.lit(0.0)
    itself = pages.select("id", "id", none, "base", "own")
    links = links.select("src", "dst", "share", none.alias("base"), none.alias("own")).union(itself)
    links = links.repartition(max(1, links.count() // LINKS_PER_TASK), "src").persist()
    values, stored = pages.select("id", (F.col("base") / (1 - F.col("own"))).alias("value")), None
    for step in range(1, max_iterations + 1):
        sent = values.join(links, values["id"] == links["src"])
        new = sent.groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("value") * F.col("share")).alias("got"),
            F.sum("base").alias("base"),
            F.sum("own").alias("own"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("value"))).alias("old"),
        )
        new = new.checkpoint(eager=True) if step % CHECKPOINT_STEPS == 0 else new.persist()
        rest = 1 - F.col("own")
        scale = new.agg(F.sum("base") / F.sum(F.col("old") * rest - F.col("got"))).first()[0]
        value = (F.col("base") + scale * F.col("got")) / rest
        moved = new.agg(F.sum(F.abs(value - scale * F.col("old")))).first()[0]
        if stored:
            stored.unpersist()
        stored, values = new, new.select("id", value.alias("value"))
        if moved <= limit:
            values = read_back(values, "values")
            stored.unpersist()
            links.unpersist()
            return values
    raise RuntimeError(f"ranks still move after {max_iterations} iterations")


def endpoint_rank(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """PageRank of endpoints over visit transitions: ``endpoint, rank``."""
    return _rank(*_endpoint_graph(requests, gap_seconds))


def _endpoint_graph(requests: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    rows = host_rows(requests.where(F.col("endpoint") != ""))
    edges = read_back(transitions_from_rows(rows, gap_seconds), "transitions")
    return rows.select(F.col("endpoint").alias("node")).distinct(), edges


def _rank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return pagerank(nodes, edges).select(F.col("node").alias("endpoint"), "rank")


def top_ranked_endpoints(requests: DataFrame, k: int, gap_seconds: int = 1800) -> DataFrame:
    """The ``k`` endpoints with the highest rank and their in-degree, the number of
    endpoints from which visitors came: ``position, endpoint, rank, in_degree``.

    Ranks are compared to 8 decimals, so that the order doesn't hang on the last
    steps of the iteration; equal ones go by endpoint."""
    nodes, edges = _endpoint_graph(requests, gap_seconds)
    order = F.round("rank", 8).desc(), F.col("endpoint")
    # Only k rows are left to number and to join.
    top = _rank(nodes, edges).orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    degrees = edges.groupBy(F.col("dst").alias("endpoint")).agg(F.count("*").alias("in_degree"))
    found = F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree")
    return top.join(degrees, "endpoint", "left").select("position", "endpoint", "rank", found)
