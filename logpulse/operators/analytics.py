"""Traffic analytics over the request table: sessions, audience growth,
size quantiles, heavy hitters, sampling and spike detection.

None of these gathers a whole host, weekday or endpoint into one task:
ordered work (sessions) runs per (host, time bucket) on distinct times,
quantiles work on counts per distinct value, and global totals are scalar
subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse import functions as LF
from logpulse.sources.workspace import checkpoint_root

_UNBOUNDED_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)


def host_rows(requests: DataFrame) -> DataFrame:
    """Rows with a non-empty host and a valid log time, counted per
    (host, timestamp, endpoint): ``host, endpoint, n`` and ``t``, the log
    time in seconds.

    The result is checkpointed to the shared folder. Jobs read it several
    times (distinct times, the session map, the join back); without the
    cut, the optimizer infers ``t IS NOT NULL`` from those joins and pushes
    it below the aggregation, converting every raw row's time once per
    branch. The checkpoint also bounds the lineage if executors are lost."""
    checkpoint_root(requests.sparkSession)
    rows = (
        requests.where((F.col("host") != "") & F.col("timestamp").isNotNull())
        .groupBy("host", "timestamp", "endpoint")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("t", LF.log_seconds("timestamp"))
        .where(F.col("t").isNotNull())
        .drop("timestamp")
    )
    return rows.checkpoint(eager=True)


def session_starts(rows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Map each (host, t) of :func:`host_rows` to the start time
    ``session_t`` (seconds) of its visit: a visit is a maximal run of a
    host's times in which each time is at most ``gap_seconds`` after the
    previous one.

    Works on distinct (host, t) pairs cut into buckets of ``gap_seconds``:
    a visit can continue only from the adjacent bucket, so each bucket is
    sessionized on its own (at most ``gap_seconds`` distinct times per
    window partition) and the buckets of a host are chained on a small
    per-bucket summary (one row per host and active bucket)."""
    times = rows.select("host", "t").distinct().withColumn("bucket", F.floor(F.col("t") / gap_seconds))
    in_bucket = Window.partitionBy("host", "bucket").orderBy("t")
    prev_t = F.lag("t").over(in_bucket)
    times = times.withColumn(
        "inner_start", F.when(prev_t.isNotNull() & (F.col("t") - prev_t > gap_seconds), F.col("t"))
    ).withColumn(
        "local_start", F.last("inner_start", ignorenulls=True).over(in_bucket.rowsBetween(*_UNBOUNDED_TO_CURRENT))
    )
    summary = times.groupBy("host", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("local_start").alias("last_inner")
    )
    chain = Window.partitionBy("host").orderBy("bucket")
    continues = F.coalesce(
        (F.lag("bucket").over(chain) == F.col("bucket") - 1)
        & (F.col("first_t") - F.lag("last_t").over(chain) <= gap_seconds),
        F.lit(False),
    )
    summary = summary.withColumn("continues", continues).withColumn(
        "anchor", F.coalesce("last_inner", F.when(~F.col("continues"), F.col("first_t")))
    )
    carried = F.last("anchor", ignorenulls=True).over(chain.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        "host", "bucket", F.when(F.col("continues"), carried).otherwise(F.col("first_t")).alias("bucket_start")
    )
    return times.join(summary, ["host", "bucket"]).select(
        "host", "t", F.coalesce("local_start", "bucket_start").alias("session_t")
    )


def host_sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per host visit: first and last log time, requests and
    distinct endpoints. Rows are collapsed per (host, time, endpoint) once;
    the session map is built from those and joined back on (host, time)."""
    rows = host_rows(requests)
    sessions = rows.join(session_starts(rows, gap_seconds), ["host", "t"])
    visits = sessions.groupBy("host", "session_t").agg(
        F.max("t").alias("last_t"),
        F.sum("n").alias("requests"),
        F.count_distinct("endpoint").alias("endpoints"),
    )
    return visits.select(
        "host",
        LF.seconds_text("session_t").alias("session_start"),
        LF.seconds_text("last_t").alias("session_end"),
        "requests",
        "endpoints",
    )


def new_hosts_per_day(requests: DataFrame) -> DataFrame:
    """Distinct non-empty hosts per log date and how many appear for the
    first time. The window runs on distinct (host, date) pairs, so a host's
    partition holds at most one row per date; dates are parsed after the
    pairs are collapsed."""
    pairs = (
        requests.where(F.col("host") != "")
        .select("host", F.substring("timestamp", 1, 10).alias("day"))
        .distinct()
        .select("host", LF.log_date("day").alias("log_date"))
    )
    first = F.min("log_date").over(Window.partitionBy("host"))
    return (
        pairs.withColumn("first_date", first)
        .groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.count(F.when(F.col("log_date") == F.col("first_date"), 1)).alias("new_hosts"),
        )
    )


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, percents: tuple[int, ...] = (50, 90, 99), shift: int = 16
) -> DataFrame:
    """Nearest-rank percentiles (x[ceil(p n / 100)]) of an integer column per
    group, exactly, without sorting a whole group in one task.

    Pass 1 counts values per (group, value >> shift) and finds the coarse
    bucket holding each wanted rank; pass 2 counts the distinct values of
    those buckets only. Ranks use integer arithmetic."""
    values = df.where(F.col(value_col).isNotNull()).select(group_col, F.col(value_col).alias("v"))
    coarse = values.groupBy(group_col, F.shiftright("v", shift).alias("b")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(group_col).orderBy("b")
    coarse = coarse.withColumn("cum", F.sum("c").over(w.rowsBetween(*_UNBOUNDED_TO_CURRENT))).withColumn(
        "n", F.sum("c").over(Window.partitionBy(group_col))
    )
    aggs = []
    for p in percents:
        rank = F.floor((F.col("n") * p + 99) / 100)
        hit = F.col("cum") >= rank
        aggs += [
            F.first(rank).alias(f"rank_{p}"),
            F.min(F.when(hit, F.col("b"))).alias(f"bucket_{p}"),
            F.min(F.when(hit, F.col("cum") - F.col("c"))).alias(f"before_{p}"),
        ]
    targets = coarse.groupBy(group_col).agg(*aggs)
    in_target = F.lit(False)
    for p in percents:
        in_target = in_target | (F.shiftright("v", shift) == F.col(f"bucket_{p}"))
    fine = (
        values.join(targets, group_col)
        .where(in_target)
        .groupBy(group_col, "v", *[c for p in percents for c in (f"rank_{p}", f"bucket_{p}", f"before_{p}")])
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", F.shiftright("v", shift))
    )
    # Running counts inside each target bucket (at most 2^shift values).
    within = Window.partitionBy(group_col, "b").orderBy("v").rowsBetween(*_UNBOUNDED_TO_CURRENT)
    fine = fine.withColumn("cum", F.sum("c").over(within))
    picks = [
        F.min(
            F.when(
                (F.col("b") == F.col(f"bucket_{p}")) & (F.col(f"before_{p}") + F.col("cum") >= F.col(f"rank_{p}")),
                F.col("v"),
            )
        ).alias(f"p{p}")
        for p in percents
    ]
    return fine.groupBy(group_col).agg(*picks)


def content_size_quantiles(requests: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of the response
    size per weekday (weekdays without sizes are absent)."""
    q = exact_quantiles(requests, "day_of_week", "content_size")
    return q.select("day_of_week", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_content_size_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per weekday
    (Greenwald-Khanna sketches merged across tasks; rank error about
    1 / ``accuracy``)."""
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.where(F.col("content_size").isNotNull())
        .groupBy("day_of_week")
        .agg(q.alias("q"))
        .select(
            "day_of_week",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def heavy_endpoints(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Endpoints holding at least ``share`` of all rows, with their counts.
    Map-side partial counts absorb hot endpoints; the total is a scalar
    subquery."""
    counts = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))
    total = requests.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)).select(
        "endpoint", F.col("count").cast("double").alias("count_estimate")
    )


def sampled_status_share(requests: DataFrame, code: int = 404, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Per weekday, the share of rows with status ``code`` estimated from a
    Bernoulli sample keeping each row with probability ``fraction``."""
    sample = requests.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("day_of_week").agg(
        (F.count(F.when(F.col("status") == code, 1)) / F.count(F.lit(1))).alias("share_estimate")
    )


def hourly_status_spikes(requests: DataFrame, code: int = 404, sigmas: float = 3.0) -> DataFrame:
    """Hours whose count of status ``code`` exceeds the mean hourly count by
    more than ``sigmas`` population standard deviations. Every hour from the
    first to the last hour with rows counts, with 0 where it has none."""
    hourly = requests.groupBy(LF.log_hour("timestamp").alias("hour_start")).agg(
        F.count(F.when(F.col("status") == code, 1)).alias("hits")
    )
    hour = F.col("hour_start").try_cast("timestamp_ntz")
    hours = F.timestamp_diff("HOUR", F.min(hour), F.max(hour)) + 1
    hits, squares = F.sum("hits").cast("double"), F.sum(F.col("hits").cast("double") * F.col("hits"))
    # Hours without rows add nothing to either sum and cannot be spikes.
    stats = hourly.agg(
        F.struct((hits / hours).alias("mean"), (F.sqrt(hours * squares - hits * hits) / hours).alias("sd"))
    ).scalar()
    mean, sd = stats["mean"], stats["sd"]
    return hourly.where(F.col("hits") > mean + sd * F.lit(sigmas)).select(
        "hour_start",
        F.col("hits").cast("bigint").alias("not_found"),
        mean.cast("double").alias("mean"),
        sd.cast("double").alias("sd"),
    )
