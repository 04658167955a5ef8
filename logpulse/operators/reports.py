"""Reports over the request table.

All counts are exact and run as partial (map-side) plus final hash
aggregates, so a hot endpoint or host is collapsed before the shuffle. Per
group top-k uses a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit`` below the exchange. Weekday reports are ordered Sun to
Sat; the ordering runs on at most seven rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse import functions as LF
from logpulse.operators.parsing import parse_and_gate, strip_lines

# Two quoted fields, referrer and agent, that end the line.
REFERRER_PATTERN = r"\s\"([^\"]*)\" \"[^\"]*\"\z"


def by_weekday_order(df: DataFrame, day_col: str = "day_of_week") -> DataFrame:
    """Order rows Sun to Sat (other values last)."""
    rank = LF.weekday_rank(day_col)
    return df.orderBy(F.when(rank == 0, F.lit(8)).otherwise(rank))


def on_weekday(requests: DataFrame, day: str) -> DataFrame:
    """Rows of one weekday (exact, case-sensitive match)."""
    return requests.where(F.col("day_of_week") == F.lit(day))


def with_status(requests: DataFrame, code: int = 404) -> DataFrame:
    """Rows with one status code; NULL never matches."""
    return requests.where(F.col("status") == F.lit(code))


def row_count(requests: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return requests.agg(F.count(F.lit(1)).alias("row_count"))


def endpoint_counts(requests: DataFrame) -> DataFrame:
    """Rows per (weekday, endpoint); '' is an endpoint like any other."""
    return requests.groupBy("day_of_week", "endpoint").agg(F.count(F.lit(1)).alias("count"))


def requests_by_weekday(requests: DataFrame) -> DataFrame:
    """Rows per weekday, Sun to Sat."""
    return by_weekday_order(
        requests.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("count"))
    )


def status_counts_by_weekday(requests: DataFrame, code: int = 404) -> DataFrame:
    """Report 2: rows with status ``code`` per weekday; weekdays without
    any are absent. The status filter is pushed into the Parquet scan."""
    return by_weekday_order(
        with_status(requests, code)
        .groupBy("day_of_week")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def status_counts_all(requests: DataFrame) -> DataFrame:
    """Rows per (weekday, status); NULL status is its own group."""
    return requests.groupBy("day_of_week", "status").agg(F.count(F.lit(1)).alias("count"))


def top_per_group(
    counts: DataFrame, group_cols: list[str], item_col: str, k: int, rank_col: str | None = None
) -> DataFrame:
    """Keep the ``k`` items with the highest ``count`` per group; ties go to
    the smallest item (code-point order). ``rank_col`` names the 1-based rank
    column to return, if any."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("count"), F.asc(item_col))
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_endpoint(requests: DataFrame, day: str) -> DataFrame:
    """The most requested endpoint on one weekday and its count (one row, or
    none when the weekday has no rows). Sort plus limit runs as a
    ``TakeOrderedAndProject``."""
    return (
        on_weekday(requests, day)
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("endpoint"))
        .limit(1)
    )


def top_endpoint_by_weekday(requests: DataFrame) -> DataFrame:
    """Report 1: per weekday the endpoint with the most rows and its count,
    in one scan and one shuffle; Sun to Sat."""
    top = top_per_group(endpoint_counts(requests), ["day_of_week"], "endpoint", 1)
    return by_weekday_order(top.select("day_of_week", "endpoint", "count"))


def top_404_endpoint_by_weekday(requests: DataFrame, code: int = 404) -> DataFrame:
    """Per weekday the endpoint with the most rows of status ``code``."""
    return top_endpoint_by_weekday(with_status(requests, code))


def top_endpoints_overall(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints with rank 1..k."""
    counts = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("endpoint")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("endpoint"))
    # The window runs over at most k rows, after the limit.
    return top.select(F.row_number().over(w).alias("rank"), "endpoint", "count")


def top_hosts_by_weekday(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest hosts ('' included) per weekday, ranked 1..k."""
    counts = requests.groupBy("day_of_week", "host").agg(F.count(F.lit(1)).alias("count"))
    top = top_per_group(counts, ["day_of_week"], "host", k, rank_col="rank")
    return top.select("day_of_week", F.col("rank").cast("int"), "host", "count").orderBy(
        LF.weekday_rank("day_of_week"), "rank"
    )


def bytes_by_weekday(requests: DataFrame) -> DataFrame:
    """Rows, sized rows and total bytes (64-bit) per weekday."""
    return requests.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("content_size").alias("sized_rows"),
        F.sum(F.col("content_size").cast("bigint")).alias("total_bytes"),
    )


def distinct_hosts_by_weekday(requests: DataFrame) -> DataFrame:
    """Exact number of distinct non-empty hosts per weekday, 0 where all are ''. The distinct
    count is planned as a two-level aggregate keyed by (weekday, host), so a
    weekday is never gathered in one task."""
    hosts = F.when(F.col("host") != "", F.col("host"))
    return requests.groupBy("day_of_week").agg(F.count_distinct(hosts).alias("hosts"))


def approx_distinct_hosts_by_weekday(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct non-empty hosts per weekday from HyperLogLog sketches
    with 2^``lg_k`` entries (about 1% off). Such a sketch lists its first values, so
    small counts are exact. Weekdays whose hosts are all '' report 0."""
    hosts = F.when(F.col("host") != "", F.col("host"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hosts, F.lit(lg_k)))
    return requests.groupBy("day_of_week").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("hosts_estimate"))


def status_class_share_by_weekday(requests: DataFrame) -> DataFrame:
    """Share of each status class (status div 100; NULL is its own class)
    among a weekday's rows. The share's window runs over the aggregated
    (weekday, class) rows only."""
    cls = F.floor(F.col("status") / 100).cast("int")
    counts = requests.groupBy("day_of_week", cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("day_of_week"))
    return counts.select(
        "day_of_week", "status_class", "requests", (F.col("requests") / total).alias("share")
    )


def daily_status_counts(requests: DataFrame, code: int = 404) -> DataFrame:
    """Rows with status ``code`` per calendar date of the log time. Rows are
    counted per date text first; each distinct date is parsed once."""
    per_day = (
        with_status(requests, code)
        .groupBy(F.substring("timestamp", 1, 10).alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return per_day.groupBy(LF.log_date("day").alias("log_date")).agg(F.sum("count").alias("count"))


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, 404s and 5xx per hour of log time (hours with rows only)."""
    st = F.col("status")
    return requests.groupBy(LF.log_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(st == 404, 1)).alias("not_found"),
        F.count(F.when((st >= 500) & (st <= 599), 1)).alias("errors"),
    )


def error_rate_by_endpoint(requests: DataFrame, min_requests: int = 100) -> DataFrame:
    """Client (4xx) and server (5xx) error rates of endpoints with at least
    ``min_requests`` rows."""
    st = F.col("status")
    counts = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when((st >= 400) & (st <= 499), 1)).alias("client_errors"),
        F.count(F.when((st >= 500) & (st <= 599), 1)).alias("server_errors"),
    )
    return counts.where(F.col("requests") >= min_requests).select(
        "endpoint",
        "requests",
        "client_errors",
        "server_errors",
        (F.col("client_errors") / F.col("requests")).alias("client_rate"),
        (F.col("server_errors") / F.col("requests")).alias("server_rate"),
    )


def weekday_hour_traffic(requests: DataFrame) -> DataFrame:
    """Requests, 404s and 5xx per (weekday, hour of day), pooled over all
    weeks: the traffic heat map used to plan capacity and alert windows."""
    st = F.col("status")
    hour = F.substring("timestamp", 12, 2).try_cast("int")
    return requests.groupBy("day_of_week", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(st == 404, 1)).alias("not_found"),
        F.count(F.when((st >= 500) & (st <= 599), 1)).alias("errors"),
    )


def broken_links(lines: DataFrame, code: int = 404) -> DataFrame:
    """How often each referring page led to an endpoint answered with ``code``.

    Takes raw lines (``line``). The referrer is the first of two quoted fields
    that end the stripped line; lines without it, or with '' or '-', are left out."""
    stripped = strip_lines(lines.select("line")).withColumn("referrer", F.regexp_extract("line", REFERRER_PATTERN, 1))
    linked = stripped.where(~F.col("referrer").isin("", "-"))
    found = with_status(parse_and_gate(linked, keep=["referrer"]), code)
    return found.groupBy("referrer", "endpoint").agg(F.count(F.lit(1)).alias("count"))


def host_error_bursts(traced: DataFrame, threshold: int = 20) -> DataFrame:
    """Hosts with more than ``threshold`` client errors (4xx) within one hour of
    log time. A line that a restart stored again counts once: lines are told
    apart by their place in the topic."""
    errors = traced.where((F.col("host") != "") & F.col("status").between(400, 499))
    hour = F.concat(F.substring("timestamp", 1, 13), F.lit(":00:00")).alias("hour_start")
    return (
        errors.groupBy(hour, "host")
        .agg(F.count_distinct("topic", "partition", "offset", "piece_no").alias("client_errors"))
        .where(F.col("client_errors") > threshold)
    )
