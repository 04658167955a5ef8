"""Data-quality checks of the ingest and of the stored request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse import functions as LF
from logpulse.operators.parsing import parse_lines, strip_lines
from logpulse.schema import REQUEST_COLUMNS, TIME_FORMAT
from logpulse.sources.workspace import checkpoint_root

# A fixed-layout log time: 'yyyy-MM-dd HH:mm:ss' and nothing else.
_TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A host: no white space, a '.' with one character before and two after.
_HOST_LAYOUT = r"^\S+\.\S{2,}\z"


def parse_miss_counts(lines: DataFrame) -> DataFrame:
    """One row: lines read, rows kept by the gate, and among kept rows how
    often each field is missing, plus the number of distinct endpoints."""
    parsed = parse_lines(strip_lines(lines.select("line")))
    kept = F.col("day_of_week").isNotNull()

    def kept_and(cond):
        return F.count(F.when(kept & cond, 1))

    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("day_of_week").alias("kept"),
        kept_and(F.col("host") == "").alias("empty_host"),
        kept_and(F.col("endpoint") == "").alias("empty_endpoint"),
        kept_and(F.col("protocol") == "").alias("empty_protocol"),
        kept_and(F.col("status").isNull()).alias("null_status"),
        kept_and(F.col("content_size").isNull()).alias("null_content_size"),
        kept_and(F.col("status") == 404).alias("status_404"),
        F.count_distinct(F.when(kept, F.col("endpoint"))).alias("distinct_endpoints"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Violations per rule of the request table's invariants, one pass.

    Rules: null_string, bad_timestamp, weekday_mismatch, bad_host,
    status_range, negative_size. A row may break several rules."""
    ts = F.col("timestamp")
    valid_time = ts.rlike(_TIME_LAYOUT) & F.try_to_date(ts, TIME_FORMAT).isNotNull()
    valid_time = F.coalesce(valid_time, F.lit(False))
    strings = ["host", "timestamp", "method", "endpoint", "protocol", "day_of_week"]
    null_string = F.greatest(*[F.col(c).isNull() for c in strings])
    mismatch = valid_time & ~F.col("day_of_week").eqNullSafe(LF.day_of_week(ts))
    good_host = (F.col("host") == "") | F.col("host").rlike(_HOST_LAYOUT)
    rules = {
        "null_string": null_string,
        "bad_timestamp": ~valid_time,
        "weekday_mismatch": mismatch,
        "bad_host": ~F.coalesce(good_host, F.lit(False)),
        "status_range": F.col("status").isNotNull() & ((F.col("status") < 0) | (F.col("status") > 999)),
        "negative_size": F.col("content_size") < 0,
    }
    totals = requests.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return totals.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"))


def duplicate_rows(requests: DataFrame) -> DataFrame:
    """Rows occurring more than once (NULLs equal), with their copies."""
    return (
        requests.groupBy(*REQUEST_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_lines_per_file(lines: DataFrame, chunk_lines: int = 1 << 20) -> DataFrame:
    """Per file, the dated lines (stripped and parsed) whose log time is
    earlier than the latest time among earlier dated lines of the file, and
    the largest such lateness in seconds.

    Files are cut into chunks of ``chunk_lines`` line numbers so that no task
    holds a whole file: the running maximum runs per chunk, and the maximum
    of all earlier chunks comes from a small per-chunk table. The parsed
    (file, line, time) rows are checkpointed once and read by both steps,
    so no line is parsed twice."""
    parsed = parse_lines(strip_lines(lines.select("file_name", "line_no", "line")), keep=["file_name", "line_no"])
    checkpoint_root(lines.sparkSession)
    dated = (
        parsed.where(F.col("day_of_week").isNotNull())
        .select(
            "file_name",
            "line_no",
            F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
            LF.log_seconds("timestamp").alias("t"),
        )
        .checkpoint(eager=True)
    )
    chunk_max = dated.groupBy("file_name", "chunk").agg(F.max("t").alias("chunk_max"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (file, chunk). The rows below are already hash-partitioned
    # by (file, chunk) for their window, so joining this small table moves
    # only the small table (adaptive execution broadcasts it when it is small).
    prior = chunk_max.select("file_name", "chunk", F.max("chunk_max").over(earlier).alias("prior_max"))
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    running = dated.withColumn("prev_max", F.max("t").over(in_chunk)).join(prior, ["file_name", "chunk"])
    latest_before = F.greatest("prev_max", "prior_max")
    lateness = F.when(F.col("t") < latest_before, latest_before - F.col("t"))
    return running.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("dated_lines"),
        F.count(lateness).alias("late_lines"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("bigint").alias("max_late_seconds"),
    )
