"""Reports kept current while a message stream is consumed.

Counts live in the query's state store and are checkpointed with it, so a
restart continues them. Each trigger writes its report to its own folder
``<out_path>/batch=<id>``; replaying a trigger after a failure rewrites
that folder with the same content, and :func:`latest_report` reads the
newest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse import functions as LF
from logpulse.operators import reports
from logpulse.operators.framing import parse_messages


def _start_report(
    aggregated: DataFrame,
    out_path: str,
    checkpoint_path: str,
    finish: Callable[[DataFrame], DataFrame],
    processing_time: str | None,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).repartition(1).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_status_counts(
    messages: DataFrame, out_path: str, checkpoint_path: str, code: int = 404, processing_time: str | None = None
) -> StreamingQuery:
    """Running report 2: rows with status ``code`` per weekday."""
    counts = (
        reports.with_status(parse_messages(messages), code)
        .groupBy("day_of_week")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _start_report(counts, out_path, checkpoint_path, lambda batch: batch, processing_time)


def start_top_endpoint(
    messages: DataFrame, out_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Running report 1. Counts per (weekday, endpoint) live in state; each
    trigger sees only the pairs whose counts changed (update mode).

    Counts only grow, so a pair that did not change cannot overtake the
    previous leader: the new leaders are the best of the previous leaders
    and the changed pairs. Each trigger writes its leaders to
    ``<out_path>/batch=<id>``, reading those of the trigger before; a
    replayed trigger rewrites the same folder. The work per trigger is
    proportional to the changed pairs, not to the whole state."""
    counts = reports.endpoint_counts(parse_messages(messages))

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        candidates = changed.select("day_of_week", "endpoint", "count")
        if batch_id > 0:
            previous = spark.read.parquet(f"{out_path}/batch={batch_id - 1}")
            candidates = candidates.unionByName(previous)
        leaders = reports.top_per_group(candidates, ["day_of_week"], "endpoint", 1)
        leaders.coalesce(1).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def latest_report(spark, out_path: str) -> DataFrame:
    """The report written by the last trigger of a running report."""
    versions = spark.read.parquet(out_path)
    last = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == last).drop("batch")


def start_hourly_counts(
    messages: DataFrame, out_path: str, checkpoint_path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Requests per one-hour window of log time. No watermark: a late line
    still updates its hour."""
    rows = parse_messages(messages).select(LF.log_time("timestamp").alias("t"))
    counts = rows.groupBy(F.window("t", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))

    def finish(batch: DataFrame) -> DataFrame:
        start = LF.ntz_text(F.col("window.start"))
        return batch.select(start.alias("window_start"), "requests")

    return _start_report(counts, out_path, checkpoint_path, finish, processing_time)


def start_hourly_counts_with_watermark(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hourly request counts appended once per closed window; lines later
    than ``lateness`` behind the latest log time seen are dropped. State
    holds only the open windows."""
    rows = parse_messages(messages).select(LF.event_time("timestamp").alias("t"))
    counts = (
        rows.withWatermark("t", lateness)
        .groupBy(F.window("t", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            LF.seconds_text(F.unix_seconds(F.col("window.start"))).alias("window_start"),
            LF.seconds_text(F.unix_seconds(F.col("window.end"))).alias("window_end"),
            "requests",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_host_sessions(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    gap: str = "30 minutes",
    lateness: str = "2 hours",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Host visits closed after ``gap`` of idle log time, appended once the
    watermark (``lateness`` behind the latest log time) passes their end."""
    rows = parse_messages(messages).where(F.col("host") != "").select(
        "host", "timestamp", LF.event_time("timestamp").alias("t")
    )
    sessions = (
        rows.withWatermark("t", lateness)
        .groupBy("host", F.session_window("t", gap).alias("session"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
        )
        .select("host", "session_start", "session_end", "requests")
    )
    writer = (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
