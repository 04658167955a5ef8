"""Streaming jobs over a folder of message files or log files.

Each job runs its query with an ``availableNow`` trigger: it processes
everything in the folder, commits, and stops by itself. Results are read
back from the query's Parquet output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import reports
from logpulse.operators.framing import publishable_messages
from logpulse.operators.parsing import ingest_lines
from logpulse.plans.common import access_lines
from logpulse.plans.tables import write_reports
from logpulse.sources.files import append_requests, read_requests
from logpulse.sources.topics import read_message_stream, write_message_files
from logpulse.sources.workspace import new_work_dir
from logpulse.streaming import alerts, ingest, referrers
from logpulse.streaming import reports as running

log = logging.getLogger("logpulse")


def drain_messages(
    spark: SparkSession, message_folder: str, table: str, checkpoint: str, files_per_trigger: int | None = None
) -> list:
    """Ingest every message file in the folder into the request table and
    stop; returns the progress of each trigger."""
    source = read_message_stream(spark, message_folder, files_per_trigger)
    return ingest.drain(ingest.start_ingest(source, table, checkpoint, processing_time=None))


def ingest_messages(
    spark: SparkSession, message_folder: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the folder into ``<work_dir>/requests`` and return the table
    (read through the sink's commit log)."""
    drain_messages(spark, message_folder, f"{work_dir}/requests", f"{work_dir}/checkpoint", files_per_trigger)
    return read_requests(spark, f"{work_dir}/requests")


def ingest_messages_once_each(spark: SparkSession, message_folder: str, work_dir: str) -> DataFrame:
    """Drain the folder, ingesting each distinct payload only once."""
    source = read_message_stream(spark, message_folder)
    ingest.drain(
        ingest.start_dedup_ingest(source, f"{work_dir}/requests", f"{work_dir}/checkpoint", processing_time=None)
    )
    return read_requests(spark, f"{work_dir}/requests")


def ingest_log_folder(spark: SparkSession, log_folder: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Drain plain-text log files from a folder: strip, parse, gate, append.

    Spark reads a log file of common size in one or two tasks. With few files in a
    trigger, their lines are dealt to all cores, since parsing takes longest."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true").text(log_folder)
    cores = spark.sparkContext.defaultParallelism
    if files_per_trigger < cores:
        lines = lines.repartition(cores)
    ingest.drain(
        ingest.start_line_ingest(lines, f"{work_dir}/requests", f"{work_dir}/checkpoint", processing_time=None)
    )
    return read_requests(spark, f"{work_dir}/requests")


def drain_and_report(messages: DataFrame, work_dir: str) -> DataFrame:
    """The whole consumer: drain a message stream (a Kafka topic or a folder of
    message files) into the table, then count it and write both weekday reports;
    returns report 1."""
    table = f"{work_dir}/requests"
    ingest.drain(ingest.start_ingest(messages, table, f"{work_dir}/checkpoint", processing_time=None))
    return write_reports(read_requests(messages.sparkSession, table), f"{work_dir}/reports")


def publish_and_consume(lines: DataFrame, work_dir: str, batch: int = 1000) -> DataFrame:
    """Producer and consumer in one run: pack log lines (``file_name``,
    ``line_no``, ``line``) into message files with end markers, drain them into
    the request table and return it."""
    write_message_files(publishable_messages(lines, batch), f"{work_dir}/messages")
    return ingest_messages(lines.sparkSession, f"{work_dir}/messages", work_dir)


def ingest_in_turn(batches: Sequence[DataFrame], message_folders: Sequence[str], work_dir: str) -> DataFrame:
    """Fill one request table from log lines and message folders in turn: the first
    batch, the first folder, the second batch and so on; returns the table.

    Every folder is read by a stream with a checkpoint of its own. Call again with no
    batches to take what has arrived in the folders since."""
    spark, table = SparkSession.active(), f"{work_dir}/requests"
    for lines, folder in zip_longest(batches, enumerate(message_folders)):
        if lines is not None:
            append_requests(ingest_lines(lines), table)
        if folder is not None:
            drain_messages(spark, folder[1], table, f"{work_dir}/checkpoint-{folder[0]}")
    return read_requests(spark, table)


def running_404_counts(spark: SparkSession, message_folder: str, work_dir: str) -> DataFrame:
    """Report 2 kept current over the message stream; the final report."""
    out = f"{work_dir}/report"
    source = read_message_stream(spark, message_folder)
    ingest.drain(running.start_status_counts(source, out, f"{work_dir}/checkpoint"))
    return reports.by_weekday_order(running.latest_report(spark, out).select("day_of_week", "count"))


def running_top_endpoint(
    spark: SparkSession, message_folder: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Report 1 kept current over the message stream; the final report."""
    out = f"{work_dir}/report"
    source = read_message_stream(spark, message_folder, files_per_trigger)
    ingest.drain(running.start_top_endpoint(source, out, f"{work_dir}/checkpoint"))
    leaders = running.latest_report(spark, out)
    return reports.by_weekday_order(leaders.select("day_of_week", "endpoint", "count"))


def running_hourly_counts(spark: SparkSession, message_folder: str, work_dir: str) -> DataFrame:
    """Requests per hour of log time over the message stream, late lines
    included; the final counts."""
    out = f"{work_dir}/report"
    source = read_message_stream(spark, message_folder)
    ingest.drain(running.start_hourly_counts(source, out, f"{work_dir}/checkpoint"))
    return running.latest_report(spark, out).select("window_start", "requests")


def closed_hourly_counts(
    spark: SparkSession,
    message_folder: str,
    work_dir: str,
    lateness: str = "2 hours",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly counts appended per closed window under a lateness limit.

    The limit is checked between triggers. With ``files_per_trigger``, files
    must arrive in the order of log time, or their rows come too late."""
    out = f"{work_dir}/hourly"
    source = read_message_stream(spark, message_folder, files_per_trigger)
    ingest.drain(running.start_hourly_counts_with_watermark(source, out, f"{work_dir}/checkpoint", lateness))
    return spark.read.parquet(out)


def streaming_host_sessions(
    spark: SparkSession, message_folder: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Host visits closed by 30 idle minutes under a 2-hour lateness limit,
    which is checked as in :func:`closed_hourly_counts`."""
    out = f"{work_dir}/sessions"
    source = read_message_stream(spark, message_folder, files_per_trigger)
    ingest.drain(running.start_host_sessions(source, out, f"{work_dir}/checkpoint"))
    return spark.read.parquet(out)


def scanner_alerts(stored: DataFrame, work_dir: str) -> DataFrame:
    """Alerts so far, after everything available in a stream of stored rows was read.
    A later call with the same folder goes on where this one stopped."""
    ingest.drain(alerts.start_scanner_alerts(stored, f"{work_dir}/alerts", f"{work_dir}/checkpoint"))
    return stored.sparkSession.read.parquet(f"{work_dir}/alerts")


def checked_referrers(
    spark: SparkSession, message_folder: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """404s that name a referring page, each with the host's latest view of that page, to
    tell followed links from forged referrers. A later call with the same folders goes
    on where this one stopped."""
    source = read_message_stream(spark, message_folder, files_per_trigger)
    ingest.drain(referrers.start_referrer_check(source, f"{work_dir}/matches", f"{work_dir}/checkpoint"))
    return referrers.latest_matches(spark, f"{work_dir}/matches")


def ingest_progress(spark: SparkSession, message_folder: str, work_dir: str) -> DataFrame:
    """Rows ingested per trigger and in total while draining one message
    file per trigger (the consumer's progress log)."""
    progress = drain_messages(
        spark, message_folder, f"{work_dir}/requests", f"{work_dir}/checkpoint", files_per_trigger=1
    )
    stats = []
    for p in progress:
        observed = (p.observedMetrics or {}).get("ingest")
        rows = int(observed["rows"]) if observed is not None else 0
        stats.append((int(p.batchId), int(p.numInputRows), rows))
        log.info("trigger %s: %s messages, %s rows", p.batchId, p.numInputRows, rows)
    per_trigger = spark.createDataFrame(stats, "batch_id long, messages long, rows long")
    table = read_requests(spark, f"{work_dir}/requests")
    total = table.agg(F.count(F.lit(1))).scalar()
    return per_trigger.select("batch_id", "messages", "rows", total.alias("table_rows")).orderBy("batch_id")


def publish_and_consume_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored request table after publishing and consuming all log files."""
    return publish_and_consume(access_lines(spark, tables_dir), new_work_dir(spark, "published"))
