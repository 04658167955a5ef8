"""Streaming ingest of messages or log files into the request table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.framing import parse_messages
from logpulse.operators.parsing import ingest_lines
from logpulse.sources.files import stream_folder


log = logging.getLogger("logpulse")


def _start(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None,
    query_name: str | None,
) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", stream_folder(table_path, checkpoint_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the request rows of a message stream to a Parquet table.

    Decodes, unpacks, parses and gates every message (``parse_messages``);
    stateless, one stage, no shuffle. With ``processing_time=None`` the query
    processes everything available and then stops by itself. Each trigger's
    progress reports the rows it appended under ``observedMetrics.ingest``."""
    rows = parse_messages(messages).observe("ingest", F.count(F.lit(1)).alias("rows"))
    return _start(rows, table_path, checkpoint_path, processing_time, query_name)


def start_dedup_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Like :func:`start_ingest`, but each distinct payload is ingested only
    the first time it is seen, across restarts.

    The state keeps a SHA-256 digest and the length of each payload seen,
    not the payload itself, so it grows by about 50 bytes per distinct
    message."""
    first_seen = (
        messages.where(F.col("value").isNotNull())
        .select(
            F.sha2(F.col("value"), 256).alias("digest"),
            F.octet_length("value").alias("bytes"),
            "value",
        )
        .dropDuplicates(["digest", "bytes"])
    )
    return start_ingest(first_seen, table_path, checkpoint_path, processing_time)


def start_line_ingest(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Append the request rows of a stream of raw log lines (column
    ``value`` of the text source): strip, parse and gate."""
    return _start(
        ingest_lines(lines.withColumnRenamed("value", "line")),
        table_path,
        checkpoint_path,
        processing_time,
        None,
    )


def drain(query: StreamingQuery) -> list:
    """Wait until a query started with ``processing_time=None`` has processed
    its backlog, and return the progress of every trigger. Re-raises the query's
    failure; logs how many rows came too late for the query's watermark.

    Spark keeps the latest triggers only, so they are gathered while it runs."""
    triggers = {}
    running = True
    while running:
        running = not query.awaitTermination(0.2)
        triggers |= {progress.batchId: progress for progress in query.recentProgress}
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if triggers and len(triggers) != max(triggers) - min(triggers) + 1:
        raise RuntimeError(f"the progress of some triggers of {query.id} was lost")
    late = sum(state.numRowsDroppedByWatermark for progress in triggers.values() for state in progress.stateOperators)
    if late:
        log.warning("%d rows came later than the watermark allows and were dropped", late)
    return [triggers[batch] for batch in sorted(triggers)]
