"""Stored rows that came in more than once, traced to their first copy.

A restarted ingest can read messages again that it had stored before, and a file
that is published twice reaches the topic as new messages with the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.schema import REQUEST_COLUMNS
from logpulse.sources.workspace import read_back

MESSAGE = ["topic", "partition", "offset"]


def trace_repeats(rows: DataFrame) -> DataFrame:
    """Add ``cause`` and ``first_row_id`` to stored requests that name their message.

    ``rows`` has the request columns, ``row_id`` and the place of the input line:
    ``topic, partition, offset, piece_no``. Of the rows of one line, the one with the
    smallest ``row_id`` is its original, and the others have cause ``restart``. Two
    messages are copies if their originals agree in number, places and all request
    columns. The one with the smallest ``row_id`` stays; originals of the others have
    cause ``redelivery`` and point to the same line of the one that stays. Both columns
    are null in rows that are no repeats.

    Messages are compared by fingerprint first and then row by row, so one that
    differs in a single row is no copy."""
    in_line = Window.partitionBy(*MESSAGE, "piece_no")
    rows = rows.repartition(*MESSAGE).withColumn("original", F.min("row_id").over(in_line))
    rows = read_back(rows, "traced-rows")
    originals = rows.where(F.col("row_id") == F.col("original")).drop("original")
    copied = read_back(_copied_lines(originals), "copied-lines")
    restart = F.col("row_id") != F.col("original")
    traced = rows.join(copied, "row_id", "left")
    return traced.select(
        *(c for c in rows.columns if c != "original"),
        F.when(restart, "restart").when(F.col("copy_of").isNotNull(), "redelivery").alias("cause"),
        F.when(restart, F.col("original")).otherwise(F.col("copy_of")).alias("first_row_id"),
    )


def _copied_lines(originals: DataFrame) -> DataFrame:
    """``row_id`` and ``copy_of`` for the lines of messages that repeat an earlier one."""
    # Sums of row hashes don't depend on the order in which a message's rows are read.
    content = F.xxhash64("piece_no", *REQUEST_COLUMNS), F.xxhash64(F.lit("second"), "piece_no", *REQUEST_COLUMNS)
    messages = originals.groupBy(*MESSAGE).agg(
        F.min("row_id").alias("lead"),
        F.struct(F.count("*"), *(F.sum(part.cast("decimal(20, 0)")) for part in content)).alias("content"),
    )
    first = messages.groupBy("content").agg(F.min("lead").alias("kept"), F.count("*").alias("copies"))
    messages = read_back(
        messages.join(first.where("copies > 1"), "content").select(*MESSAGE, "lead", "kept"), "repeated-messages"
    )
    lines = originals.join(messages, MESSAGE).select("lead", "kept", "piece_no", "row_id", _values().alias("line"))
    kept = lines.where("lead = kept").select("kept", "piece_no", F.col("row_id").alias("copy_of"), F.col("line").alias("first"))
    pairs = lines.where("lead != kept").join(kept, ["kept", "piece_no"], "left")
    same = F.coalesce(F.col("line").eqNullSafe(F.col("first")) & F.col("copy_of").isNotNull(), F.lit(False))
    all_same = F.min(same).over(Window.partitionBy("lead"))
    return pairs.withColumn("same", all_same).where("same").select("row_id", "copy_of")


def _values() -> Column:
    return F.struct(*REQUEST_COLUMNS)
