"""Packing lines into topic messages and unpacking them again.

A message holds up to ``batch`` consecutive lines of one file joined by
``SEP`` and encoded as UTF-8. The separator is never escaped, so a line
that contains it comes back as two pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse import functions as LF
from logpulse.operators.parsing import parse_and_gate
from logpulse.schema import END_MARKER_KEY, END_MARKER_VALUE, REQUEST_COLUMNS, SEP, SEP_PATTERN


def pack_lines(
    lines: DataFrame,
    batch: int = 1000,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    strip: bool = True,
) -> DataFrame:
    """Pack each file's lines (1-based, dense ``line_no``) into messages.

    Message ``msg_no`` k holds lines k*batch+1 .. (k+1)*batch joined by SEP.
    Returns ``file_name, msg_no, lines, value``. Each group holds at most
    ``batch`` lines, so no task ever gathers a whole file, and the result
    does not depend on the input partitioning."""
    if batch < 1:
        raise ValueError(f"batch must be at least 1, got {batch}")
    text = LF.strip(line_col) if strip else F.col(line_col)
    keyed = lines.select(
        F.col(file_col).alias("file_name"),
        F.floor((F.col(line_no_col) - 1) / F.lit(batch)).cast("bigint").alias("msg_no"),
        F.struct(F.col(line_no_col).alias("n"), text.alias("line")).alias("entry"),
    )
    grouped = keyed.groupBy("file_name", "msg_no").agg(
        F.array_sort(F.collect_list("entry")).alias("entries")
    )
    return grouped.select(
        "file_name",
        "msg_no",
        F.size("entries").alias("lines"),
        F.array_join(F.transform("entries", lambda e: e["line"]), SEP)
        .cast("binary")
        .alias("value"),
    )


def with_end_markers(messages: DataFrame) -> DataFrame:
    """Add one end marker per file after its data messages: ``msg_no`` one
    higher than the file's last, key 'Stop', value 'Bye....'.

    Input and output columns: ``file_name, msg_no, key, value``."""
    markers = messages.groupBy("file_name").agg(
        (F.max("msg_no") + 1).alias("msg_no")
    ).select(
        "file_name",
        "msg_no",
        F.lit(END_MARKER_KEY).alias("key"),
        F.lit(END_MARKER_VALUE).alias("value"),
    )
    return messages.select("file_name", "msg_no", "key", "value").unionByName(markers)


def decode_messages(messages: DataFrame, out_col: str = "text") -> DataFrame:
    """Add the payload decoded as UTF-8 (bad bytes become U+FFFD)."""
    return messages.withColumn(out_col, LF.decode_utf8("value"))


def unpack_lines(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per piece of each decoded payload: ``keep`` columns,
    ``piece_no`` (from 0) and ``line``. Empty pieces are kept; a NULL payload
    gives no row."""
    pieces = F.split(LF.decode_utf8("value"), SEP_PATTERN, -1)
    return messages.select(*keep, F.posexplode(pieces).alias("piece_no", "line"))


def message_line_counts(messages: DataFrame) -> DataFrame:
    """Framing audit per message: pieces, payload bytes and end-marker flag."""
    pieces = F.split(LF.decode_utf8("value"), SEP_PATTERN, -1)
    marker = (F.col("key") == F.lit(END_MARKER_KEY)) & (F.col("value") == F.lit(END_MARKER_VALUE))
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.size(pieces)).alias("lines"),
        F.octet_length("value").alias("value_bytes"),
        F.coalesce(marker, F.lit(False)).alias("end_marker"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """The consumer transform: decode, unpack, parse every piece unstripped
    and keep rows with a weekday. Works on batch and streaming input."""
    lines = messages.select(
        F.explode(F.split(LF.decode_utf8("value"), SEP_PATTERN, -1)).alias("line")
    )
    return parse_and_gate(lines).select(*REQUEST_COLUMNS)


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """Each distinct non-NULL payload once (byte equality). Partial
    aggregation collapses repeated payloads before the shuffle."""
    return messages.where(F.col("value").isNotNull()).select("value").distinct()


def publishable_messages(lines: DataFrame, batch: int = 1000) -> DataFrame:
    """The producer's messages for log lines: packed data messages (key NULL)
    and one end marker per file, as ``file_name, msg_no, key, value``."""
    data = pack_lines(lines, batch)
    return with_end_markers(data.select("file_name", "msg_no", F.lit(None).cast("binary").alias("key"), "value"))
