"""Jobs over topic messages (``log_messages``) and the producer's framing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import framing
from logpulse.plans.common import access_lines, log_messages
from logpulse.plans.lines import STRIP_LINES_SQL
from logpulse.sources.topics import write_message_files
from logpulse.sources.workspace import new_work_dir


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload as UTF-8 text, bad bytes as U+FFFD."""
    return framing.decode_messages(log_messages(spark, tables_dir)).select(
        "topic", "partition", "offset", "text"
    )


def unpack_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of each payload split on the separator."""
    return framing.unpack_lines(log_messages(spark, tables_dir))


def message_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces, bytes and end-marker flag of each message."""
    return framing.message_line_counts(log_messages(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows of every message: decode, unpack, parse, gate."""
    return framing.parse_messages(log_messages(spark, tables_dir))


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows of each distinct payload, counted once."""
    return framing.parse_messages(framing.distinct_payloads(log_messages(spark, tables_dir)))


def pack_lines(spark: SparkSession, tables_dir: str, batch: int = 1000) -> DataFrame:
    """Each file's stripped lines packed into messages of ``batch`` lines."""
    return framing.pack_lines(access_lines(spark, tables_dir), batch)


def publish_log_file(spark: SparkSession, tables_dir: str, batch: int = 1000) -> DataFrame:
    """Publish packed data messages (key NULL) and one end marker per file to a
    new folder of message files, in ``msg_no`` order of their offsets; returns
    the published messages, read back from it."""
    messages = framing.publishable_messages(access_lines(spark, tables_dir), batch)
    folder = new_work_dir(spark, "messages")
    write_message_files(messages, folder, keep=("file_name", "msg_no"))
    return spark.read.parquet(folder).select(messages.columns)


def _packed_sql(batch: int) -> str:
    return f"""
SELECT a.file_name, CAST((a.line_no - 1) // {batch} AS BIGINT) AS msg_no,
       CAST(count(*) AS INTEGER) AS lines,
       encode(string_agg(s.line, ' || ' ORDER BY a.line_no)) AS value
FROM access_lines a JOIN ({STRIP_LINES_SQL}) s USING (line_id)
GROUP BY 1, 2
"""


PACK_LINES_SQL = _packed_sql(1000)

PUBLISH_LOG_FILE_SQL = f"""
SELECT file_name, msg_no, CAST(NULL AS BLOB) AS key, value FROM ({PACK_LINES_SQL})
UNION ALL
SELECT file_name, max(msg_no) + 1, encode('Stop'), encode('Bye....') FROM ({PACK_LINES_SQL}) GROUP BY file_name
"""
