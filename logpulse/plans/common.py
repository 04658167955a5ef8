"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.schema import REQUEST_SCHEMA
from logpulse.sources.topics import normalize_messages
from logpulse.sources.workspace import table_path


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: line_id, file_name, line_no, line."""
    return spark.read.parquet(table_path(tables_dir, "access_lines"))


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic rows with the reader's column layout."""
    return normalize_messages(spark.read.parquet(table_path(tables_dir, "log_messages")))


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored request table with the fixed request schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(tables_dir, "request_log"))


def traced_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored requests with the message, place and ingest run they came from."""
    return spark.read.parquet(table_path(tables_dir, "traced_requests"))
