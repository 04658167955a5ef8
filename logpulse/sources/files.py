"""Text log files, the Parquet request table and CSV reports."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.schema import REQUEST_SCHEMA
from logpulse.sources.workspace import checkpoint_root

REPORT1_SCHEMA = T.StructType(
    [
        T.StructField("day_of_week", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
REPORT2_SCHEMA = T.StructType(
    [T.StructField("day_of_week", T.StringType()), T.StructField("count", T.LongType())]
)

# CSV options that round-trip any text: RFC 4180 quoting (a quote is
# escaped by doubling it); '' is written as "" and NULL as an empty field.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}
# The writer would otherwise trim white space and control characters at the ends.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading keeps a quoted "" as '' (only a NUL field would read as NULL;
# an unquoted empty field is NULL) and allows line breaks inside quotes.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain-text log files: one row per line, blank lines included.

    Returns ``file_path, line_no, line`` plus any partition columns of the
    folder. LF, CR and CRLF end a line. ``line_no`` is the 1-based position
    in the file: a line's position inside its split comes from the row order
    of the split, and the split's first line number from a running sum of
    line counts over the file's earlier splits. Large files stay split
    across tasks. A missing path raises an error.

    The split table and the lines come from two scans of the same listing;
    read a folder that is still being written to through an explicit list
    of finished files, so that both scans see the same files."""
    text = spark.read.text(path)
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *[c for c in text.columns if c != "value"],
    )
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "file_path",
        "_block",
        "_first_row",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"),
    )
    # One row per file split, written once; whether it is broadcast is left to
    # adaptive execution, which knows its size.
    checkpoint_root(spark)
    splits = splits.checkpoint(eager=True)
    numbered = raw.join(splits, ["file_path", "_block"])
    line_no = F.col("_lines_before") + (F.col("_row") - F.col("_first_row")) + 1
    extra = [c for c in raw.columns if c not in ("line", "file_path", "_block", "_row")]
    return numbered.select("file_path", line_no.cast("bigint").alias("line_no"), "line", *extra)


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system, which work for any storage."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def stream_folder(table_path: str, checkpoint_path: str) -> str:
    """Where the stream with this checkpoint writes its part of a table."""
    writer = hashlib.sha256(checkpoint_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{table_path.rstrip('/')}/writer=stream-{writer}"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Open the stored request table with the fixed request schema.

    A table is a folder in which every batch write and every stream has a
    folder of its own. Only committed rows are read: batch folders that their
    job has marked as complete, and the files in each stream's own log. Files
    that lie directly in the table folder, as other tools write them, belong
    to the table too. Other tools can read the whole folder as a table that is
    partitioned by ``writer``."""
    reader = spark.read.schema(REQUEST_SCHEMA)
    place, storage = _folder(spark, path)
    if not storage.exists(place) or storage.getFileStatus(place).isFile():
        return reader.parquet(path)
    batches, streams, loose = [], [], False
    for entry in storage.listStatus(place):
        name, own = entry.getPath().getName(), entry.getPath().toString()
        if name.startswith("writer=batch-") and _holds(spark, own, "_SUCCESS"):
            batches.append(own)
        elif name.startswith("writer=stream-") and _holds(spark, own, "_spark_metadata"):
            streams.append(own)
        elif not name.startswith(("_", ".", "writer=")):
            loose = True
    parts = [reader.parquet(own) for own in streams]
    if batches:
        parts.append(reader.parquet(*batches))
    if _holds(spark, path, "_spark_metadata") or loose and not parts:
        parts.append(reader.parquet(path))
    elif loose:
        parts.append(reader.parquet(f"{path.rstrip('/')}/*.parquet"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], REQUEST_SCHEMA)


def _holds(spark: SparkSession, folder: str, name: str) -> bool:
    place, storage = _folder(spark, f"{folder.rstrip('/')}/{name}")
    return storage.exists(place)


def complete_folders(spark: SparkSession, path: str, part: str) -> list[str]:
    """Folders below ``path`` whose folder ``part`` was written by a job that finished."""
    place, storage = _folder(spark, path)
    entries = storage.listStatus(place) if storage.exists(place) else []
    found = sorted(entry.getPath().toString() for entry in entries)
    return [entry for entry in found if _holds(spark, f"{entry}/{part}", "_SUCCESS")]


def append_requests(requests: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append rows to a request table, in a new folder that counts only once
    the whole job has committed, and return them read back.

    ``keep`` names columns to store besides those of a request, such as the id of
    the line a row came from. Readers of the table don't see them."""
    target = f"{path.rstrip('/')}/writer=batch-{uuid.uuid4().hex}"
    rows = requests.select(*keep, *REQUEST_SCHEMA.fieldNames())
    rows.write.parquet(target)
    return requests.sparkSession.read.schema(rows.schema).parquet(target)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header, replacing the
    previous report in ``path``."""
    report.coalesce(1).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType = REPORT1_SCHEMA) -> DataFrame:
    """Read a report written by :func:`write_report_csv`."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a table folder, as the storage reports it."""
    place, storage = _folder(spark, path)
    return storage.getContentSummary(place).getLength()


def compact_table(
    spark: SparkSession, source: str, target: str, target_file_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Rewrite the table at ``source`` as a new table version at ``target``
    with at most one file per ``target_file_bytes`` of data, and return it.

    Readers of ``source`` keep seeing the complete old files; ``target``
    appears only when the write commits, so no reader sees a mix."""
    n_files = max(1, math.ceil(table_bytes(spark, source) / target_file_bytes))
    table = read_requests(spark, source)
    table.repartition(n_files).write.mode("errorifexists").parquet(target)
    return spark.read.schema(REQUEST_SCHEMA).parquet(target)
