"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.sources.workspace import checkpoint_root, table_path

HASH_STEPS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there, so
    that a lost executor costs a read and not the work before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def gather(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """Like ``cut_lineage``, and then in no more partitions than ``rows`` each would
    fill: every later exchange of a small table would leave files for each of them."""
    df = cut_lineage(df)
    return df.coalesce(1 + df.count() // rows)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``df`` has yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_share(*columns: Column) -> Column:
    """A number from 0 to below 1 that depends on the values only, to draw the
    same sample again however the rows are partitioned."""
    hashed = F.xxhash64(*columns)
    finer = F.pmod(F.shiftright(hashed, 20), F.lit(HASH_STEPS)) / HASH_STEPS
    return (F.pmod(hashed, F.lit(HASH_STEPS)) + finer) / HASH_STEPS


def sample_at_most(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """About ``rows`` rows of a larger table, or all of a smaller one."""
    total = df.count()
    return df if total <= rows else df.where(hash_share(key) < rows / total)


def in_slices(values, rows: int = 256) -> Iterator:
    """The values of an Arrow array as Python objects, of which only a slice
    exists at a time."""
    for start in range(0, len(values), rows):
        yield from values.slice(start, rows).to_pylist()
