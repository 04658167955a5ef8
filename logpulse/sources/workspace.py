"""Where jobs put the tables, checkpoints and reports they write.

On a cluster this is a folder under ``spark.checkpoint.dir``, which must
name storage every executor shares (HDFS, S3, ...). Only a local-mode
session without that setting gets a fresh temporary folder, which is then
also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on demand in local mode."""
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at storage all executors share"
        )
    root = tempfile.mkdtemp(prefix="logpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one job run, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_back(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new folder and read them again, so that a
    lost executor costs a read and not the work before it. Later steps read only
    the columns they need, and Spark knows the size when it plans a join."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
