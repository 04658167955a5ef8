"""Shared fixtures: one local Spark session and the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="logpulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str):
    """A DuckDB connection with views of the tables in ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in ("access_lines", "log_messages", "request_log", "traced_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def canon(rows):
    """Rows as a sorted list of tuples, floats rounded, for multiset equality."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
