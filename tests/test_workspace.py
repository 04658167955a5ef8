"""Working folders."""

from __future__ import annotations

from logpulse.sources.workspace import checkpoint_root, new_work_dir, table_path


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()
    assert table_path("/data/", "request_log") == "/data/request_log.parquet"
