"""Reading log files, CSV reports and table compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logpulse.schema import REQUEST_SCHEMA
from logpulse.sources import files
from tests.conftest import canon


def test_read_lines_numbers_lines_for_any_terminator(spark, scratch):
    lines = ["first", "", "third\x0bwith vt", "fourth   inner", "", "last"]
    for name, sep in [("lf.log", "\n"), ("crlf.log", "\r\n"), ("cr.log", "\r")]:
        with open(f"{scratch}/{name}", "w", newline="") as fh:
            fh.write(sep.join(lines) + sep)
    with open(f"{scratch}/mixed.log", "w", newline="") as fh:
        fh.write("first\r\n\nthird\x0bwith vt\rfourth   inner\n\r\nlast\n")
    got = files.read_lines(spark, scratch).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_path"]), []).append((r["line_no"], r["line"]))
    for name in ["lf.log", "crlf.log", "cr.log", "mixed.log"]:
        assert sorted(by_file[name]) == list(enumerate(lines, start=1)), name


def test_read_lines_keeps_order_across_splits(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
        with open(f"{scratch}/big.log", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        got = sorted((r["line_no"], r["line"]) for r in files.read_lines(spark, f"{scratch}/big.log").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines, start=1))


def test_read_lines_missing_file_fails(spark, scratch):
    with pytest.raises(Exception):
        files.read_lines(spark, f"{scratch}/missing.log").collect()


def test_report_csv_round_trip_replaces_old_report(spark, scratch):
    # Made-up report rows with awkward text.
    rows = [("Sun", "", 3), ("Mon", 'a,"b"\\c', 2), ("Tue", "数据 é\nx", 1), ("Wed", "\\N", 4)]
    old = spark.createDataFrame([("Sat", "old", 9), ("Fri", "old", 8)], files.REPORT1_SCHEMA)
    files.write_report_csv(old, f"{scratch}/report")
    files.write_report_csv(spark.createDataFrame(rows, files.REPORT1_SCHEMA), f"{scratch}/report")
    back = files.read_report_csv(spark, f"{scratch}/report").collect()
    assert canon(back) == canon(rows)
    assert len([f for f in os.listdir(f"{scratch}/report") if f.endswith(".csv")]) == 1


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    rows = [("h.ex", "2024-01-07 10:00:00", "GET", f"/{i % 13}", "", None if i % 5 else 200, i % 3 or None, "Sun") for i in range(500)]
    df = spark.createDataFrame(rows + rows[:50], REQUEST_SCHEMA)
    df.repartition(25).write.parquet(f"{scratch}/small")
    out = files.compact_table(spark, f"{scratch}/small", f"{scratch}/big")
    assert canon(out.collect()) == canon(rows + rows[:50])
    assert len([f for f in os.listdir(f"{scratch}/big") if f.endswith(".parquet")]) == 1
    assert out.select(F.input_file_name()).distinct().count() == 1


def _requests(spark, host, n):
    rows = [(host, "2026-03-01 00:00:00", "GET", f"/{i}", "", 200, i, "Sun") for i in range(n)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_batch_and_stream_writers_share_a_table(spark, scratch):
    from logpulse.streaming import ingest

    table, logs = f"{scratch}/table", f"{scratch}/logs"
    os.makedirs(logs)
    with open(f"{logs}/a.log", "w") as out:
        out.write('h.example - - [2026-03-01 10:00:00] "GET /s HTTP/1.1" 200 5\n' * 4)
    files.append_requests(_requests(spark, "first", 5), table)
    for name in ("one", "two"):
        for _ in range(2):  # the second run finds nothing new
            ingest.drain(ingest.start_line_ingest(spark.readStream.text(logs), table, f"{scratch}/{name}", None))
    files.append_requests(_requests(spark, "last", 3), table)
    counts = {r["host"]: r["count"] for r in files.read_requests(spark, table).groupBy("host").count().collect()}
    assert counts == {"first": 5, "h.example": 8, "last": 3}


def test_tables_of_other_tools_and_unfinished_writes(spark, scratch):
    table = f"{scratch}/table"
    _requests(spark, "plain", 2).write.parquet(table)
    assert files.read_requests(spark, table).count() == 2
    files.append_requests(_requests(spark, "more", 3), table)
    _requests(spark, "cut off", 9).write.parquet(f"{table}/writer=batch-unfinished")
    os.remove(f"{table}/writer=batch-unfinished/_SUCCESS")
    assert files.read_requests(spark, table).count() == 5


def test_report_keeps_control_characters_at_the_ends(spark, scratch):
    rows = [("Sun", "/a\x1f", 1), ("Mon", " /b ", 2), ("Tue", "", 3), ("Wed", None, 4)]
    files.write_report_csv(spark.createDataFrame(rows, files.REPORT1_SCHEMA), f"{scratch}/report")
    assert canon(files.read_report_csv(spark, f"{scratch}/report").collect()) == canon(rows)
