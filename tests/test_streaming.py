"""Streams give the batch result, and restarts neither lose nor double rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from logpulse.operators import framing, reports
from logpulse.plans import streams
from logpulse.schema import MESSAGE_SCHEMA
from logpulse.sources.topics import read_message_stream
from tests.conftest import canon

# Made-up log lines for the tests (private addresses, invented paths).
LINES = [
    '10.0.0.%d - - [2024-01-%02d %02d:10:00] "GET /p%d HTTP/1.1" %d %d' % (i % 7, 1 + i % 9, i % 24, i % 5, 404 if i % 4 == 0 else 200, i)
    for i in range(120)
] + ["junk", "", "Bye...."]


def _messages(spark, lines, batch, copies=1):
    rows = []
    offset = 0
    for _ in range(copies):
        for k in range(0, len(lines), batch):
            value = " || ".join(lines[k : k + batch]).encode()
            rows.append((None, value, "t", k % 3, offset, None, 0))
            offset += 1
    rows.append((b"Stop", b"Bye....", "t", 0, offset, None, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _write_files(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    messages = _messages(spark, LINES, 7, copies=2)
    _write_files(messages, f"{scratch}/in", 3)
    first = streams.ingest_messages(spark, f"{scratch}/in", f"{scratch}/work", files_per_trigger=1)
    expected = canon(framing.parse_messages(messages).collect())
    assert canon(first.collect()) == expected
    again = streams.ingest_messages(spark, f"{scratch}/in", f"{scratch}/work")
    assert canon(again.collect()) == expected


def test_resume_after_new_arrival(spark, scratch):
    messages = _messages(spark, LINES, 5)
    _write_files(messages.where(F.col("offset") < 10), f"{scratch}/in", 2)
    streams.ingest_messages(spark, f"{scratch}/in", f"{scratch}/work")
    _write_files(messages.where(F.col("offset") >= 10), f"{scratch}/in", 2)
    final = streams.ingest_messages(spark, f"{scratch}/in", f"{scratch}/work")
    assert canon(final.collect()) == canon(framing.parse_messages(messages).collect())


def test_dedup_ingest_skips_copies_across_restarts(spark, scratch):
    messages = _messages(spark, LINES, 9, copies=1)
    _write_files(messages, f"{scratch}/in", 2)
    streams.ingest_messages_once_each(spark, f"{scratch}/in", f"{scratch}/work")
    _write_files(messages, f"{scratch}/in", 1)
    final = streams.ingest_messages_once_each(spark, f"{scratch}/in", f"{scratch}/work")
    assert canon(final.collect()) == canon(framing.parse_messages(messages).collect())


def test_running_reports_equal_batch_reports(spark, scratch):
    messages = _messages(spark, LINES, 4, copies=2)
    _write_files(messages, f"{scratch}/in", 3)
    batch = framing.parse_messages(messages)
    got404 = streams.running_404_counts(spark, f"{scratch}/in", f"{scratch}/r404")
    assert [tuple(r) for r in got404.collect()] == [tuple(r) for r in reports.status_counts_by_weekday(batch).collect()]
    top = streams.running_top_endpoint(spark, f"{scratch}/in", f"{scratch}/rtop")
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_endpoint_by_weekday(batch).collect()]
    hourly = streams.running_hourly_counts(spark, f"{scratch}/in", f"{scratch}/rhour")
    expected = reports.hourly_request_counts(batch).select("hour_start", "requests")
    assert canon(hourly.collect()) == canon(expected.collect())


def test_drain_and_report_writes_both_reports(spark, scratch):
    messages = _messages(spark, LINES, 10)
    _write_files(messages, f"{scratch}/in", 2)
    report1 = streams.drain_and_report(read_message_stream(spark, f"{scratch}/in"), f"{scratch}/work")
    batch = framing.parse_messages(messages)
    assert [tuple(r) for r in report1.collect()] == [tuple(r) for r in reports.top_endpoint_by_weekday(batch).collect()]
    report2 = spark.read.option("header", "true").csv(f"{scratch}/work/reports/status_404_by_weekday")
    assert [(r[0], int(r[1])) for r in report2.collect()] == [tuple(r) for r in reports.status_counts_by_weekday(batch).collect()]


def test_log_folder_ingest_and_progress(spark, scratch):
    folder = f"{scratch}/logs"
    import os

    os.makedirs(folder)
    for i in range(3):
        with open(f"{folder}/access-{i}.log", "w", newline="") as fh:
            fh.write("\r\n".join(" " + s + "\t" for s in LINES[i * 40 : (i + 1) * 40]) + "\n")
    got = streams.ingest_log_folder(spark, folder, f"{scratch}/work")
    again = streams.ingest_log_folder(spark, folder, f"{scratch}/work")
    lines = spark.createDataFrame([(s,) for s in LINES[:120]], "line string")
    from logpulse.operators.parsing import ingest_lines

    assert canon(got.collect()) == canon(ingest_lines(lines).collect()) == canon(again.collect())

    messages = _messages(spark, LINES, 6)
    _write_files(messages, f"{scratch}/in", 3)
    progress = streams.ingest_progress(spark, f"{scratch}/in", f"{scratch}/progress").collect()
    assert sum(r["rows"] for r in progress) == progress[0]["table_rows"] == framing.parse_messages(messages).count()


def test_lines_of_one_log_file_are_parsed_by_several_tasks(spark, tmp_path):
    from logpulse.operators.parsing import ingest_lines

    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text("\n".join(LINES) + "\n")
    got = streams.ingest_log_folder(spark, str(tmp_path / "logs"), str(tmp_path / "work"))
    lines = spark.createDataFrame([(s,) for s in LINES], "line string")
    assert canon(got.collect()) == canon(ingest_lines(lines).collect())
    # Every task that had rows wrote a file of its own.
    assert len(got.inputFiles()) == spark.sparkContext.defaultParallelism > 1


def test_running_top_endpoint_merges_leaders_across_triggers_and_restarts(spark, scratch):
    messages = _messages(spark, LINES, 3, copies=1)
    _write_files(messages.where(F.col("offset") < 20), f"{scratch}/in", 4)
    streams.running_top_endpoint(spark, f"{scratch}/in", f"{scratch}/rtop", files_per_trigger=1)
    _write_files(messages.where(F.col("offset") >= 20), f"{scratch}/in", 3)
    top = streams.running_top_endpoint(spark, f"{scratch}/in", f"{scratch}/rtop", files_per_trigger=1)
    batch = framing.parse_messages(messages)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_endpoint_by_weekday(batch).collect()]
    import os

    assert len([d for d in os.listdir(f"{scratch}/rtop/report") if d.startswith("batch=")]) >= 5


def _line(host, stamp, path="/w"):
    # Made-up log line for the test.
    return f'{host} - - [{stamp}] "GET {path} HTTP/1.1" 200 10'


def _message_file(spark, folder, lines, offset):
    value = " || ".join(lines).encode()
    spark.createDataFrame([(None, value, "t", 0, offset, None, 0)], MESSAGE_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def test_closed_hourly_windows_drop_lines_beyond_the_lateness_limit(spark, scratch):
    folder = f"{scratch}/in"
    # Files arrive one at a time; each drain resumes from the checkpoint.
    # First arrival moves the watermark to 10:05 (12:05 minus two hours).
    _message_file(spark, folder, [_line("a.ex", "2024-01-01 08:10:00"), _line("a.ex", "2024-01-01 09:20:00"),
                                  _line("a.ex", "2024-01-01 12:05:00")], 0)
    streams.closed_hourly_counts(spark, folder, f"{scratch}/work")
    # Second: 07:30 is behind the watermark and must be dropped; 10:40 and 10:50 are on time.
    _message_file(spark, folder, [_line("a.ex", "2024-01-01 07:30:00"), _line("a.ex", "2024-01-01 10:40:00"),
                                  _line("a.ex", "2024-01-01 10:50:00")], 1)
    streams.closed_hourly_counts(spark, folder, f"{scratch}/work")
    # Third moves the watermark to 13:30, closing the windows up to 13:00.
    _message_file(spark, folder, [_line("a.ex", "2024-01-01 15:30:00")], 2)
    got = {r["window_start"]: r["requests"] for r in streams.closed_hourly_counts(spark, folder, f"{scratch}/work").collect()}
    assert got == {
        "2024-01-01 08:00:00": 1,
        "2024-01-01 09:00:00": 1,
        "2024-01-01 10:00:00": 2,
        "2024-01-01 12:00:00": 1,
    }


def test_streaming_sessions_equal_batch_sessions_once_closed(spark, scratch):
    from logpulse.operators import analytics

    folder = f"{scratch}/in"
    lines = [_line("a.ex", "2024-01-01 08:00:00"), _line("a.ex", "2024-01-01 08:20:00"),
             _line("b.ex", "2024-01-01 08:05:00"), _line("a.ex", "2024-01-01 09:30:00")]
    _message_file(spark, folder, lines, 0)
    streams.streaming_host_sessions(spark, folder, f"{scratch}/work")
    # A later arrival moves the watermark to 12:00 and closes the morning visits.
    _message_file(spark, folder, [_line("b.ex", "2024-01-01 14:00:00")], 1)
    got = sorted(tuple(r) for r in streams.streaming_host_sessions(spark, folder, f"{scratch}/work").collect())
    batch = framing.parse_messages(spark.read.parquet(folder))
    closed = [
        (r["host"], r["session_start"], r["session_end"], r["requests"])
        for r in analytics.host_sessions(batch, 1800).collect()
        if r["session_end"] < "2024-01-01 11:30:00"
    ]
    assert got == sorted(closed)
    assert ("a.ex", "2024-01-01 08:00:00", "2024-01-01 08:20:00", 2) in got


def test_progress_lists_every_trigger(spark, scratch):
    name = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(name, "3")
    try:
        _write_files(_messages(spark, LINES, 5), f"{scratch}/in", 12)
        rows = streams.ingest_progress(spark, f"{scratch}/in", f"{scratch}/work").collect()
    finally:
        spark.conf.unset(name)
    assert [r["batch_id"] for r in rows] == list(range(len(rows))) and len(rows) > 3
    assert sum(r["rows"] for r in rows) == rows[0]["table_rows"]


def test_published_files_come_back_from_the_stream(spark, scratch):
    rows = [(f"f{n % 3}", n // 3 + 1, line) for n, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = streams.publish_and_consume(lines, scratch, batch=7)
    assert canon(got.collect()) == canon(framing.parse_messages(framing.publishable_messages(lines, 7)).collect())
    sent = spark.read.parquet(f"{scratch}/messages").orderBy("partition", "offset").collect()
    expected = {r["value"]: (r["file_name"], r["msg_no"]) for r in framing.publishable_messages(lines, 7).collect()}
    for partition in {r["partition"] for r in sent}:
        own = [r for r in sent if r["partition"] == partition]
        assert [r["offset"] for r in own] == list(range(len(own)))
        places = [expected[r["value"]] for r in own if r["key"] is None]
        assert places == sorted(places)
        assert own[-1]["key"] == b"Stop"
