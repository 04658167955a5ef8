"""The command-line jobs, run in-process on the test session."""

from __future__ import annotations

import pytest

from logpulse.__main__ import main
from logpulse.schema import MESSAGE_SCHEMA
from logpulse.sources.files import read_requests


def test_ingest_files_then_report(spark, scratch):
    # Made-up log lines for the test.
    lines = [
        '10.0.0.1 - - [2024-01-07 10:00:00] "GET /a HTTP/1.1" 404 5',
        '10.0.0.2 - - [2024-01-07 11:00:00] "GET /a HTTP/1.1" 200 5',
        '10.0.0.2 - - [2024-01-08 11:00:00] "GET /b HTTP/1.1" 200 5',
        "junk",
    ]
    with open(f"{scratch}/access.log", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    main(["ingest-files", "--logs", f"{scratch}/access.log", "--table", f"{scratch}/table"], spark)
    assert spark.read.parquet(f"{scratch}/table").count() == 3
    main(["report", "--table", f"{scratch}/table", "--out", f"{scratch}/reports"], spark)
    report1 = spark.read.option("header", "true").csv(f"{scratch}/reports/top_endpoint_by_weekday").collect()
    assert sorted((r[0], r[1], int(r[2])) for r in report1) == [("Mon", "/b", 1), ("Sun", "/a", 2)]
    report2 = spark.read.option("header", "true").csv(f"{scratch}/reports/status_404_by_weekday").collect()
    assert [(r[0], int(r[1])) for r in report2] == [("Sun", 1)]


def test_ingest_messages_drains_a_folder(spark, scratch):
    value = '10.0.0.1 - - [2024-01-07 10:00:00] "GET /a HTTP/1.1" 404 5 || junk'.encode()
    spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], MESSAGE_SCHEMA).write.parquet(f"{scratch}/msgs")
    argv = ["ingest-messages", "--messages", f"{scratch}/msgs", "--table", f"{scratch}/t", "--checkpoint", f"{scratch}/c"]
    main(argv, spark)
    main(argv, spark)
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        main(["nope"])


def test_publish_to_message_files_then_consume_equals_batch_ingest(spark, scratch):
    import os

    from tests.conftest import canon

    os.makedirs(f"{scratch}/logs")
    # Made-up log lines for the test, with padding the producer strips.
    for f in range(3):
        with open(f"{scratch}/logs/access-{f}.log", "w") as fh:
            for i in range(25):
                fh.write(f' 10.0.{f}.{i} - - [2024-01-0{1 + i % 7} 10:{i:02d}:00] "GET /p{i % 4} HTTP/1.1" {404 if i % 3 else 200} {i}\t\n')
            fh.write("Bye....\n\n")
    main(["publish", "--logs", f"{scratch}/logs", "--batch", "7", "--messages", f"{scratch}/msgs"], spark)
    msgs = spark.read.parquet(f"{scratch}/msgs")
    assert msgs.where("key = X'53746F70'").count() == 3
    assert msgs.count() == 3 * (4 + 1)
    main(["ingest-messages", "--messages", f"{scratch}/msgs", "--table", f"{scratch}/t", "--checkpoint", f"{scratch}/c"], spark)
    main(["ingest-files", "--logs", f"{scratch}/logs", "--table", f"{scratch}/b"], spark)
    streamed = read_requests(spark, f"{scratch}/t").collect()
    batch = read_requests(spark, f"{scratch}/b").collect()
    assert len(batch) == 75 and canon(streamed) == canon(batch)
