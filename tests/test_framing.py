"""Packing and unpacking messages, checked against plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.operators import framing
from logpulse.plans import messages as message_jobs
from tests import plain_rules
from tests.conftest import canon

MESSAGE_DDL = "key binary, value binary, topic string, partition int, offset long"


def _lines_df(spark, lines, file_name="f.log"):
    return spark.createDataFrame(
        [(file_name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string"
    )


@pytest.mark.parametrize("n,batch,sizes", [(5, 2, [2, 2, 1]), (4, 2, [2, 2]), (1, 1000, [1])])
def test_pack_sizes(spark, n, batch, sizes):
    packed = framing.pack_lines(_lines_df(spark, [f"l{i}" for i in range(n)]), batch)
    got = [r["lines"] for r in packed.orderBy("msg_no").collect()]
    assert got == sizes


def test_pack_rejects_bad_batch(spark):
    with pytest.raises(ValueError):
        framing.pack_lines(_lines_df(spark, ["a"]), 0)


def test_end_marker_only_message_gives_no_requests(spark):
    df = spark.createDataFrame([(b"Stop", b"Bye....", "t", 0, 0)], MESSAGE_DDL)
    assert framing.parse_messages(df).count() == 0
    counts = framing.message_line_counts(df).collect()[0]
    assert counts["end_marker"] is True and counts["lines"] == 1 and counts["value_bytes"] == 7


def test_separator_inside_line_and_null_payload(spark):
    # Made-up log line for the test.
    base = '10.0.0.1 - - [2024-01-07 10:00:00] "GET /a HTTP/1.1" 200 512'
    inner = base.replace("/a ", "/a || ")
    rows = [
        (None, inner.encode(), "t", 0, 0),
        (None, base.replace("/a", "/a||b").encode(), "t", 0, 1),
        (None, None, "t", 0, 2),
        (None, b"", "t", 0, 3),
        (None, base.encode(), "t", 0, 4),
        (None, base.encode(), "t", 0, 5),
    ]
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    pieces = framing.unpack_lines(df).collect()
    assert [(r["offset"], r["piece_no"]) for r in sorted(pieces, key=lambda r: (r["offset"], r["piece_no"]))] == [
        (0, 0), (0, 1), (1, 0), (3, 0), (4, 0), (5, 0)
    ]
    parsed = framing.parse_messages(df).collect()
    first = [r for r in parsed if r["timestamp"] and r["method"] == ""]
    assert len(first) == 1 and first[0]["status"] is None and first[0]["content_size"] is None
    assert sum(r["endpoint"] == "/a" for r in parsed) == 2  # the same message twice counts twice
    assert sum(r["endpoint"] == "/a||b" for r in parsed) == 1
    counts = {r["offset"]: r for r in framing.message_line_counts(df).collect()}
    assert counts[2]["lines"] == 0 and counts[2]["value_bytes"] is None and counts[2]["end_marker"] is False
    assert counts[3]["lines"] == 1


def test_decoding_replaces_bad_bytes_like_python(spark):
    # Deliberately corrupted UTF-8, made up for the test.
    values = [b"a\xe9b", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xafA", b"ok \xe9t\xe9 || x"]
    df = spark.createDataFrame([(None, v, "t", 0, i) for i, v in enumerate(values)], MESSAGE_DDL)
    got = {r["offset"]: r["text"] for r in framing.decode_messages(df).collect()}
    assert got == {i: v.decode("utf-8", "replace") for i, v in enumerate(values)}


_line = st.lists(st.sampled_from(list("ab |-x") + ["é", "\t", "||"]), max_size=12).map("".join).filter(
    lambda s: " || " not in s and not s.endswith(" ||")
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=25), st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=4))
def test_pack_then_unpack_round_trip(spark, lines, batch, parts):
    df = _lines_df(spark, lines).repartition(parts)
    packed = framing.pack_lines(df, batch, strip=False)
    assert sum(r["lines"] for r in packed.collect()) == len(lines)
    msgs = packed.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("msg_no").alias("offset"),
    )
    back = framing.unpack_lines(msgs).orderBy("offset", "piece_no").collect()
    assert [r["line"] for r in back] == lines


def _python_messages(tables):
    return pq.read_table(f"{tables}/log_messages.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_jobs_match_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = _python_messages(tables)
    decoded = {(r["topic"], r["partition"], r["offset"]): (None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in rows}
    got = {(r[0], r[1], r[2]): r[3] for r in message_jobs.decode_messages(spark, tables).collect()}
    assert got == decoded

    pieces = [(r["topic"], r["partition"], r["offset"], i, p) for r in rows for i, p in enumerate(plain_rules.unpack(r["value"]))]
    assert canon(message_jobs.unpack_lines(spark, tables).collect()) == canon(pieces)

    parsed = [plain_rules.parse(p) for r in rows for p in plain_rules.unpack(r["value"])]
    expected = [p for p in parsed if p[7] is not None]
    assert canon(message_jobs.parse_messages(spark, tables).collect()) == canon(expected)

    distinct = {r["value"] for r in rows if r["value"] is not None}
    once = [plain_rules.parse(p) for v in distinct for p in plain_rules.unpack(v)]
    assert canon(message_jobs.dedup_redelivered_messages(spark, tables).collect()) == canon([p for p in once if p[7]])

    marker = [
        (r["topic"], r["partition"], r["offset"], len(plain_rules.unpack(r["value"])),
         None if r["value"] is None else len(r["value"]), r["key"] == b"Stop" and r["value"] == b"Bye....")
        for r in rows
    ]
    assert canon(message_jobs.message_line_counts(spark, tables).collect()) == canon(marker)


def test_publish_has_one_end_marker_per_file(spark, sf001):
    out = message_jobs.publish_log_file(spark, sf001).collect()
    markers = [r for r in out if r["key"] == b"Stop"]
    files = {r["file_name"] for r in out}
    assert len(markers) == len(files)
    for m in markers:
        data = [r["msg_no"] for r in out if r["file_name"] == m["file_name"] and r["key"] is None]
        assert m["msg_no"] == max(data) + 1 and sorted(data) == list(range(len(data)))


def test_published_messages_are_stored_in_order(spark, sf001):
    published = message_jobs.publish_log_file(spark, sf001, batch=500)
    folder = published.inputFiles()[0].rpartition("/")[0]
    stored = spark.read.parquet(folder).orderBy("partition", "offset").collect()
    assert len(stored) == published.count() > 0
    for name in {row.file_name for row in stored}:
        own = [row for row in stored if row.file_name == name]
        assert [row.msg_no for row in own] == list(range(len(own))) and len({row.partition for row in own}) == 1
        assert [row.key is not None for row in own] == [False] * (len(own) - 1) + [True]
