"""Kafka source and sink settings (no broker is needed for these)."""

from __future__ import annotations

from logpulse.schema import MESSAGE_SCHEMA
from logpulse.sources import topics


def test_source_reads_from_earliest_with_group_id():
    opts = topics.kafka_source_options("b:9092", "weblogs", group_id="g1", maxOffsetsPerTrigger="1000")
    assert opts["kafka.bootstrap.servers"] == "b:9092"
    assert opts["subscribe"] == "weblogs"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "g1"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert "kafka.group.id" not in topics.kafka_source_options("b:9092", "weblogs")


def test_sink_options():
    assert topics.kafka_sink_options("b:9092", "weblogs") == {"kafka.bootstrap.servers": "b:9092", "topic": "weblogs"}


def test_message_schema_matches_topic_reader_layout(spark, sf001):
    assert MESSAGE_SCHEMA.fieldNames() == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    from logpulse.plans.common import log_messages

    df = log_messages(spark, sf001)
    assert df.columns == MESSAGE_SCHEMA.fieldNames()
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in MESSAGE_SCHEMA.fields]
