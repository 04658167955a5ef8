"""Message topics (Kafka) and message files.

Spark's Kafka connector (``spark-sql-kafka-0-10_2.13`` matching the Spark
version) must be on the classpath for :func:`subscribe` and
:func:`publish`; message files need nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.schema import END_MARKER_KEY, END_MARKER_VALUE, MESSAGE_SCHEMA


def kafka_source_options(
    broker: str, topic: str, group_id: str | None = None, **extra: str
) -> dict[str, str]:
    """Options of a Kafka stream read from the earliest offset."""
    options = {
        "kafka.bootstrap.servers": broker,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    options.update(extra)
    return options


def subscribe(
    spark: SparkSession, broker: str, topic: str, group_id: str | None = None, **extra: str
) -> DataFrame:
    """Read a topic as a stream of messages (key, value, topic, partition,
    offset, timestamp, timestampType). ``extra`` passes source options such
    as ``maxOffsetsPerTrigger`` or ``minPartitions``."""
    return spark.readStream.format("kafka").options(**kafka_source_options(broker, topic, group_id, **extra)).load()


def kafka_sink_options(broker: str, topic: str) -> dict[str, str]:
    """Options of a Kafka batch write."""
    return {"kafka.bootstrap.servers": broker, "topic": topic}


def publish(messages: DataFrame, broker: str, topic: str) -> None:
    """Send ``file_name, msg_no, key, value`` rows to a topic, each file's
    messages in ``msg_no`` order and its end marker last.

    A topic keeps the order in which one sender sends, so each file has one
    task; files are sent in parallel, and sorting them spills to disk."""
    in_order = messages.repartition("file_name").sortWithinPartitions("file_name", "msg_no")
    in_order.select("key", "value").write.format("kafka").options(**kafka_sink_options(broker, topic)).save()


def write_message_files(
    messages: DataFrame, folder: str, topic: str = "logs", partitions: int = 16, keep: Sequence[str] = ()
) -> None:
    """Append ``file_name, msg_no, key, value`` messages to a folder of
    Parquet message files with the topic reader's columns, as a broker-less
    transport for :func:`read_message_stream`.

    Messages of one file share a partition, in which their offsets follow
    ``msg_no`` without gaps. Offsets come from the files' message counts, so
    a file's messages may be written by any number of tasks. ``keep`` names
    columns of ``messages`` to store beside the topic reader's."""
    partition = F.pmod(F.hash("file_name"), F.lit(partitions))
    before = Window.partitionBy("partition").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        messages.groupBy("file_name")
        .agg((F.max("msg_no") + 1).alias("messages"))
        .withColumn("partition", partition)
        .select(
            F.col("file_name").alias("_file"), "partition", F.coalesce(F.sum("messages").over(before), F.lit(0)).alias("start")
        )
    )
    (
        messages.join(starts, F.col("file_name").eqNullSafe(F.col("_file")))
        .select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            (F.col("start") + F.col("msg_no")).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            *keep,
        )
        .write.mode("append")
        .parquet(folder)
    )


def read_message_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet message files dropped into ``folder`` as a stream with
    the declared message schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Messages with the reader's column names (``timestampType`` in that case)."""
    cols = {c.lower(): c for c in messages.columns}
    return messages.select(*[F.col(cols[f.name.lower()]).alias(f.name) for f in MESSAGE_SCHEMA.fields if f.name.lower() in cols])
