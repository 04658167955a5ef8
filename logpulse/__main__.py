"""Command-line jobs: ``python -m logpulse <command> ...`` (or the same
module through ``spark-submit``). The Spark session comes from the
environment (``spark-submit`` options or ``SparkSession.builder``).

Commands:

* ``publish --logs PATH --batch 1000 (--broker HOST:PORT --topic NAME |
  --messages PATH)``: the producer. Strip each log file's lines, pack them
  into messages of ``batch`` lines, add an end marker per file, and send
  them to a Kafka topic or append them to a folder of message files.
* ``ingest-files --logs PATH --table PATH``: strip, parse and gate plain-text
  log files and append the rows to a Parquet request table.
* ``ingest-topic --broker HOST:PORT --topic NAME --table PATH --checkpoint PATH
  [--drain | --interval "10 seconds"]``: the streaming ingest from Kafka.
* ``ingest-messages --messages PATH --table PATH --checkpoint PATH``: the
  same ingest from a folder of message files, drained.
* ``report --table PATH --out PATH``: count the table and write report 1
  (top endpoint per weekday) and report 2 (404s per weekday) as CSV.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from logpulse.operators import framing
from logpulse.operators.parsing import ingest_lines
from logpulse.plans.tables import write_reports
from logpulse.sources import files, topics
from logpulse.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logpulse", description="Access-log ingest and reports on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    p = commands.add_parser("publish", help="pack log files into messages and publish them")
    p.add_argument("--logs", required=True, help="log file, folder or glob")
    p.add_argument("--batch", type=int, default=1000, help="lines per message")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--broker", help="Kafka bootstrap servers (needs --topic)")
    target.add_argument("--messages", help="folder of message files to append to")
    p.add_argument("--topic", default="logs")

    p = commands.add_parser("ingest-files", help="batch ingest of plain-text log files")
    p.add_argument("--logs", required=True, help="log file, folder or glob")
    p.add_argument("--table", required=True, help="Parquet request table to append to")

    p = commands.add_parser("ingest-topic", help="streaming ingest from a Kafka topic")
    p.add_argument("--broker", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--group-id", default=None)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    mode = p.add_mutually_exclusive_group()
    mode.add_argument("--drain", action="store_true", help="process the backlog, then stop")
    mode.add_argument("--interval", default="10 seconds", help="trigger interval of a continuous run")

    p = commands.add_parser("ingest-messages", help="drain a folder of message files into the table")
    p.add_argument("--messages", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)

    p = commands.add_parser("report", help="count the table and write both weekday reports as CSV")
    p.add_argument("--table", required=True)
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or SparkSession.builder.appName(f"logpulse {args.command}").getOrCreate()
    if args.command == "publish":
        lines = files.read_lines(spark, args.logs).withColumnRenamed("file_path", "file_name")
        messages = framing.publishable_messages(lines, args.batch)
        if args.broker:
            topics.publish(messages, args.broker, args.topic)
        else:
            topics.write_message_files(messages, args.messages, args.topic)
    elif args.command == "ingest-files":
        lines = spark.read.text(args.logs).withColumnRenamed("value", "line")
        files.append_requests(ingest_lines(lines), args.table)
    elif args.command == "ingest-topic":
        source = topics.subscribe(spark, args.broker, args.topic, args.group_id)
        query = ingest.start_ingest(
            source, args.table, args.checkpoint, processing_time=None if args.drain else args.interval
        )
        ingest.drain(query)
    elif args.command == "ingest-messages":
        source = topics.read_message_stream(spark, args.messages)
        ingest.drain(ingest.start_ingest(source, args.table, args.checkpoint, processing_time=None))
    elif args.command == "report":
        write_reports(files.read_requests(spark, args.table), args.out).show(truncate=False)


if __name__ == "__main__":
    main()
