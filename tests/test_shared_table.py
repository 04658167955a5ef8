"""Batches and streams that fill one request table."""

from __future__ import annotations

from logpulse.operators.framing import publishable_messages
from logpulse.operators.parsing import ingest_lines
from logpulse.plans import streams
from logpulse.sources.topics import write_message_files
from tests.conftest import canon


def test_no_writer_hides_or_repeats_rows(spark, scratch):
    # Invented log lines; the same ones come in by file and by message.
    text = '192.0.2.1 - - [2026-02-02 00:00:0{}] "GET /{} HTTP/1.1" 200 1'
    lines = spark.createDataFrame([(f"f{n % 3}", n // 3 + 1, text.format(n % 10, n)) for n in range(12)], "file_name string, line_no long, line string")
    first, rest = lines.where("file_name = 'f0'"), lines.where("file_name != 'f0'")
    folders = [f"{scratch}/one", f"{scratch}/two"]
    for folder, own in zip(folders, (first, rest)):
        write_message_files(publishable_messages(own, 2), folder)
    expected = canon(ingest_lines(lines.union(lines)).collect())
    assert canon(streams.ingest_in_turn([first, rest], folders, f"{scratch}/work").collect()) == expected
    assert canon(streams.ingest_in_turn([], folders, f"{scratch}/work").collect()) == expected
    write_message_files(publishable_messages(first, 2), folders[1])
    assert streams.ingest_in_turn([], folders, f"{scratch}/work").count() == len(expected) + first.count()
