"""Repeated and undated input, against plain versions over small invented logs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from logpulse.operators import parsing, redelivery, rotation
from logpulse.plans import common, lines, tables
from logpulse.sources import files
from tests.conftest import canon, duck

LINES = "file_name string, line_no long, line_id long, line string"


def plain_overlaps(rows):
    """Lines each file repeats from the end of the one before it in its folder."""
    own = defaultdict(list)
    for name, *key in rows:
        own[name].append(key)
    folders = defaultdict(list)
    for name, entries in own.items():
        entries.sort(key=lambda e: e[:2])
        folders[name.rpartition("/")[0]].append((min(e[1] for e in entries), name))
    dropped = {}
    for names in folders.values():
        names.sort()
        for (_, before), (_, after) in zip(names, names[1:]):
            a, b = ([e[2] for e in own[name]] for name in (before, after))
            size = max((k for k in range(min(len(a), len(b)) + 1) if b[:k] == a[len(a) - k :]), default=0)
            dropped |= {entry[1]: after for entry in own[after][:size]}
    return dropped


def check_overlaps(spark, rows):
    df = spark.createDataFrame(rows, LINES).repartition(5)
    kept = {r.line_id for r in rotation.drop_repeated_starts(df).collect()}
    assert kept == {row[2] for row in rows} - set(plain_overlaps(rows))


def test_overlaps_of_every_length(spark):
    rows, number = [], 0
    first = [f"line {n}" for n in range(40)]
    repeats = {"none": ["x"], "whole": first[:], "tail": first[-7:] + ["new"], "false start": first[-7:-1] + ["new"]}
    repeats |= {"one line": [first[-1], first[-1], "new"], "longer": first + ["new"], "inner": first[3:9]}
    for folder, second in repeats.items():
        for name, texts in (("b.log", first), ("a.log", second), ("c.log", second[-1:] + ["end"])):
            for n, text in enumerate(texts):
                number += 1
                rows.append((f"/{folder}/{name}", n // 2, number, text))
    rows += [("plain.log", 1, 1000, ""), ("/root.log", 1, 1001, ""), ("/root.log", 2, 1002, "")]
    check_overlaps(spark, rows)


def test_overlaps_of_lines_that_repeat_themselves(spark):
    rng, rows = random.Random(8), []
    for folder in range(30):
        for name in range(3):
            for n in range(rng.randint(1, 9)):
                rows.append((f"{folder}/{name}", n, len(rows), rng.choice(("", "a", "a", "b"))))
    check_overlaps(spark, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rotated_logs_are_stored_once(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = common.access_lines(spark, path).select("file_name", "line_no", "line_id", "line").collect()
    dropped = plain_overlaps([tuple(r) for r in rows])
    parsed = parsing.parse_and_gate(parsing.strip_lines(common.access_lines(spark, path)), keep=["line_id"]).collect()
    assert dropped
    assert canon(tables.ingest_rotated_logs(spark, path).collect()) == canon(r for r in parsed if r.line_id not in dropped)


# Times made up for the test, with what should become of them.
TIMES = {
    "[2026-02-03T04:05:06]": "2026-02-03 04:05:06",
    "[2026-02-03\t04:05:06.789 +0100]": "2026-02-03 04:05:06",
    "[2026-02-03 04:05:06.1Z]": "2026-02-03 04:05:06",
    "[03/Feb/2026:23:59:59 -0500]": "2026-02-03 23:59:59",
    "[03/Feb/2026:04:05:06]": "2026-02-03 04:05:06",
    "[x] [03/Feb/2026:04:05:06Z]": "2026-02-03 04:05:06",
    "[03/feb/2026:04:05:06]": None,
    "[30/Feb/2026:04:05:06]": None,
    "[2026-02-03T24:00:00]": None,
    "[2026-02-03T04:05:60]": None,
    "[2026-02-03T04:05:06.]": None,
    "[2026-02-03T04:05:06+0100]": None,
    "[2026-02-30 04:05:06] [03/Feb/2026:04:05:06]": None,
    "[٢026-02-03T04:05:06]": None,
    "no time": None,
}


def test_times_in_other_layouts(spark):
    texts = [f' host.example - - {time} "GET /a HTTP/1.1" 200 5 ' for time in TIMES]
    rows = parsing.recover_undated(spark.createDataFrame([(t,) for t in texts], "line string")).collect()
    assert [r.day_of_week and r.timestamp for r in rows] == list(TIMES.values())
    assert {(r.host, r.endpoint, r.status, r.content_size) for r in rows} == {("host.example", "/a", 200, 5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_and_lost_lines_add_up(spark, data_root, folder, monkeypatch):
    path, made = f"{data_root}/{folder}", []
    monkeypatch.setattr(tables, "new_work_dir", lambda *a: made.append(new_dir(*a)) or made[-1])
    recovered = tables.recover_undated_lines(spark, path).collect()
    undated = {r.line_id: r.line for r in lines.undated_lines(spark, path).collect()}
    lost = spark.read.parquet(f"{made[0]}/quarantine").collect()
    assert recovered and {r.line_id for r in recovered} | {r.line_id for r in lost} == set(undated)
    assert len(recovered) + len(lost) == len(undated)
    for row in recovered:
        assert datetime.strptime(row.timestamp, "%Y-%m-%d %H:%M:%S").strftime("%a") == row.day_of_week
        digits = re.sub(r"\D", "", row.timestamp[8:10] + row.timestamp[11:])
        assert digits[2:] in re.sub(r"\D", "", undated[row.line_id])
    stored = files.read_requests(spark, f"{made[0]}/table").count()
    assert stored == len(recovered) + tables.batch_ingest_lines(spark, path).count()


def new_dir(spark, name):
    from logpulse.sources.workspace import new_work_dir

    return new_work_dir(spark, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeats_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = [tuple(r) for r in tables.trace_repeated_requests(spark, path).collect()]
    assert got and canon(got) == canon(duck(path).execute(tables.TRACE_REPEATED_REQUESTS_SQL).fetchall())


def test_a_message_that_differs_in_one_row_is_no_copy(spark):
    def message(offset, run, endpoints):
        rows = [("h.example", "2026-02-02 00:00:00", "GET", e, "", None, None, "Mon") for e in endpoints]
        return [(*row, run, "t", 0, offset, n) for n, row in enumerate(rows)]

    rows = message(0, 1, "abc") + message(1, 1, "abd") + message(2, 1, "ab") + message(3, 1, "acb")
    rows += message(1, 2, "abd") + message(4, 2, "abc") + message(4, 3, "abc") + message(5, 3, "aaa")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.REQUEST_SCHEMA)
    df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)],
        f"{schema}, run_id long, topic string, partition long, offset long, piece_no long, row_id long",
    )
    traced = redelivery.trace_repeats(df).where("cause IS NOT NULL").select("row_id", "cause", "first_row_id")
    first = {11 + n: ("restart", 3 + n) for n in range(3)} | {14 + n: ("redelivery", n) for n in range(3)}
    first |= {17 + n: ("restart", 14 + n) for n in range(3)}
    assert {r.row_id: (r.cause, r.first_row_id) for r in traced.collect()} == first
