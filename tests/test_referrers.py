"""Referrers of failed requests over a stream that is stopped and restarted."""

from __future__ import annotations

import random

import pytest

from logpulse.functions import seconds_text
from logpulse.plans import streams
from logpulse.sources.topics import read_message_stream
from logpulse.streaming import ingest, referrers
from tests.conftest import canon

HOSTS = ("192.0.2.1", "192.0.2.1", "192.0.2.2", "-")
PAGES = ("/", "/a", "/a?b=1", "/A")
REFERRERS = ("https://www.example.org{}", "x://{}", "http://h.example{}", "{}", "-", "http://h.example")


def plain_matches(rows):
    """``rows``: host (or ''), endpoint, status, t, page (or None)."""
    found = []
    for host, endpoint, status, t, page in rows:
        if status == 404 and page:
            views = [v for h, e, s, v, _ in rows if host and (h, e) == (host, page) and s in (200, 304) and 0 <= t - v <= 86400]
            found.append((host, page, endpoint, t, max(views, default=None)))
    return found


@pytest.mark.parametrize("parts", [1, 3])
def test_views_and_failures_meet_in_any_order(spark, scratch, parts):
    # Invented requests over some days, in no order of time; some lines come twice.
    rng, rows, lines = random.Random(17), [], []
    for n in range(500):
        host, endpoint, status = rng.choice(HOSTS), rng.choice(PAGES), rng.choice((200, 304, 404, 404, 500))
        t, own, pattern = 1772323200 + rng.randrange(0, 5 * 86400, 1800), rng.choice(PAGES), rng.choice(REFERRERS)
        page = own if "://" in pattern and "{}" in pattern else None
        rows.append([host if host != "-" else "", endpoint, status, t, page])
        lines.append((n, t, f'{host} - - [%s] "GET {endpoint} HTTP/1.1" {status} 5 "{pattern.format(own)}" "agent"'))
    rows, lines = rows + rows[:40], lines + [(n + 500, *line) for n, *line in lines[:40]]
    frame = spark.createDataFrame(lines, "n long, t long, line string").select("n", seconds_text("t").alias("at"), "line")
    text = frame.selectExpr("n", "CAST(replace(line, '%s', at) AS BINARY) AS value", "CAST(NULL AS BINARY) AS key")
    messages = text.selectExpr(
        "key", "value", "'t' AS topic", "0 AS partition", "n AS offset", "TIMESTAMP '2026-03-01' AS timestamp", "0 AS timestampType"
    )
    for part in range(parts):
        messages.where(f"offset % {parts} = {part}").write.mode("append").parquet(f"{scratch}/messages")
        found = streams.checked_referrers(spark, f"{scratch}/messages", f"{scratch}/work")
    times = spark.createDataFrame(plain_matches(rows), "host string, page string, endpoint string, a long, b long")
    expected = times.select("host", "page", "endpoint", seconds_text("a"), seconds_text("b")).collect()
    assert any(row[-1] for row in expected) and canon(found.collect()) == canon(expected)


def test_a_trigger_keeps_no_state_and_counts_once_when_repeated(spark, scratch):
    # Made-up lines: a view, and a failure that names it as referrer.
    line = '192.0.2.1 - - [2026-03-01 10:00:0{}] "GET {} HTTP/1.1" {} 5 "{}" "agent"'
    lines = [line.format(1, "/a", 200, "-"), line.format(2, "/b", 404, "http://h.example/a")]
    text = spark.createDataFrame([(n, one) for n, one in enumerate(lines)], "n long, line string")
    text.selectExpr(
        "CAST(NULL AS BINARY) AS key", "CAST(line AS BINARY) AS value", "'t' AS topic", "0 AS partition", "n AS offset",
        "TIMESTAMP '2026-03-01' AS timestamp", "0 AS timestampType",
    ).write.parquet(f"{scratch}/messages")
    # The second checkpoint knows nothing of the first trigger, as after a stop before its commit.
    for checkpoint in ("first", "second"):
        source = read_message_stream(spark, f"{scratch}/messages")
        progress = ingest.drain(referrers.start_referrer_check(source, f"{scratch}/out", f"{scratch}/{checkpoint}"))
        assert [list(trigger.stateOperators) for trigger in progress] == [[]]
        found = [tuple(row) for row in referrers.latest_matches(spark, f"{scratch}/out").collect()]
        assert found == [("192.0.2.1", "/a", "/b", "2026-03-01 10:00:02", "2026-03-01 10:00:01")]
