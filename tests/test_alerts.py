"""Scanner alerts over a stream that is stopped and restarted."""

from __future__ import annotations

import random

import pytest

from logpulse.functions import seconds_text
from logpulse.plans import streams
from tests.conftest import canon

SCHEMA = (
    "row_id long, host string, timestamp string, status int, topic string, partition long, offset long, piece_no long"
)


def plain_alerts(rows, threshold=20, seconds=3600):
    """``rows``: row_id, host, t, line; errors only."""
    latest, taken, seen, alerted, alerts = {}, {}, set(), {}, []
    for number, host, t, line in sorted(rows):
        if host in latest and latest[host] - t >= seconds or line in seen:
            continue
        if host not in latest or t - latest[host] >= seconds:
            alerted[host] = False
        seen.add(line)
        taken.setdefault(host, []).append(t)
        latest[host] = max(latest.get(host, t), t)
        counted = [own for own in taken[host] if latest[host] - own < seconds]
        if len(counted) > threshold and not alerted[host]:
            alerted[host] = True
            alerts.append((number, host, min(counted), max(counted)))
    return alerts


@pytest.mark.parametrize("cuts", [(0, 900), (0, 301, 302, 610, 900)])
def test_alerts_do_not_depend_on_restarts(spark, scratch, cuts):
    # Invented errors: bursts and pauses, late ones, and lines that come in again.
    rng, rows, clock = random.Random(11), [], {}
    for number in range(900):
        host = rng.choice(("192.0.2.1", "192.0.2.1", "192.0.2.2", "h.example"))
        clock[host] = clock.get(host, 86400) + rng.choice((5, 60, 120, 150, 3600 if number % 9 == 0 else 70))
        late = rng.choice((0, 0, 0, 30, 2000, 3600, 5000))
        rows.append((number, host, clock[host] - late, number))
        if rng.random() < 0.1:
            _, host, t, line = rng.choice(rows[-40:])
            rows[-1] = (number, host, t, line)
    frame = spark.createDataFrame(rows, "row_id long, host string, t long, offset long").selectExpr("*", "'x' AS topic")
    stored = frame.select(
        "row_id", "host", seconds_text("t").alias("timestamp"), *(f.alias(n) for f, n in _constants(frame)), "topic", "offset"
    )
    noise = stored.selectExpr("row_id + 1000 AS row_id", "'' AS host", "timestamp", "status", "partition", "piece_no", "topic", "offset")
    noise = noise.union(noise.selectExpr("row_id + 1000", "'ok.example'", "timestamp", "200", "partition", "piece_no", "topic", "offset"))
    for low, high in zip(cuts, cuts[1:]):
        part = stored.where(f"row_id >= {low} AND row_id < {high}")
        part.unionByName(noise).repartition(3).write.mode("append").parquet(f"{scratch}/rows")
        stream = spark.readStream.schema(stored.schema).parquet(f"{scratch}/rows")
        found = streams.scanner_alerts(stream, f"{scratch}/work")
    times = spark.createDataFrame(plain_alerts(rows), "row_id long, host string, a long, b long")
    expected = times.select("row_id", "host", seconds_text("a"), seconds_text("b")).collect()
    assert len(expected) > 5 and canon(found.collect()) == canon(expected)


def _constants(frame):
    from pyspark.sql import functions as F

    return [(F.lit(404), "status"), (F.lit(0).cast("bigint"), "partition"), (F.lit(0).cast("bigint"), "piece_no")]
