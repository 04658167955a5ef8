"""Estimating jobs against exact answers, error bounds and held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logpulse.operators import analytics, forecast, reports
from logpulse.plans.common import request_log


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return request_log(spark, f"{data_root}/sf0.1")


def test_approx_distinct_hosts_within_five_percent(stored):
    exact = {r[0]: r[1] for r in reports.distinct_hosts_by_weekday(stored).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_hosts_by_weekday(stored).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 100 else 0.05 * n)


def test_few_hosts_are_counted_exactly(spark):
    # 400 groups stand for weekdays; each has 99 hosts of its own and one without a name.
    rows = spark.range(400 * 100).selectExpr(
        "id % 400 AS day_of_week", "if(id < 400, '', concat(id, '.example')) AS host"
    )
    found = reports.approx_distinct_hosts_by_weekday(rows.union(rows)).collect()
    assert len(found) == 400 and all(abs(r.hosts_estimate - 99) <= 1 for r in found)
    unnamed = reports.approx_distinct_hosts_by_weekday(rows.where("host = ''")).collect()
    assert {r.hosts_estimate for r in unnamed} == {0.0}


def test_approx_quantiles_within_rank_error(stored):
    sizes = {}
    for r in stored.where("content_size IS NOT NULL").select("day_of_week", "content_size").collect():
        sizes.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_content_size_quantiles(stored).collect():
        xs = sorted(sizes[r["day_of_week"]])
        n = len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i / n - q) for i in ranks) <= 0.01


def test_sampled_share_within_bound(stored):
    rows = stored.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("status") == 404, 1.0).otherwise(0.0)).alias("p")
    )
    exact = {r[0]: (r[1], r[2]) for r in rows.collect()}
    for r in analytics.sampled_status_share(stored).collect():
        n, p = exact[r[0]]
        assert abs(r[1] - p) <= 4 * math.sqrt(p * (1 - p) / (0.05 * n)) + 20 / n


def test_forecast_beats_flat_mean_on_held_out_week(stored):
    last = stored.agg(F.max("timestamp")).first()[0][:10]
    cutoff = F.date_sub(F.to_date(F.lit(last)), 6).cast("string")
    history = stored.where(F.col("timestamp") < cutoff)
    held_out = reports.hourly_request_counts(stored.where(F.col("timestamp") >= cutoff))
    actual = {r["hour_start"]: r["requests"] for r in held_out.collect()}
    predicted = {r["hour_start"]: r["requests_forecast"] for r in forecast.weekly_forecast(history).collect()}
    hours = [h for h in predicted if h[:10] < last]
    assert len(hours) >= 100
    first, end = history.agg(F.min("timestamp").cast("timestamp"), F.max("timestamp").cast("timestamp")).first()
    flat = history.count() / ((end - first).total_seconds() // 3600 + 1)
    model_error = sum(abs(predicted[h] - actual.get(h, 0)) for h in hours) / len(hours)
    flat_error = sum(abs(flat - actual.get(h, 0)) for h in hours) / len(hours)
    assert model_error < flat_error
