"""Weekday reports on small hand-built request tables."""

from __future__ import annotations

import math
from datetime import datetime

from logpulse.operators import analytics, forecast
from logpulse.operators import reports
from logpulse.schema import REQUEST_SCHEMA, WEEKDAYS


def _requests(spark, rows):
    """Made-up request rows for the tests."""
    full = [(h, t, "GET", e, "HTTP/1.1", s, 10, d) for (h, t, e, s, d) in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def test_ties_go_to_smallest_endpoint_and_empty_weekday_is_absent(spark):
    rows = [
        ("a.bc", "2024-01-07 10:00:00", "/b", 200, "Sun"),
        ("a.bc", "2024-01-07 10:00:00", "/a", 404, "Sun"),
        ("a.bc", "2024-01-08 10:00:00", "", 200, "Mon"),
        ("a.bc", "2024-01-08 10:00:00", "", None, "Mon"),
        ("a.bc", "2024-01-08 10:00:00", "/Z", 404, "Mon"),
        ("a.bc", "2024-01-09 10:00:00", "/x", 200, "Tue"),
    ]
    df = _requests(spark, rows)
    top = [tuple(r) for r in reports.top_endpoint_by_weekday(df).collect()]
    assert top == [("Sun", "/a", 1), ("Mon", "", 2), ("Tue", "/x", 1)]
    assert [tuple(r) for r in reports.status_counts_by_weekday(df).collect()] == [("Sun", 1), ("Mon", 1)]
    for day in WEEKDAYS:
        single = [tuple(r) for r in reports.top_endpoint(df, day).collect()]
        assert single == [t[1:] for t in top if t[0] == day]
    assert reports.row_count(df).collect()[0][0] == 6
    assert reports.on_weekday(df, "sun").count() == 0


def test_top_k_ranks(spark):
    rows = [("h%d.example" % (i % 4), "2024-01-07 10:00:00", "/e%d" % (i % 3), 200, "Sun") for i in range(11)]
    df = _requests(spark, rows)
    hosts = [tuple(r) for r in reports.top_hosts_by_weekday(df, 3).collect()]
    assert hosts == [("Sun", 1, "h0.example", 3), ("Sun", 2, "h1.example", 3), ("Sun", 3, "h2.example", 3)]
    overall = [tuple(r) for r in reports.top_endpoints_overall(df, 2).collect()]
    assert overall == [(1, "/e0", 4), (2, "/e1", 4)]


def test_report_plans_prune_and_push_down(spark, sf001):
    from logpulse.plans.common import request_log

    df = request_log(spark, sf001)
    plan = reports.status_counts_by_weekday(df)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,404)]" in plan
    assert "ReadSchema: struct<status:int,day_of_week:string>" in plan
    top_plan = reports.top_endpoint_by_weekday(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top_plan
    assert "ReadSchema: struct<endpoint:string,day_of_week:string>" in top_plan
    for report in (reports.top_endpoint_by_weekday(df), reports.status_counts_by_weekday(df)):
        text = report._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text


def test_ingest_plan_is_one_codegen_stage_without_python(spark, sf001):
    from logpulse.operators.parsing import ingest_lines
    from logpulse.plans.common import access_lines

    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    plan = ingest_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    spread_plan = access_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in spread_plan


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    from logpulse.operators import analytics
    from logpulse.plans.common import request_log

    base = request_log(spark, sf001)
    expected = None
    for parts in (1, 3, 7):
        df = base.repartition(parts)
        got = (
            [tuple(r) for r in reports.top_endpoint_by_weekday(df).collect()],
            [tuple(r) for r in reports.status_counts_by_weekday(df).collect()],
            [tuple(r) for r in reports.top_hosts_by_weekday(df).collect()],
            sorted(tuple(r) for r in analytics.content_size_quantiles(df).collect()),
        )
        expected = expected or got
        assert got == expected


def _at(spark, rows):
    rows = [(host, ts, "GET", "/", "", status, 1, "Sun") for host, ts, status in rows]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_weekday_without_named_hosts_counts_none(spark):
    got = reports.distinct_hosts_by_weekday(_at(spark, [("", "2026-03-01 00:00:00", 200)] * 2)).collect()
    assert [tuple(r) for r in got] == [("Sun", 0)]


def test_a_wrong_clock_costs_no_rows(spark):
    # Invented: two clocks far off, and 30 missing pages in one hour.
    rows = [("a", "0001-01-01 00:00:00", 200), ("a", "9999-12-31 23:00:00", 200)]
    rows += [("a", "2026-03-01 10:30:00", 404)] * 30
    hours = (datetime(9999, 12, 31, 23) - datetime(1, 1, 1)).days * 24 + 24
    (spike,) = analytics.hourly_status_spikes(_at(spark, rows)).collect()
    assert spike["hour_start"] == "2026-03-01 10:00:00" and spike["not_found"] == 30
    assert math.isclose(spike["mean"], 30 / hours) and math.isclose(spike["sd"], math.sqrt(900 / hours - (30 / hours) ** 2))
    assert forecast.weekly_forecast(_at(spark, rows[:1] + rows[2:])).count() == 168
