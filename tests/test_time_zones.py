"""Log times carry no zone: results must not depend on the session zone,
also across a daylight-saving switch."""

from __future__ import annotations

from datetime import datetime, timedelta

from logpulse.operators import analytics, forecast, parsing, reports
from logpulse.schema import REQUEST_SCHEMA


def _rows():
    # Made-up requests every 20 minutes around the 2026-03-08 switch in
    # America/New_York (02:00-03:00 does not exist there).
    start = datetime(2026, 3, 6)
    out = []
    for i in range(3 * 24 * 3):
        t = start + timedelta(minutes=20 * i)
        host = "a.example" if i % 2 else "b.example"
        out.append((host, t.strftime("%Y-%m-%d %H:%M:%S"), "GET", f"/p{i % 4}", "", 404 if i % 5 == 0 else 200, i, t.strftime("%a")))
    return out


def _results(spark):
    df = spark.createDataFrame(_rows(), REQUEST_SCHEMA)
    lines = spark.createDataFrame(
        [(f'{h} - - [{ts}] "GET {e} HTTP/1.1" {s} {n}',) for h, ts, _, e, _, s, n, _ in _rows()], "line string"
    )
    return {
        "spikes": sorted(map(tuple, analytics.hourly_status_spikes(df).collect())),
        "forecast": sorted(map(tuple, forecast.weekly_forecast(df, horizon_hours=48, recent_days=1).collect())),
        "sessions": sorted(map(tuple, analytics.host_sessions(df, 1800).collect())),
        "hours": sorted(map(tuple, reports.hourly_request_counts(df).collect())),
        "daily": sorted(map(tuple, reports.daily_status_counts(df).collect())),
        "parsed": sorted(map(tuple, parsing.ingest_lines(lines).collect())),
    }


def test_results_do_not_depend_on_session_zone(spark):
    utc = _results(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = _results(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert any(h[0] == "2026-03-08 02:00:00" for h in utc["hours"])
    for name in utc:
        assert local[name] == utc[name], name
