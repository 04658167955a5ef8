"""Analytics checked against brute-force Python on small built tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from logpulse.operators import analytics, quality, reports
from logpulse.schema import REQUEST_SCHEMA


def _stamp(seconds: int) -> str:
    return (datetime(2024, 1, 1) + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _sessions_python(rows, gap=1800):
    by_host = {}
    for host, t, endpoint in rows:
        if host:
            by_host.setdefault(host, []).append((t, endpoint))
    out = []
    for host, items in by_host.items():
        items.sort()
        start = 0
        for i in range(1, len(items) + 1):
            if i == len(items) or items[i][0] - items[i - 1][0] > gap:
                part = items[start:i]
                out.append((host, _stamp(part[0][0]), _stamp(part[-1][0]), len(part), len({e for _, e in part})))
                start = i
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rng = random.Random(3)
    rows = []
    # Times near multiples of the gap, long chains crossing many buckets,
    # equal times and repeated rows; the host '' is ignored.
    for host in ["a.example", "b.example", "hot.example", ""]:
        t = rng.randint(0, 5000)
        for _ in range(300 if host == "hot.example" else 60):
            t += rng.choice([0, 1, 1799, 1800, 1801, 3600, 5, 900])
            rows.append((host, t, rng.choice(["/x", "/y", ""])))
    rows += rows[:20]
    df = spark.createDataFrame(
        [(h, _stamp(t), "GET", e, "", 200, 1, "Mon") for h, t, e in rows], REQUEST_SCHEMA
    )
    got = sorted(tuple(r) for r in analytics.host_sessions(df).collect())
    assert got == _sessions_python(rows)


def test_exact_quantiles_match_nearest_rank(spark):
    rng = random.Random(5)
    rows = []
    for day in ["Sun", "Mon", "Tue"]:
        for _ in range(rng.randint(1, 400)):
            size = rng.choice([rng.randint(0, 50), rng.randint(0, 10**6), rng.randint(0, 2**31 - 1), None])
            rows.append(("", "2024-01-07 10:00:00", "GET", "/", "", 200, size, day))
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = {r["day_of_week"]: (r["p50"], r["p90"], r["p99"]) for r in analytics.content_size_quantiles(df).collect()}
    for day in ["Sun", "Mon", "Tue"]:
        xs = sorted(r[6] for r in rows if r[7] == day and r[6] is not None)
        if not xs:
            assert day not in got
            continue
        n = len(xs)
        assert got[day] == tuple(xs[math.ceil(q * n / 100) - 1] for q in (50, 90, 99))
    approx = {r["day_of_week"]: r for r in analytics.approx_content_size_quantiles(df).collect()}
    assert set(approx) == set(got)


def test_heavy_endpoints_threshold(spark):
    rows = [("", "2024-01-07 10:00:00", "GET", "/hot", "", 200, 1, "Sun")] * 30
    rows += [("", "2024-01-07 10:00:00", "GET", f"/cold{i}", "", 200, 1, "Sun") for i in range(970)]
    rows += [("", "2024-01-07 10:00:00", "GET", "/edge", "", 200, 1, "Sun")] * 10
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = {r["endpoint"]: r["count_estimate"] for r in analytics.heavy_endpoints(df, 0.01).collect()}
    assert got == {"/hot": 30.0}


def test_spikes_count_empty_hours_as_zero(spark):
    rows = []
    for h in range(48):
        rows.append(("", _stamp(h * 3600), "GET", "/", "", 200, 1, "Mon"))
    rows += [("", _stamp(10 * 3600 + 5), "GET", "/", "", 404, 1, "Mon")] * 9
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = [tuple(r) for r in analytics.hourly_status_spikes(df).collect()]
    assert len(got) == 1 and got[0][0] == _stamp(10 * 3600) and got[0][1] == 9
    mean = 9 / 48
    assert math.isclose(got[0][2], mean)
    assert math.isclose(got[0][3], math.sqrt((9 - mean) ** 2 / 48 + 47 * mean**2 / 48))


def test_validation_rules(spark):
    rows = [
        ("a.bc", "2024-01-07 10:00:00", "GET", "/", "", 200, 1, "Sun"),
        ("a b.cd", "2024-01-07 10:00:00", "GET", "/", "", 1000, -1, "Mon"),
        ("", "2024-02-30 10:00:00", None, "/", "", None, None, "Fri"),
        ("", "2024-01-07\t10:00:00", "GET", "/", "", 200, 1, "Sun"),
    ]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = {r["rule"]: r["violations"] for r in quality.validate_requests(df).collect()}
    assert got == {
        "null_string": 1, "bad_timestamp": 2, "weekday_mismatch": 1,
        "bad_host": 1, "status_range": 1, "negative_size": 1,
    }


def test_new_hosts_and_share(spark):
    rows = [
        ("a.bc", "2024-01-07 10:00:00", "GET", "/", "", 200, 1, "Sun"),
        ("a.bc", "2024-01-08 10:00:00", "GET", "/", "", 404, 1, "Mon"),
        ("b.cd", "2024-01-08 11:00:00", "GET", "/", "", 500, 1, "Mon"),
        ("", "2024-01-08 11:00:00", "GET", "/", "", None, 1, "Mon"),
    ]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = sorted((str(r[0]), r[1], r[2]) for r in analytics.new_hosts_per_day(df).collect())
    assert got == [("2024-01-07", 1, 1), ("2024-01-08", 2, 1)]
    shares = {(r[0], r[1]): (r[2], r[3]) for r in reports.status_class_share_by_weekday(df).collect()}
    assert shares[("Mon", None)] == (1, 1 / 3) and shares[("Sun", 2)] == (1, 1.0)


def test_lateness_with_small_chunks_matches_brute_force(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for f in ["a.log", "b.log"]:
        best, late, worst, dated = None, 0, 0, 0
        for no in range(1, 200):
            t = 3600 * 24 + no * 60 + rng.choice([0, 0, 0, -7200, -86400 * 2, 3600])
            line = f'10.0.0.1 - - [{_stamp(t)}] "GET /x HTTP/1.1" 200 1' if no % 13 else "junk"
            rows.append((len(rows), f, no, line))
            if no % 13:
                dated += 1
                if best is not None and t < best:
                    late += 1
                    worst = max(worst, best - t)
                best = t if best is None else max(best, t)
        expected[f] = (dated, late, worst)
    # Made-up log lines; shuffled so that the input order carries no meaning.
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").repartition(3)
    for chunk in (1, 7, 64, 1 << 20):
        got = {r[0]: tuple(r[1:]) for r in quality.late_lines_per_file(df, chunk_lines=chunk).collect()}
        assert got == expected, chunk


def test_exact_quantiles_with_small_buckets(spark):
    rng = random.Random(12)
    rows = [("Sun", rng.choice([1, 2, 2, 3, 50, 51, 1000, rng.randint(0, 5000)])) for _ in range(777)]
    df = spark.createDataFrame(rows, "day_of_week string, content_size int")
    xs = sorted(v for _, v in rows)
    want = tuple(xs[math.ceil(q * len(xs) / 100) - 1] for q in (50, 90, 99))
    for shift in (0, 2, 5, 16):
        got = analytics.exact_quantiles(df, "day_of_week", "content_size", shift=shift).collect()[0]
        assert (got["p50"], got["p90"], got["p99"]) == want, shift
