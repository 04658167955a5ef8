"""Transitions, PageRank, host clustering and the forecast on built data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

from logpulse.operators import forecast, graph
from logpulse.schema import REQUEST_SCHEMA


def _stamp(seconds: int) -> str:
    return (datetime(2024, 1, 1) + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _python_rank(rows, gap=1800):
    by_host = {}
    for host, t, e in rows:
        if host and e:
            by_host.setdefault(host, []).append((t, e))
    weights, nodes = {}, set()
    for items in by_host.values():
        items.sort()
        nodes |= {e for _, e in items}
        for (t1, a), (t2, b) in zip(items, items[1:]):
            if t2 - t1 <= gap:
                weights[(a, b)] = weights.get((a, b), 0) + 1
    order = sorted(nodes)
    idx = {e: i for i, e in enumerate(order)}
    n = len(order)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[idx[a]] += w
    r = np.full(n, 1 / n)
    for _ in range(5000):
        new = np.zeros(n)
        for (a, b), w in weights.items():
            new[idx[b]] += r[idx[a]] * w / out[idx[a]]
        new = 0.15 / n + 0.85 * (new + r[out == 0].sum() / n)
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    return weights, {e: r[idx[e]] for e in order}


def test_transitions_and_rank_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for host in ["a.ex", "b.ex", "c.ex", ""]:
        t = 0
        for _ in range(80):
            t += rng.choice([0, 0, 3, 1799, 1800, 1801, 4000])
            rows.append((host, t, rng.choice(["/a", "/b", "/c", "/d", "", "/sink"])))
    rows += rows[:10]
    df = spark.createDataFrame([(h, _stamp(t), "GET", e, "", 200, 1, "Mon") for h, t, e in rows], REQUEST_SCHEMA)
    weights, ranks = _python_rank(rows)
    edges = {(r["src"], r["dst"]): r["weight"] for r in graph.endpoint_transitions(df).collect()}
    assert edges == weights
    got = {r["endpoint"]: r["rank"] for r in graph.endpoint_rank(df).collect()}
    assert set(got) == set(ranks)
    assert max(abs(got[e] - ranks[e]) for e in ranks) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_settles_within_few_steps_beside_isolated_and_self_linked_pages(spark):
    nodes = spark.createDataFrame([(one,) for one in ("/alone", "/self", "/a", "/b")], "node string")
    edges = spark.createDataFrame([("/self", "/self", 3), ("/a", "/b", 1)], "src string, dst string, weight long")
    # Before they are scaled to 1: an isolated page has 1, /self 1 / 0.15, and /b gets 0.85 from /a.
    values = {"/alone": 1.0, "/self": 1 / 0.15, "/a": 1.0, "/b": 1.85}
    got = {r["node"]: r["rank"] for r in graph.pagerank(nodes, edges, max_iterations=3).collect()}
    assert set(got) == set(values)
    assert all(abs(got[one] - values[one] / sum(values.values())) < 1e-9 for one in values)
    unlinked = graph.pagerank(nodes, edges.where("weight > 3")).collect()
    assert [r["rank"] for r in unlinked] == [0.25] * 4


def test_rank_needs_few_steps_among_pages_seen_once(spark):
    rng = random.Random(4)
    # Eight pages that all visits use, pages seen once or in a row between them, and reloads.
    pages = [rng.choice([f"/hub/{rng.randrange(8)}", f"/once/{i}", f"/once/{i // 2}"]) for i in range(600)]
    weights, ranks = _python_rank([("a.ex", t, page) for t, page in enumerate(pages)])
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src string, dst string, weight long")
    nodes = spark.createDataFrame([(page,) for page in ranks], "node string")
    got = {r["node"]: r["rank"] for r in graph.pagerank(nodes, edges, max_iterations=30).collect()}
    assert set(got) == set(ranks)
    assert max(abs(got[page] - ranks[page]) for page in ranks) < 1e-9


def test_forecast_covers_the_next_week(spark):
    rows = []
    for h in range(24 * 21):
        for _ in range(1 + (h % 24 == 12) * 5):
            rows.append(("a.ex", _stamp(h * 3600), "GET", "/", "", 404 if h % 3 == 0 else 200, 1, "Mon"))
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    out = forecast.weekly_forecast(df).orderBy("hour_start").collect()
    assert len(out) == 168
    assert out[0]["hour_start"] == _stamp(24 * 21 * 3600)
    noon = [r for r in out if r["hour_start"].endswith("12:00:00")]
    assert all(abs(r["requests_forecast"] - 6.0) < 1e-9 for r in noon)
