"""Endpoint templates, incremental weekday reports and the short rank report."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from logpulse.operators import graph, running_totals, templates
from logpulse.plans import common, tables
from tests.conftest import canon, duck


def plain_templates(rows, max_values, rare):
    paths = [endpoint.split("?")[0].split("/") for endpoint, _ in rows]
    found = [[] for _ in rows]
    for at in range(max(map(len, paths), default=0)):
        siblings = defaultdict(Counter)
        for path, done in zip(paths, found):
            if path[at : at + 1] and path[at]:
                siblings[tuple(done)][path[at]] += 1
        for path, done in zip(paths, found):
            if len(path) > at:
                known = siblings[tuple(done)]
                fold = path[at] and len(known) > max_values and known[path[at]] * rare < sum(known.values())
                done.append("*" if fold else path[at])
    counts = defaultdict(lambda: [set(), 0, 0])
    for (endpoint, status), done in zip(rows, found):
        own = counts["/".join(done)]
        own[0].add(endpoint)
        own[1] += 1
        own[2] += status == 404
    return [(name, len(known), *own) for name, (known, *own) in counts.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_of_stored_requests(spark, data_root, folder):
    requests = common.request_log(spark, f"{data_root}/{folder}").select("endpoint", "status")
    expected = plain_templates([tuple(r) for r in requests.collect()], 50, 20)
    assert canon(templates.endpoint_templates(requests).collect()) == canon(expected)


def test_templates_of_awkward_paths(spark):
    rng = random.Random(9)
    parts = ["", "*", "a", "A", "é", "b c", *"0123456789"]
    rows = [("/".join(rng.choices(parts, k=rng.randint(0, 5))) + rng.choice(("", "?q=/x/")), rng.choice((404, 200, None))) for _ in range(900)]
    rows += [("/a/0/" * 400, 404), ("/a/1", 200), ("", None), ("?", 404)]
    got = templates.endpoint_templates(spark.createDataFrame(rows, "endpoint string, status int"), max_values=5, rare=8)
    assert canon(got.collect()) == canon(plain_templates(rows, 5, 8))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekday_reports_after_every_run(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = duck(path).execute(tables.UPDATE_WEEKDAY_REPORTS_SQL).fetchall()
    assert canon(tables.update_weekday_reports(spark, path).collect()) == canon(expected)


def test_runs_added_one_by_one_give_the_same_reports(spark, scratch):
    rng = random.Random(10)
    rows = [(run, rng.choice(("Sun", "Mon")), rng.choice("aAbé"), rng.choice((404, None))) for run in (1, 2, 5, 6) for _ in range(7)]
    df = spark.createDataFrame(rows + [(9, "Sat", "", 404)], "run_id long, day_of_week string, endpoint string, status int")
    running_totals.add_runs(f"{scratch}/once", df)
    for run in (1, 2, 3, 5, 6, 9):
        running_totals.add_runs(f"{scratch}/each", df.where(f"run_id = {run}"))
    once, each = (running_totals.read_weekday_reports(spark, f"{scratch}/{name}").collect() for name in ("once", "each"))
    assert canon(once) == canon(each) and {r.run_id for r in each} == {1, 2, 5, 6, 9}
    with pytest.raises(ValueError, match="run 9"):
        running_totals.add_runs(f"{scratch}/each", df.where("run_id = 9"))
    assert running_totals.read_weekday_reports(spark, f"{scratch}/none").count() == 0


def test_top_ranked_endpoints(spark, data_root, monkeypatch):
    # A few steps are enough to compare both reports.
    monkeypatch.setattr(graph, "pagerank", partial(graph.pagerank, tolerance=0.01))
    requests = common.request_log(spark, f"{data_root}/sf0.001").where("day_of_week = 'Mon'")
    ranks = {r.endpoint: r.rank for r in graph.endpoint_rank(requests).collect()}
    sources = Counter(r.dst for r in graph.endpoint_transitions(requests).collect())
    top = graph.top_ranked_endpoints(requests, 5).orderBy("position").collect()
    order = sorted(ranks, key=lambda name: (-round(ranks[name], 8), name))
    assert [(r.position, r.endpoint, r.in_degree) for r in top] == [(n, e, sources[e]) for n, e in enumerate(order[:5], 1)]
