"""Frequent visit paths and traffic levels, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from logpulse.operators import level_shifts, paths
from logpulse.plans import common

START = datetime(2026, 2, 2)


def plain_paths(rows, min_visits, one_in):
    hosts, visits = defaultdict(list), []
    for host, time, endpoint in rows:
        if host:
            hosts[host].append((datetime.fromisoformat(time), endpoint))
    for own in hosts.values():
        last = None
        for time, endpoint in sorted(own):
            if last is None or time - last > timedelta(minutes=30):
                visits.append([])
            if visits[-1][-1:] != [endpoint]:
                visits[-1].append(endpoint)
            last = time
    enough, found = max(min_visits, sum(len(v) > 1 for v in visits) / one_in), {}
    for size in range(2, max(map(len, visits)) + 1):
        counts = Counter()
        for visit in visits:
            counts.update({tuple(visit[n : n + size]) for n in range(len(visit) - size + 1)})
        found |= {path: count for path, count in counts.items() if count >= enough}
    return found


def found_paths(requests, **limits):
    return {tuple(r.path): r.visits for r in paths.frequent_paths(paths.visit_steps(requests), **limits).collect()}


def test_paths_of_invented_visits(spark):
    # Few hosts and endpoints, long visits over many half hours, equal times and reloads.
    rng, rows = random.Random(12), []
    for host in ("192.0.2.1", "192.0.2.2", "a.example", "b.example", ""):
        seconds = 0
        for _ in range(150):
            seconds += rng.choice((0, 1, 400, 1300, 1800, 1801 if rng.random() < 0.5 else 5))
            rows.append((host, str(START + timedelta(seconds=seconds)), rng.choice(("/", "/", "/a", "/B", ""))))
    got = found_paths(spark.createDataFrame(rows, "host string, timestamp string, endpoint string"), one_in=12)
    assert got == plain_paths(rows, 2, 12) and max(map(len, got)) > 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paths_of_stored_requests(spark, data_root, folder):
    requests = common.request_log(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in requests.select("host", "timestamp", "endpoint").collect()]
    assert found_paths(requests) == plain_paths(rows, 2, 1000)


def test_cuts_match_all_ways_to_cut():
    rng = np.random.default_rng(13)
    for _ in range(60):
        levels = np.round(rng.normal(1, 0.1, 11) + np.repeat(rng.choice([0, 0.5, 3], 3), [4, 3, 4]), 2)
        penalty = level_shifts.PENALTY * levels.var() * np.log(len(levels))
        ways = []
        for size in range(5):
            for cuts in combinations(range(1, len(levels)), size):
                parts = np.split(levels, cuts)
                ways.append((round(sum(len(p) * p.var() for p in parts) + penalty * size, 9), size, cuts))
        assert level_shifts.best_cuts(levels) == [0, *min(ways)[2]]
    assert level_shifts.best_cuts(np.ones(50)) == [0]


def test_planted_shift_is_found(spark):
    # Four weeks with a daily rhythm; from the third on there is twice the traffic.
    rows = []
    for hour in range(28 * 24):
        count = (3 + hour % 24 // 6) * (2 if hour >= 14 * 24 else 1) * (hour != 5)
        rows += [(str(START + timedelta(hours=hour, seconds=n)), f"/{n}") for n in range(count)]
    requests = spark.createDataFrame(rows + rows[:500], "timestamp string, endpoint string")
    periods = level_shifts.traffic_level_shifts(requests).orderBy("period_start").collect()
    assert [(r.period_start, r.hours) for r in periods] == [("2026-02-02 00:00:00", 336), ("2026-02-16 00:00:00", 336)]
    assert abs(periods[1].level / periods[0].level - 2) < 0.05
    assert level_shifts.traffic_level_shifts(requests.limit(0)).collect() == []
