"""When traffic moved to a lasting new level, apart from its daily and weekly rhythm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse import functions as LF

#: A cut must save this many times the variance of an hour, times the logarithm of the number of hours.
PENALTY = 4.0


def hourly_levels(requests: DataFrame) -> DataFrame:
    """Every hour from the first to the last with rows: ``hour`` since 1970 and
    ``level``, its rows relative to the mean of hours with the same weekday and time of
    day (1 where that mean is 0). Rows that repeat count once."""
    hour = F.floor(LF.log_seconds("timestamp") / 3600)
    counts = requests.distinct().groupBy(hour.alias("hour")).agg(F.count("*").alias("rows")).where("hour IS NOT NULL")
    span = counts.agg(F.sequence(F.min("hour"), F.max("hour")).alias("hours")).select(F.explode("hours").alias("hour"))
    mean = F.avg("rows").over(Window.partitionBy(F.col("hour") % 168))
    filled = span.join(counts, "hour", "left").fillna(0, ["rows"]).withColumn("mean", mean)
    return filled.select("hour", F.when(F.col("mean") > 0, F.col("rows") / F.col("mean")).otherwise(1.0).alias("level"))


def traffic_level_shifts(requests: DataFrame) -> DataFrame:
    """Periods of steady traffic: ``period_start, hours, level``, the mean of
    :func:`hourly_levels`. Steady traffic gives one period, no rows give none.

    One task cuts the series. It has one number per hour, about 9,000 a year, however
    many requests there are."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour")
        hours, levels = series["hour"].to_numpy(), series["level"].to_numpy()
        starts = best_cuts(levels)
        rows = [(hours[a], b - a, levels[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(levels)])]
        return pd.DataFrame(rows, columns=["hour", "hours", "level"])

    periods = hourly_levels(requests).groupBy().applyInPandas(cut, "hour long, hours long, level double")
    return periods.select(LF.seconds_text(F.col("hour") * 3600).alias("period_start"), "hours", "level")


def best_cuts(levels: np.ndarray) -> list[int]:
    """Where the periods start that fit a series best: with the smallest squared
    distance from their means, plus the penalty for every cut. On equal totals the
    fewest cuts win, then the earliest.

    The best way up to each hour builds on the best ways up to earlier ones. A start
    that is worse now than the best total can't win later either and is left out."""
    n = len(levels)
    penalty = PENALTY * levels.var() * np.log(n)
    if penalty <= 1e-12:
        return [0]
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (centred, centred**2))
    total, cuts, start_of = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0], cuts[0] = -penalty, -1
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        ways = total[starts] + np.maximum(spread, 0)
        equal = starts[ways <= ways.min() + 1e-9]
        start = equal[np.argmin(cuts[equal])]
        total[end], cuts[end], start_of[end] = ways.min() + penalty, cuts[start] + 1, start
        starts = np.append(starts[ways <= total[end] + 1e-9], end)
    found = [int(start_of[n])]
    while found[-1]:
        found.append(int(start_of[found[-1]]))
    return found[::-1]
