"""Paths that many visitors take: endpoints requested one after another in a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.analytics import host_rows, session_starts
from logpulse.sources.workspace import read_back

VISIT = ["host", "session_t"]


def visit_steps(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The steps of every visit: ``host, session_t, place, endpoint``.

    A visit's rows are ordered by time, then endpoint, and neighbours with the same
    endpoint are one step. ``place`` numbers a host's steps without gaps. Rows are
    handled in buckets of ``gap_seconds``; what a bucket needs to know of those before
    it comes from one row per bucket, so no host is read by a single task."""
    rows = host_rows(requests)
    rows = rows.join(session_starts(rows, gap_seconds), ["host", "t"])
    rows = rows.select(*VISIT, "t", "endpoint", F.floor(F.col("t") / gap_seconds).alias("bucket"))
    bucket = Window.partitionBy("host", "bucket").orderBy("t", "endpoint")
    buckets = Window.partitionBy("host").orderBy("bucket")
    this = F.struct("session_t", "endpoint")
    ends = rows.groupBy("host", "bucket").agg(F.max_by(this, F.struct("t", "endpoint")).alias("last"))
    ends = ends.select("host", "bucket", F.lag("last").over(buckets).alias("last_before"))
    rows = rows.withColumn("before", F.lag(this).over(bucket)).join(ends, ["host", "bucket"])
    new = ~F.coalesce("before", "last_before").eqNullSafe(this)
    steps = rows.where(new).select(*VISIT, "bucket", "endpoint", F.row_number().over(bucket).alias("at"))
    steps = read_back(steps, "visit-steps")
    ahead = F.coalesce(F.sum("steps").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = steps.groupBy("host", "bucket").agg(F.count("*").alias("steps"))
    counts = counts.select("host", "bucket", ahead.alias("ahead"))
    return steps.join(counts, ["host", "bucket"]).select(*VISIT, (F.col("ahead") + F.col("at")).alias("place"), "endpoint")


def frequent_paths(steps: DataFrame, min_visits: int = 2, one_in: int = 1000) -> DataFrame:
    """Paths of two and more successive steps, of any length, that at least
    ``min_visits`` visits contain, and at least one in ``one_in`` of those with two
    steps: ``path, visits``. A visit counts once for a path, however often it occurs.

    A path can only be frequent if it is without its first and without its last step.
    So each turn joins the places where frequent paths start with the next places, and
    keeps what is frequent one step longer, until nothing is. A visit of average length
    supports few paths of one length, so there are about ``one_in`` times that many at
    most, whatever the number of visits: they are few enough to be sent to all tasks."""
    visits = steps.groupBy(*VISIT).count().where("count > 1").count()
    enough = max(min_visits, -(-visits // one_in))
    starts = steps.select(*VISIT, "place", F.array("endpoint").alias("path"))
    found = []
    while True:
        known = starts.select("path", *VISIT).distinct().groupBy("path").agg(F.count("*").alias("visits"))
        known = known.where(F.col("visits") >= enough).withColumn("id", F.monotonically_increasing_id())
        known = read_back(known, "frequent-paths")
        if known.isEmpty():
            break
        found.append(known.select("path", "visits"))
        starts = read_back(starts.join(known, "path").select(*VISIT, "place", "id"), "path-starts")
        following = starts.select(*VISIT, (F.col("place") - 1).alias("place"), F.col("id").alias("next_id"))
        pairs = starts.join(following, [*VISIT, "place"])
        path, next_path = known.select("id", "path"), known.select(F.col("id").alias("next_id"), F.element_at("path", -1).alias("end"))
        longer = F.concat("path", F.array("end")).alias("path")
        starts = pairs.join(path, "id").join(next_path, "next_id").select(*VISIT, "place", longer)
    # The first turn only finds frequent endpoints.
    paths = steps.sparkSession.createDataFrame([], "path array<string>, visits long")
    for part in found[1:]:
        paths = paths.union(part)
    return paths
