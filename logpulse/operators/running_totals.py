"""Both weekday reports kept current by adding each ingest run's rows to stored counts.

A folder holds one entry per update with the counts of its own rows, per weekday
and endpoint, and the reports after each of its runs. An update reads the last reports
and, of the stored counts, those of the endpoints it adds to; rows of earlier runs are
never read again. An entry counts once its last file is written, so a failed update
leaves nothing behind that readers see."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.schema import WEEKDAYS
from logpulse.sources.files import complete_folders

COUNTS = "day_of_week string, endpoint string, requests long"
REPORTS = "run_id long, day_of_week string, requests long, not_found long, endpoint string, count long"


def read_weekday_reports(spark: SparkSession, folder: str) -> DataFrame:
    """After every run: each weekday's ``requests``, those ``not_found``, and its most
    requested ``endpoint`` with its ``count``."""
    entries = [f"{entry}/reports" for entry in complete_folders(spark, folder, "counts")]
    return spark.read.schema(REPORTS).parquet(*entries) if entries else spark.createDataFrame([], REPORTS)


def add_runs(folder: str, requests: DataFrame) -> None:
    """Add the rows of one or more new ingest runs (``run_id`` and the request columns).

    Runs are added in the order of ``run_id``. A weekday is reported as soon as it has
    rows. Ties go to the smallest endpoint in code-point order. Runs at or before the
    last one stored are refused, so no row counts twice."""
    spark = requests.sparkSession
    before = read_weekday_reports(spark, folder)
    last, first = before.agg(F.max("run_id")).first()[0], requests.agg(F.min("run_id")).first()[0]
    if first is None:
        return
    if last is not None and first <= last:
        raise ValueError(f"run {first} can't be added after run {last}")
    entry = f"{folder}/{uuid.uuid4().hex}"
    counts = requests.groupBy("run_id", "day_of_week", "endpoint").agg(
        F.count("*").alias("requests"), F.count(F.when(F.col("status") == 404, 1)).alias("not_found")
    )
    stored = [f"{known}/counts" for known in complete_folders(spark, folder, "counts")]
    earlier = spark.read.schema(COUNTS).parquet(*stored) if stored else spark.createDataFrame([], COUNTS)
    _reports(counts, earlier, before.where(F.col("run_id") == F.lit(last))).write.parquet(f"{entry}/reports")
    own = counts.groupBy("day_of_week", "endpoint").agg(F.sum("requests").alias("requests"))
    own.write.parquet(f"{entry}/counts")


def _reports(counts: DataFrame, earlier: DataFrame, before: DataFrame) -> DataFrame:
    """Counts only grow, so an endpoint leads after a run if it has the highest total
    that any endpoint had reached by then: leaders follow from the totals that changed."""
    pair = ["day_of_week", "endpoint"]
    known = earlier.join(counts.select(*pair).distinct(), pair, "left_semi").groupBy(*pair).agg(F.sum("requests").alias("known"))
    so_far = F.sum("requests").over(Window.partitionBy(*pair).orderBy("run_id"))
    totals = counts.withColumn("total", so_far).join(known, pair, "left")
    total = F.col("total") + F.coalesce("known", F.lit(0))
    changes = totals.groupBy("run_id", "day_of_week").agg(
        F.sum("requests").alias("requests"),
        F.sum("not_found").alias("not_found"),
        F.min(F.struct((-total).alias("below"), "endpoint")).alias("leader"),
    )
    leader = F.struct((-F.col("count")).alias("below"), "endpoint").alias("leader")
    changes = changes.union(before.select("run_id", "day_of_week", "requests", "not_found", leader))
    runs = changes.select("run_id").distinct()
    days = runs.select("run_id", F.explode(F.array(*map(F.lit, WEEKDAYS))).alias("day_of_week"))
    day = Window.partitionBy("day_of_week").orderBy("run_id")
    reports = days.join(changes, ["run_id", "day_of_week"], "left").select(
        "run_id",
        "day_of_week",
        F.sum("requests").over(day).alias("requests"),
        F.sum("not_found").over(day).alias("not_found"),
        F.min("leader").over(day).alias("leader"),
    )
    return reports.where("requests > 0").join(counts.select("run_id").distinct(), "run_id", "left_semi").select(
        "run_id", "day_of_week", "requests", "not_found", "leader.endpoint", (-F.col("leader.below")).alias("count")
    )
