"""Hourly traffic forecast from the hourly history: a weekly profile
scaled by the recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse import functions as LF

WEEK_HOURS = 168


def weekly_forecast(requests: DataFrame, horizon_hours: int = WEEK_HOURS, recent_days: int = 14) -> DataFrame:
    """Forecast requests and 404s for each hour after the last logged hour.

    The forecast of an hour is the mean of the same hour of the week over
    the history, times the ratio of the last ``recent_days`` days' mean
    hourly volume to the whole history's. Hours without requests count as 0:
    how many hours the history and each hour of the week have follows from
    its first and last hour, so a single wrong clock costs nothing."""
    hourly = requests.groupBy(LF.log_hour("timestamp").try_cast("timestamp_ntz").alias("h")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == 404, 1)).alias("not_found")
    )
    # Hours back from the last one; 0 is the last hour itself.
    last = hourly.agg(F.max("h")).scalar()
    aged = hourly.withColumn("age", F.timestamp_diff("HOUR", F.col("h"), last))
    recent_hours = recent_days * 24
    span = aged.agg(F.max("age") + 1).scalar()
    slots = aged.groupBy((F.col("age") % WEEK_HOURS).alias("slot")).agg(
        F.sum("requests").alias("requests"), F.sum("not_found").alias("not_found")
    )

    def level(name: str):
        recent = aged.agg(F.coalesce(F.sum(F.when(F.col("age") < recent_hours, F.col(name))), F.lit(0))).scalar()
        total = aged.agg(F.sum(name)).scalar()
        ratio = (recent / F.least(span, F.lit(recent_hours))) / F.nullif(total / span, F.lit(0.0))
        return F.coalesce(ratio, F.lit(1.0))

    ahead = requests.sparkSession.range(1, horizon_hours + 1).withColumnRenamed("id", "ahead")
    future = ahead.where(last.isNotNull()).withColumn("slot", F.pmod(-F.col("ahead"), F.lit(WEEK_HOURS)))
    # Hours of the history that fall on the slot: ages slot, slot + 168, ...
    times = F.floor((span - 1 - F.col("slot")) / WEEK_HOURS) + 1
    profile = {name: F.coalesce(F.col(name) / F.nullif(times, F.lit(0)), F.lit(0.0)) for name in ("requests", "not_found")}
    hour = F.timestamp_add("HOUR", F.col("ahead").cast("int"), last)
    return future.join(slots, "slot", "left").select(
        LF.ntz_text(hour).alias("hour_start"),
        (profile["requests"] * level("requests")).alias("requests_forecast"),
        (profile["not_found"] * level("not_found")).alias("not_found_forecast"),
    )
