"""Live check of the referrers of failed requests against the visitors' own page views.

Each trigger adds an entry to a folder: the page views and failures it read, and the
matches that they changed. An entry counts once its last file is written, so a trigger
that failed leaves nothing behind that readers see. Nothing has to stay in memory
between triggers, however long the stream runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse import functions as LF
from logpulse.operators.framing import unpack_lines
from logpulse.operators.parsing import parse_and_gate
from logpulse.operators.reports import REFERRER_PATTERN
from logpulse.sources.files import complete_folders

DAY = 86400
#: ``failed`` is the endpoint of a failure that names ``page``, or NULL for a view of it.
EVENTS = "host string, page string, failed string, t long"
FOUND = "host string, page string, endpoint string, failed_at long, viewed_at long, copies long"


def start_referrer_check(
    messages: DataFrame, out_path: str, checkpoint_path: str, within: int = DAY, processing_time: str | None = None
) -> StreamingQuery:
    """Match every 404 that names a referring page with the host's latest view of that
    page (status 200 or 304) in the ``within`` seconds before it, a day at most.

    Views and failures meet whichever comes first and however late: a trigger also reads
    the stored events of the hosts and pages it brings, up to a day around its own times.
    It adds the failures that are new, came again or have found a later view: copies and
    view only grow, so :func:`latest_matches` needs no order of the rows."""
    if not 0 <= within <= DAY:
        raise ValueError(f"within must be 0 to {DAY} seconds, not {within}")
    lines = unpack_lines(messages, keep=())
    lines = lines.withColumn("referrer", F.regexp_extract(LF.strip("line"), REFERRER_PATTERN, 1))
    rows = parse_and_gate(lines, keep=["referrer"]).withColumn("t", LF.log_seconds("timestamp"))
    page = F.regexp_extract("referrer", "(?s)^.*?://[^/]*(/.*)$", 1)
    is_failure = (F.col("status") == 404) & (page != "")
    is_view = F.col("status").isin(200, 304) & (F.col("host") != "")
    events = rows.where(is_failure | is_view).select(
        "host",
        F.when(is_failure, page).otherwise(F.col("endpoint")).alias("page"),
        F.when(is_failure, F.col("endpoint")).alias("failed"),
        "t",
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, known = batch.sparkSession, complete_folders(batch.sparkSession, out_path, "matches")
        if any(entry.rsplit("/", 1)[1].startswith(f"{batch_id}-") for entry in known):
            return  # The trigger runs again after a stop, but all of it was stored.
        entry = f"{out_path}/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{entry}/events")
        new = spark.read.schema(EVENTS).parquet(f"{entry}/events").withColumn("new", F.lit(True))
        if known:
            new = new.union(_earlier(spark.read.schema(EVENTS).parquet(*(f"{one}/events" for one in known)), new))
        _changed_matches(new, within).write.parquet(f"{entry}/matches")

    writer = events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def latest_matches(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per failure so far, repeated lines included, with the time of the
    referring page's latest view or NULL."""
    entries = [f"{entry}/matches" for entry in complete_folders(spark, out_path, "matches")]
    found = spark.read.schema(FOUND).parquet(*entries) if entries else spark.createDataFrame([], FOUND)
    found = found.groupBy("host", "page", "endpoint", "failed_at")
    found = found.agg(F.max("viewed_at").alias("viewed_at"), F.max("copies").alias("copies"))
    return found.select(
        "host",
        "page",
        "endpoint",
        LF.seconds_text("failed_at").alias("failed_at"),
        LF.seconds_text("viewed_at").alias("viewed_at"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def _earlier(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored events that can change a match together with the new ones."""
    first, last = new.agg(F.min("t"), F.max("t")).first()
    if first is None:
        return stored.where(F.lit(False)).withColumn("new", F.lit(False))
    near = stored.where(F.col("t").between(first - DAY, last + DAY))
    return near.join(new.select("host", "page").distinct(), ["host", "page"], "left_semi").withColumn("new", F.lit(False))


def _changed_matches(events: DataFrame, within: int) -> DataFrame:
    """Failures with the latest view before them, as far as ``new`` events changed either."""
    failures = events.where(F.col("failed").isNotNull()).groupBy("host", "page", "failed", "t")
    failures = failures.agg(F.count("*").alias("copies"), F.bool_or("new").alias("new"))
    views = events.where(F.col("failed").isNull())
    # Few pages are named by a failure of the same host; the views of all others end here.
    views = views.join(failures.select("host", "page").distinct(), ["host", "page"], "left_semi")
    day = F.floor(F.col("t") / DAY)
    both = failures.select(
        "host",
        "page",
        "failed",
        "t",
        "copies",
        "new",
        # Failures without a host have no views to meet, so each second is dealt on its own.
        F.when(F.col("host") == "", F.col("t")).otherwise(day).alias("day"),
    ).unionByName(
        # A view also serves the failures of the next day.
        views.select("host", "page", "t", "new", F.explode(F.array(day, day + 1)).alias("day")),
        allowMissingColumns=True,
    )
    is_view = F.col("failed").isNull()
    so_far = Window.partitionBy("host", "page", "day").orderBy("t", F.col("failed").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(wanted) -> F.Column:
        view = F.last(F.when(wanted, F.col("t")), ignorenulls=True).over(so_far)
        return F.when(F.col("t") - view <= within, view)

    matched = both.withColumn("viewed_at", latest(is_view)).withColumn("before", latest(is_view & ~F.col("new")))
    changed = F.col("new") | ~F.col("viewed_at").eqNullSafe(F.col("before"))
    return matched.where(~is_view & changed).select(
        "host", "page", F.col("failed").alias("endpoint"), F.col("t").alias("failed_at"), "viewed_at", "copies"
    )
