"""Live alerts for hosts that cause many client errors within a short time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse import functions as LF

ALERTS = "row_id long, host string, first_error long, last_error long"
STATE = "latest long, alerted boolean, times array<long>, lines array<string>"


def start_scanner_alerts(
    requests: DataFrame,
    out_path: str,
    checkpoint_path: str,
    threshold: int = 20,
    seconds: int = 3600,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append one alert per burst in which a host causes more than ``threshold``
    client errors (4xx) within ``seconds`` of log time.

    ``requests`` is a stream of stored rows with ``row_id`` and the place of their
    line (``topic, partition, offset, piece_no``); rows of later triggers must have
    higher ids. A host's errors are taken in the order of ``row_id``. A burst ends when
    none came for ``seconds``. Errors that lie ``seconds`` or more behind the host's
    latest, and lines that came in again, don't count. An alert names the row that
    raised it and the first and last error counted.

    The state of a host is its latest time and, until its burst raises an alert, at
    most ``threshold`` errors. It is checkpointed with the stream, as are the alerts,
    so a restart neither loses nor repeats any."""
    errors = requests.where((F.col("host") != "") & F.col("status").between(400, 499)).select(
        "host",
        "row_id",
        LF.log_seconds("timestamp").alias("t"),
        F.to_json(F.struct("topic", "partition", "offset", "piece_no")).alias("line"),
    )
    alerts = (
        errors.where(F.col("t").isNotNull())
        .groupBy("host")
        .applyInPandasWithState(_watch(threshold, seconds), ALERTS, STATE, "append", "NoTimeout")
        .select(
            "row_id",
            "host",
            LF.seconds_text("first_error").alias("first_error"),
            LF.seconds_text("last_error").alias("last_error"),
        )
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _watch(threshold: int, seconds: int) -> Callable:
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        latest, alerted, times, lines = state.get if state.exists else (None, False, [], [])
        taken = dict(zip(lines, times))
        alerts = []
        for error in pd.concat(batches).sort_values("row_id").itertuples():
            if latest is None or error.t - latest >= seconds:
                alerted, taken = False, {}
            elif latest - error.t >= seconds or error.line in taken:
                continue
            latest = error.t if latest is None else max(latest, error.t)
            # Once a burst has raised its alert, only its latest time matters.
            if alerted:
                continue
            taken[error.line] = error.t
            taken = {line: t for line, t in taken.items() if latest - t < seconds}
            if len(taken) > threshold:
                alerts.append((error.row_id, key[0], min(taken.values()), max(taken.values())))
                alerted, taken = True, {}
        state.update((int(latest), alerted, [int(t) for t in taken.values()], list(taken)))
        yield pd.DataFrame(alerts, columns=["row_id", "host", "first_error", "last_error"])

    return watch
