"""Turning raw lines into request rows, and the ingest's quality gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse import functions as LF
from logpulse.schema import REQUEST_COLUMNS


def strip_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip leading and trailing Unicode white space from every line, as
    the publisher does before packing. All other columns are kept."""
    return lines.withColumn(line_col, LF.strip(line_col))


def parse_lines(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input line: the ``keep`` columns followed by the eight
    request columns. Nothing is dropped and the raw line is not returned.

    Column pruning applies: selecting a subset of the result evaluates only
    the patterns that subset needs."""
    return lines.select(*[F.col(c) for c in keep], *LF.request_columns(line_col))


def drop_undated(requests: DataFrame) -> DataFrame:
    """Keep rows with a weekday: the only gate of the ingest. Blank lines,
    junk, end markers and impossible dates have none and are dropped."""
    return requests.where(F.col("day_of_week").isNotNull())


def parse_and_gate(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``parse_lines`` followed by ``drop_undated``."""
    return drop_undated(parse_lines(lines, line_col, keep))


def undated_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows whose stripped line has no valid log time: the lines
    the gate would drop, returned unstripped with all their columns."""
    stripped = LF.strip(line_col)
    return lines.where(LF.day_of_week(LF.timestamp(stripped)).isNull())


def ingest_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip, parse and gate raw lines into the request table's columns."""
    return parse_and_gate(strip_lines(lines.select(line_col), line_col), line_col).select(
        *REQUEST_COLUMNS
    )


def recover_undated(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse lines that the gate drops (see :func:`undated_lines`) with the time
    they give in another common layout: the input columns, then the request columns.

    A line without such a time has a NULL ``day_of_week``, like in :func:`parse_lines`."""
    stripped = LF.strip(line_col)
    time = LF.any_timestamp(stripped)
    fields = {"timestamp": time, "day_of_week": LF.day_of_week(time)}
    columns = zip(REQUEST_COLUMNS, LF.request_columns(stripped))
    return lines.select("*", *(fields.get(name, column).alias(name) for name, column in columns))
