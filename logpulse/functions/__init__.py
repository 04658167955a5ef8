"""Column expressions, all built from JVM-side Spark functions.

Every function takes and returns a :class:`pyspark.sql.Column`, so it runs
inside whole-stage code generation and works the same on batch and
streaming DataFrames.
"""

from logpulse.functions.lines import (
    any_timestamp,
    content_size,
    day_of_week,
    decode_utf8,
    event_time,
    host,
    log_date,
    log_hour,
    log_seconds,
    log_time,
    ntz_text,
    request_columns,
    request_endpoint,
    request_method,
    request_protocol,
    seconds_text,
    status,
    strip,
    timestamp,
    weekday_rank,
)

__all__ = [
    "any_timestamp",
    "content_size",
    "day_of_week",
    "decode_utf8",
    "event_time",
    "host",
    "log_date",
    "log_hour",
    "log_seconds",
    "log_time",
    "ntz_text",
    "request_columns",
    "request_endpoint",
    "request_method",
    "request_protocol",
    "seconds_text",
    "status",
    "strip",
    "timestamp",
    "weekday_rank",
]
