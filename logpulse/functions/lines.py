"""Field extraction from one access-log line, as Spark column expressions.

Each field is searched for independently in the whole line and the leftmost
match wins, so one field can be missing while the others are found. Missing
strings come back as ``''`` and missing integers as NULL; nothing here ever
raises, also with ANSI mode on (``try_`` casts and parsers only).

White space in the patterns is Java's ``\\s``: space, TAB, LF, VT, FF, CR.
Java's ``$`` also matches before one final line terminator (LF, CR, CRLF,
U+0085, U+2028, U+2029), which is the behaviour wanted for the size field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.schema import TIME_FORMAT, WEEKDAYS, WHITESPACE

# Patterns for the request fields (Java regular expressions).
# First token of the line, when white space follows it.
FIRST_TOKEN_PATTERN = r"^(\S+)\s"
# "[yyyy-MM-dd HH:mm:ss]" with any one white-space character between date and time.
TIMESTAMP_PATTERN = r"\[(\d{4}-\d{2}-\d{2}\s\d{2}:\d{2}:\d{2})\]"
# Times in square brackets in the layouts that log files use besides: ISO dates with a
# space, TAB or T and optional fractions, or day/month name/year; both may name a zone.
ANY_TIME_PATTERN = (
    r"\[(?:(\d{4}-\d{2}-\d{2})[ \tT](\d{2}:\d{2}:\d{2})(?:\.\d+)?"
    r"|(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}):(\d{2}:\d{2}:\d{2}))(?:Z| [+-]\d{4})?\]"
)
# Quoted request: method, one white space, endpoint, optional white space, optional
# protocol. Possessive quantifiers keep the match linear in the length of a token, also
# when the closing quote is missing. First the text between the quotes as one group, so
# that the line is scanned once, then its three parts.
REQUEST_TEXT_PATTERN = r"\"(\S++\s\S+(?:\s++\S*)?)\""
REQUEST_PARTS_PATTERN = r"^(\S++)\s(\S+)(?:\s++(\S*))?\z"
# Exactly three digits with white space on both sides.
STATUS_PATTERN = r"\s(\d{3})\s"
# Digits after white space that end the line.
CONTENT_SIZE_PATTERN = r"\s(\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(line: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (the 29 characters
    of :data:`logpulse.schema.WHITESPACE`); inner characters are kept."""
    return F.btrim(_col(line), F.lit(WHITESPACE))


def decode_utf8(value: Column | str) -> Column:
    """Binary payload to text. Each maximal ill-formed UTF-8 subsequence
    becomes one U+FFFD; never fails. NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def host(line: Column | str) -> Column:
    """The first token of the line when it looks like a dotted name or
    address: the line starts with it, white space follows it, and it holds
    a '.' with at least one character before and two after. Else ''."""
    token = F.regexp_extract(_col(line), FIRST_TOKEN_PATTERN, 1)
    # First dot at position >= 2; it must leave two characters after it.
    dot = F.locate(".", token, 2)
    return F.when((dot >= 2) & (dot <= F.length(token) - 2), token).otherwise(F.lit(""))


def timestamp(line: Column | str) -> Column:
    """Text of the first bracketed 'yyyy-MM-dd?HH:mm:ss' (any one white-space
    character as '?'), without brackets; '' when there is none. Not validated."""
    return F.regexp_extract(_col(line), TIMESTAMP_PATTERN, 1)


def any_timestamp(line: Column | str) -> Column:
    """The first bracketed time in any of the layouts of ``ANY_TIME_PATTERN``, written
    as 'yyyy-MM-dd HH:mm:ss'; NULL when there is none or it is no valid time. Fractions
    and zones are left out and nothing is converted."""
    iso_day, iso_clock, day, clock = (F.regexp_extract(_col(line), ANY_TIME_PATTERN, n) for n in (1, 2, 3, 4))
    date = F.when(iso_day != "", F.try_to_date(iso_day, "yyyy-MM-dd")).otherwise(F.try_to_date(day, "dd/MMM/yyyy"))
    text = F.concat_ws(" ", date.cast("string"), F.concat(iso_clock, clock))
    return F.when(F.try_to_date(text, TIME_FORMAT).isNotNull(), text)


def request_text(line: Column | str) -> Column:
    """Text between the quotes of the first quoted request, or ''."""
    return F.regexp_extract(_col(line), REQUEST_TEXT_PATTERN, 1)


def _request_part(line: Column | str, group: int) -> Column:
    return F.regexp_extract(request_text(line), REQUEST_PARTS_PATTERN, group)


def request_method(line: Column | str) -> Column:
    """First token of the first quoted request, or ''."""
    return _request_part(line, 1)


def request_endpoint(line: Column | str) -> Column:
    """Second token of the first quoted request, verbatim, or ''."""
    return _request_part(line, 2)


def request_protocol(line: Column | str) -> Column:
    """Optional third token of the first quoted request, or ''."""
    return _request_part(line, 3)


def status(line: Column | str) -> Column:
    """First run of exactly three digits between white space, as INT; else NULL."""
    return F.regexp_extract(_col(line), STATUS_PATTERN, 1).try_cast("int")


def content_size(line: Column | str) -> Column:
    """Digits that end the line after white space, as INT; NULL when absent
    or above 2^31 - 1."""
    return F.regexp_extract(_col(line), CONTENT_SIZE_PATTERN, 1).try_cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Three-letter English weekday of a 'yyyy-MM-dd HH:mm:ss' text, or NULL
    when it is not a real calendar time with a single space separator."""
    return F.date_format(F.try_to_date(_col(ts), TIME_FORMAT), "E")


def request_columns(line: Column | str) -> list[Column]:
    """The eight request columns of one line, in table order."""
    ts = timestamp(line)
    return [
        host(line).alias("host"),
        ts.alias("timestamp"),
        request_method(line).alias("method"),
        request_endpoint(line).alias("endpoint"),
        request_protocol(line).alias("protocol"),
        status(line).alias("status"),
        content_size(line).alias("content_size"),
        day_of_week(ts).alias("day_of_week"),
    ]


def weekday_rank(day: Column | str) -> Column:
    """1 for Sun .. 7 for Sat, for ordering reports; 0 for anything else."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), _col(day))


def log_time(ts: Column | str) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ (no zone applied);
    NULL when invalid."""
    ts = _col(ts)
    valid = F.try_to_date(ts, TIME_FORMAT).isNotNull()
    return F.when(valid, ts.try_cast("timestamp_ntz"))


def log_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a valid log time, computed on the
    wall-clock value as written (no zone, no daylight-saving gaps)."""
    ts = _col(ts)
    day = F.try_to_date(ts, TIME_FORMAT)
    clock = (
        F.substring(ts, 12, 2).try_cast("bigint") * 3600
        + F.substring(ts, 15, 2).try_cast("bigint") * 60
        + F.substring(ts, 18, 2).try_cast("bigint")
    )
    return F.when(day.isNotNull(), F.unix_date(day).cast("bigint") * 86400 + clock)


def event_time(ts: Column | str) -> Column:
    """A valid log time as a TIMESTAMP whose UTC reading is the wall-clock
    time as written, for watermarks and time windows (which need TIMESTAMP).
    Windows over it fall on wall-clock boundaries whatever the session zone;
    format them back with :func:`seconds_text`."""
    return F.timestamp_seconds(log_seconds(ts))


def seconds_text(seconds: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 as 'yyyy-MM-dd HH:mm:ss' text,
    without any zone conversion."""
    s = _col(seconds)
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    clock = F.pmod(s, F.lit(86400))
    return F.concat(
        day.cast("string"),
        F.format_string(" %02d:%02d:%02d", F.floor(clock / 3600), F.floor(F.pmod(clock, F.lit(3600)) / 60), F.pmod(clock, F.lit(60))),
    )


def ntz_text(t: Column | str) -> Column:
    """A TIMESTAMP_NTZ as 'yyyy-MM-dd HH:mm:ss' text (whole seconds). A cast,
    not date_format: formatting goes through the session time zone and
    would move wall-clock times that fall into a daylight-saving gap."""
    return _col(t).cast("string")


def log_date(ts: Column | str) -> Column:
    """Calendar date written in the first ten characters of the log time."""
    return F.try_to_date(F.substring(_col(ts), 1, 10), "yyyy-MM-dd")


def log_hour(ts: Column | str) -> Column:
    """The log time truncated to its hour, as 'yyyy-MM-dd HH:00:00' text."""
    return F.concat(F.substring(_col(ts), 1, 13), F.lit(":00:00"))
