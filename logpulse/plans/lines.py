"""Jobs over raw log lines (the ``access_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import parsing, quality, reports
from logpulse.plans.common import access_lines

# Java \s and \S spelled out for RE2: space, TAB, LF, VT, FF, CR.
_WS = r"[\t\n\x0B\f\r ]"
_NWS = r"[^\t\n\x0B\f\r ]"
_END = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

_WS_CLASS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"


def _parsed_lines_sql(source: str) -> str:
    """Reference SQL of the per-line field extraction over ``source`` (a
    relation with line_id and line), written independently of the Spark
    expressions: RE2 patterns and DuckDB date parsing."""
    return f"""
WITH f AS (
  SELECT line_id, line,
         regexp_extract(line, '^({_NWS}+){_WS}', 1) AS tok,
         regexp_extract(line, '\\[([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_WS}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})\\]', 1) AS ts,
         regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 1) AS method,
         regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 2) AS endpoint,
         regexp_extract(line, '"({_NWS}+){_WS}({_NWS}+){_WS}*({_NWS}*)"', 3) AS protocol,
         TRY_CAST(NULLIF(regexp_extract(line, '{_WS}([0-9]{{3}}){_WS}', 1), '') AS INTEGER) AS status,
         TRY_CAST(NULLIF(regexp_extract(line, '{_WS}([0-9]+){_END}', 1), '') AS INTEGER) AS content_size
  FROM {source}
)
SELECT line_id,
       CASE WHEN regexp_matches(tok, '^.+\\..{{2,}}$') THEN tok ELSE '' END AS host,
       ts AS timestamp, method, endpoint, protocol, status, content_size,
       CASE WHEN substr(ts, 11, 1) = ' '
             AND TRY_CAST(substr(ts, 12, 2) AS INTEGER) < 24
             AND TRY_CAST(substr(ts, 18, 2) AS INTEGER) < 60
            THEN strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%a') END AS day_of_week
FROM f
"""


STRIP_LINES_SQL = f"""
SELECT line_id, regexp_replace(line, '^[{_WS_CLASS}]+|[{_WS_CLASS}]+$', '', 'g') AS line
FROM access_lines
"""

PARSED_LINES_SQL = _parsed_lines_sql("access_lines")
STRIPPED_PARSED_SQL = _parsed_lines_sql(f"({STRIP_LINES_SQL})")

EXTRACT_HOST_SQL = f"SELECT line_id, host FROM ({PARSED_LINES_SQL})"
EXTRACT_TIMESTAMP_SQL = f"SELECT line_id, timestamp FROM ({PARSED_LINES_SQL})"
EXTRACT_REQUEST_SQL = f"SELECT line_id, method, endpoint, protocol FROM ({PARSED_LINES_SQL})"
EXTRACT_STATUS_SQL = f"SELECT line_id, status FROM ({PARSED_LINES_SQL})"
EXTRACT_CONTENT_SIZE_SQL = f"SELECT line_id, content_size FROM ({PARSED_LINES_SQL})"
DAY_OF_WEEK_SQL = f"SELECT line_id, day_of_week FROM ({PARSED_LINES_SQL})"
PARSE_LINES_SQL = PARSED_LINES_SQL
DROP_UNDATED_SQL = f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE day_of_week IS NOT NULL"


def strip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line without leading and trailing Unicode white space."""
    return parsing.strip_lines(access_lines(spark, tables_dir).select("line_id", "line"))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_lines(access_lines(spark, tables_dir), keep=["line_id"])


def extract_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client host of each raw line, or ''."""
    return _parsed(spark, tables_dir).select("line_id", "host")


def extract_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bracketed log time of each raw line, or ''."""
    return _parsed(spark, tables_dir).select("line_id", "timestamp")


def extract_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, endpoint and protocol of each raw line's first quoted request."""
    return _parsed(spark, tables_dir).select("line_id", "method", "endpoint", "protocol")


def extract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code of each raw line, or NULL."""
    return _parsed(spark, tables_dir).select("line_id", "status")


def extract_content_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response size of each raw line, or NULL."""
    return _parsed(spark, tables_dir).select("line_id", "content_size")


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday of each raw line's log time, or NULL."""
    return _parsed(spark, tables_dir).select("line_id", "day_of_week")


def parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight request columns of every raw line, none dropped."""
    return _parsed(spark, tables_dir)


def drop_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw lines that have a weekday."""
    return parsing.drop_undated(_parsed(spark, tables_dir))


def undated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines the ingest gate drops after stripping, unstripped."""
    return parsing.undated_lines(access_lines(spark, tables_dir)).select(
        "line_id", "file_name", "line_no", "line"
    )


def ingested_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows of the batch ingest: strip, parse, gate."""
    return parsing.ingest_lines(access_lines(spark, tables_dir))


def parse_miss_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality summary of the batch ingest."""
    return quality.parse_miss_counts(access_lines(spark, tables_dir))


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, dated lines that arrive after a later-stamped line."""
    return quality.late_lines_per_file(access_lines(spark, tables_dir))


def batch_lines_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 straight from raw lines, without a broker or stored table."""
    return reports.top_endpoint_by_weekday(ingested_requests(spark, tables_dir))


PARSE_MISS_COUNTS_SQL = f"""
SELECT count(*) AS lines,
       count(day_of_week) AS kept,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND host = '') AS empty_host,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND endpoint = '') AS empty_endpoint,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND protocol = '') AS empty_protocol,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND status IS NULL) AS null_status,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND content_size IS NULL) AS null_content_size,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND status = 404) AS status_404,
       count(DISTINCT endpoint) FILTER (WHERE day_of_week IS NOT NULL) AS distinct_endpoints
FROM ({STRIPPED_PARSED_SQL})
"""

UNDATED_LINES_SQL = f"""
SELECT a.line_id, a.file_name, a.line_no, a.line
FROM access_lines a JOIN ({STRIPPED_PARSED_SQL}) p USING (line_id)
WHERE p.day_of_week IS NULL
"""

BATCH_LINES_TO_REPORTS_SQL = f"""
WITH c AS (
  SELECT day_of_week, endpoint, count(*) AS count
  FROM ({STRIPPED_PARSED_SQL}) WHERE day_of_week IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day_of_week ORDER BY count DESC, endpoint) AS rn FROM c
)
SELECT day_of_week, endpoint, count FROM r WHERE rn = 1
ORDER BY list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], day_of_week)
"""

BATCH_INGEST_LINES_SQL = f"""
SELECT host, timestamp, method, endpoint, protocol, status, content_size, day_of_week
FROM ({STRIPPED_PARSED_SQL}) WHERE day_of_week IS NOT NULL
"""

LATE_LINES_PER_FILE_SQL = f"""
WITH d AS (
  SELECT a.file_name, a.line_no, epoch(CAST(p.timestamp AS TIMESTAMP)) AS t
  FROM access_lines a JOIN ({STRIPPED_PARSED_SQL}) p USING (line_id)
  WHERE p.day_of_week IS NOT NULL
), r AS (
  SELECT *, max(t) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM d
)
SELECT file_name, count(*) AS dated_lines, count(*) FILTER (WHERE t < m) AS late_lines,
       CAST(coalesce(max(m - t) FILTER (WHERE t < m), 0) AS BIGINT) AS max_late_seconds
FROM r GROUP BY file_name
"""


def broken_links_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which referring pages send visitors to endpoints that answer 404."""
    return reports.broken_links(access_lines(spark, tables_dir))


BROKEN_LINKS_BY_REFERRER_SQL = f"""
WITH l AS (
  SELECT p.endpoint, regexp_extract(s.line, '[\\t\\n\\x0B\\f\\r ]"([^"]*)" "[^"]*"\\z', 1) AS referrer
  FROM ({STRIPPED_PARSED_SQL}) p JOIN ({STRIP_LINES_SQL}) s USING (line_id)
  WHERE p.day_of_week IS NOT NULL AND p.status = 404
)
SELECT referrer, endpoint, count(*) AS count FROM l WHERE referrer NOT IN ('', '-') GROUP BY 1, 2
"""
