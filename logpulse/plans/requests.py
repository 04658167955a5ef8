"""Jobs over the stored request table (``request_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import (
    analytics,
    clusters,
    forecast,
    graph,
    level_shifts,
    paths,
    quality,
    reports,
    templates,
)
from logpulse.plans.common import request_log
from logpulse.sources.workspace import table_path

# Report order of weekdays, for the reference SQL.
_WEEKDAY_ORDER = "list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], day_of_week)"


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as a batch, with the request schema."""
    return request_log(spark, tables_dir)


READ_REQUESTS_SQL = "SELECT * FROM request_log"


def on_weekday(spark: SparkSession, tables_dir: str, day: str = "Wed") -> DataFrame:
    """Stored rows of one weekday."""
    return reports.on_weekday(request_log(spark, tables_dir), day)


ON_WEEKDAY_SQL = "SELECT * FROM request_log WHERE day_of_week = 'Wed'"


def with_status(spark: SparkSession, tables_dir: str, code: int = 404) -> DataFrame:
    """Stored rows with one status code."""
    return reports.with_status(request_log(spark, tables_dir), code)


WITH_STATUS_SQL = "SELECT * FROM request_log WHERE status = 404"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows."""
    return reports.row_count(request_log(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM request_log"


def endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (weekday, endpoint)."""
    return reports.endpoint_counts(request_log(spark, tables_dir))


ENDPOINT_COUNTS_SQL = "SELECT day_of_week, endpoint, count(*) AS count FROM request_log GROUP BY ALL"


def requests_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per weekday, Sun to Sat."""
    return reports.requests_by_weekday(request_log(spark, tables_dir))


REQUESTS_BY_WEEKDAY_SQL = f"SELECT day_of_week, count(*) AS count FROM request_log GROUP BY day_of_week ORDER BY {_WEEKDAY_ORDER}"


def status_counts_by_weekday(spark: SparkSession, tables_dir: str, code: int = 404) -> DataFrame:
    """Report 2: 404 responses per weekday."""
    return reports.status_counts_by_weekday(request_log(spark, tables_dir), code)


STATUS_COUNTS_BY_WEEKDAY_SQL = f"""
SELECT day_of_week, count(*) AS count FROM request_log WHERE status = 404
GROUP BY day_of_week ORDER BY {_WEEKDAY_ORDER}
"""


def status_counts_by_weekday_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (weekday, status)."""
    return reports.status_counts_all(request_log(spark, tables_dir))


STATUS_COUNTS_BY_WEEKDAY_ALL_SQL = "SELECT day_of_week, status, count(*) AS count FROM request_log GROUP BY ALL"


def top_endpoint(spark: SparkSession, tables_dir: str, day: str = "Mon") -> DataFrame:
    """The most requested endpoint on one weekday."""
    return reports.top_endpoint(request_log(spark, tables_dir), day)


TOP_ENDPOINT_SQL = """
SELECT endpoint, count(*) AS count FROM request_log WHERE day_of_week = 'Mon'
GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 1
"""


def _top_by_weekday_sql(where: str) -> str:
    return f"""
WITH c AS (SELECT day_of_week, endpoint, count(*) AS count FROM request_log {where} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day_of_week ORDER BY count DESC, endpoint) AS rn FROM c)
SELECT day_of_week, endpoint, count FROM r WHERE rn = 1 ORDER BY {_WEEKDAY_ORDER}
"""


def top_endpoint_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: the most requested endpoint per weekday."""
    return reports.top_endpoint_by_weekday(request_log(spark, tables_dir))


TOP_ENDPOINT_BY_WEEKDAY_SQL = _top_by_weekday_sql("")


def top_404_endpoint_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoint with the most 404s per weekday."""
    return reports.top_404_endpoint_by_weekday(request_log(spark, tables_dir))


TOP_404_ENDPOINT_BY_WEEKDAY_SQL = _top_by_weekday_sql("WHERE status = 404")


def top_endpoints_overall(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most requested endpoints, ranked."""
    return reports.top_endpoints_overall(request_log(spark, tables_dir), k)


TOP_ENDPOINTS_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, endpoint) AS INTEGER) AS rank, endpoint, count
FROM (SELECT endpoint, count(*) AS count FROM request_log GROUP BY endpoint)
ORDER BY count DESC, endpoint LIMIT 10
"""


def top_hosts_by_weekday(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three busiest hosts per weekday, ranked."""
    return reports.top_hosts_by_weekday(request_log(spark, tables_dir), k)


TOP_HOSTS_BY_WEEKDAY_SQL = """
WITH c AS (SELECT day_of_week, host, count(*) AS count FROM request_log GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day_of_week ORDER BY count DESC, host) AS INTEGER) AS rank FROM c)
SELECT day_of_week, rank, host, count FROM r WHERE rank <= 3
"""


def bytes_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, sized rows and total bytes per weekday."""
    return reports.bytes_by_weekday(request_log(spark, tables_dir))


BYTES_BY_WEEKDAY_SQL = """
SELECT day_of_week, count(*) AS rows, count(content_size) AS sized_rows,
       CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM request_log GROUP BY ALL
"""


def daily_404_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 responses per calendar date of the log time."""
    return reports.daily_status_counts(request_log(spark, tables_dir), 404)


DAILY_404_COUNTS_SQL = """
SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS log_date, count(*) AS count
FROM request_log WHERE status = 404 GROUP BY ALL
"""


def hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, 404s and 5xx per hour of log time."""
    return reports.hourly_request_counts(request_log(spark, tables_dir))


HOURLY_REQUEST_COUNTS_SQL = """
SELECT substr(timestamp, 1, 13) || ':00:00' AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM request_log GROUP BY ALL
"""


def distinct_hosts_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-empty hosts per weekday."""
    return reports.distinct_hosts_by_weekday(request_log(spark, tables_dir))


DISTINCT_HOSTS_BY_WEEKDAY_SQL = """
SELECT day_of_week, count(DISTINCT nullif(host, '')) AS hosts FROM request_log GROUP BY ALL
"""


def approx_distinct_hosts_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty hosts per weekday (HyperLogLog++)."""
    return reports.approx_distinct_hosts_by_weekday(request_log(spark, tables_dir))


def status_class_share_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each status class among a weekday's rows."""
    return reports.status_class_share_by_weekday(request_log(spark, tables_dir))


STATUS_CLASS_SHARE_BY_WEEKDAY_SQL = """
SELECT day_of_week, CAST(floor(status / 100) AS INTEGER) AS status_class, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS share
FROM request_log GROUP BY 1, 2
"""


def error_rate_by_endpoint(spark: SparkSession, tables_dir: str, min_requests: int = 100) -> DataFrame:
    """Client and server error rates of endpoints with enough traffic."""
    return reports.error_rate_by_endpoint(request_log(spark, tables_dir), min_requests)


ERROR_RATE_BY_ENDPOINT_SQL = """
SELECT endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*) AS client_rate,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS server_rate
FROM request_log GROUP BY endpoint HAVING count(*) >= 100
"""


def duplicate_request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows occurring more than once, with their copies."""
    return quality.duplicate_rows(request_log(spark, tables_dir))


DUPLICATE_REQUEST_ROWS_SQL = """
SELECT host, timestamp, method, endpoint, protocol, status, content_size, day_of_week, count(*) AS copies
FROM request_log GROUP BY ALL HAVING count(*) >= 2
"""


def validate_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per invariant of the stored table."""
    return quality.validate_requests(request_log(spark, tables_dir))


def content_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank size percentiles per weekday."""
    return analytics.content_size_quantiles(request_log(spark, tables_dir))


CONTENT_SIZE_QUANTILES_SQL = """
WITH v AS (
  SELECT day_of_week, content_size AS x,
         row_number() OVER (PARTITION BY day_of_week ORDER BY content_size) AS i,
         count(*) OVER (PARTITION BY day_of_week) AS n
  FROM request_log WHERE content_size IS NOT NULL
)
SELECT day_of_week,
       CAST(min(x) FILTER (WHERE i >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(x) FILTER (WHERE i * 100 >= 90 * n) AS INTEGER) AS p90,
       CAST(min(x) FILTER (WHERE i * 100 >= 99 * n) AS INTEGER) AS p99
FROM v GROUP BY day_of_week
"""


def approx_content_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size percentiles per weekday."""
    return analytics.approx_content_size_quantiles(request_log(spark, tables_dir))


def approx_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints holding at least 1% of all rows."""
    return analytics.heavy_endpoints(request_log(spark, tables_dir), 0.01)


def sampled_404_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday 404 share from a 5% Bernoulli sample."""
    return analytics.sampled_status_share(request_log(spark, tables_dir), 404, 0.05)


def hourly_404_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with 404 counts above mean + 3 sd."""
    return analytics.hourly_status_spikes(request_log(spark, tables_dir), 404, 3.0)


HOURLY_404_SPIKES_SQL = """
WITH h AS (
  SELECT substr(timestamp, 1, 13) || ':00:00' AS hour_start, count(*) FILTER (WHERE status = 404) AS hits
  FROM request_log GROUP BY ALL
), span AS (
  SELECT strftime(unnest(generate_series(min(CAST(hour_start AS TIMESTAMP)), max(CAST(hour_start AS TIMESTAMP)), INTERVAL 1 HOUR)), '%Y-%m-%d %H:%M:%S') AS hour_start FROM h
), f AS (
  SELECT span.hour_start, coalesce(h.hits, 0) AS hits FROM span LEFT JOIN h USING (hour_start)
), s AS (SELECT avg(hits) AS mean, stddev_pop(hits) AS sd FROM f)
SELECT hour_start, CAST(hits AS BIGINT) AS not_found, mean, sd FROM f, s WHERE hits > mean + 3 * sd
"""


def host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host visits split at more than 30 idle minutes."""
    return analytics.host_sessions(request_log(spark, tables_dir), 1800)


HOST_SESSIONS_SQL = """
WITH t AS (
  SELECT host, timestamp, endpoint, epoch(CAST(timestamp AS TIMESTAMP)) AS s FROM request_log WHERE host <> ''
), g AS (
  SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY host ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS new_visit FROM t
), v AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY host ORDER BY s, new_visit DESC ROWS UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT host, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints
FROM v GROUP BY host, visit
"""


def new_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and first-seen hosts per log date."""
    return analytics.new_hosts_per_day(request_log(spark, tables_dir))


NEW_HOSTS_PER_DAY_SQL = """
WITH p AS (SELECT DISTINCT host, CAST(substr(timestamp, 1, 10) AS DATE) AS log_date FROM request_log WHERE host <> ''),
f AS (SELECT host, min(log_date) AS first_date FROM p GROUP BY host)
SELECT log_date, count(*) AS hosts, count(*) FILTER (WHERE log_date = first_date) AS new_hosts
FROM p JOIN f USING (host) GROUP BY log_date
"""


def endpoint_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of endpoints over transitions within host visits."""
    return graph.endpoint_rank(request_log(spark, tables_dir), 1800)


def host_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts grouped by request mix with k-means."""
    return clusters.host_clusters(request_log(spark, tables_dir))


def request_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests and 404s forecast for the week after the log span."""
    return forecast.weekly_forecast(request_log(spark, tables_dir))


VALIDATE_REQUEST_TABLE_SQL = """
WITH v AS (
  SELECT *,
         coalesce(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                  AND CAST(substr(timestamp, 12, 2) AS INTEGER) < 24
                  AND CAST(substr(timestamp, 18, 2) AS INTEGER) < 60, false) AS valid_time
  FROM request_log
)
SELECT 'null_string' AS rule,
       count(*) FILTER (WHERE host IS NULL OR timestamp IS NULL OR method IS NULL OR endpoint IS NULL
                        OR protocol IS NULL OR day_of_week IS NULL) AS violations FROM v
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE NOT valid_time) FROM v
UNION ALL SELECT 'weekday_mismatch', count(*) FILTER (
  WHERE valid_time AND day_of_week IS DISTINCT FROM strftime(CAST(timestamp AS TIMESTAMP), '%a')) FROM v
UNION ALL SELECT 'bad_host', count(*) FILTER (
  WHERE NOT coalesce(host = '' OR regexp_full_match(host, '[^\\t\\n\\x0B\\f\\r ]+\\.[^\\t\\n\\x0B\\f\\r ]{2,}'), false)) FROM v
UNION ALL SELECT 'status_range', count(*) FILTER (WHERE status IS NOT NULL AND (status < 0 OR status > 999)) FROM v
UNION ALL SELECT 'negative_size', count(*) FILTER (WHERE content_size < 0) FROM v
"""


def weekday_hour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, 404s and 5xx per weekday and hour of day."""
    return reports.weekday_hour_traffic(request_log(spark, tables_dir))


WEEKDAY_HOUR_TRAFFIC_SQL = """
SELECT day_of_week, TRY_CAST(substr(timestamp, 12, 2) AS INTEGER) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM request_log GROUP BY 1, 2
"""


def hourly_host_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanners: hosts with more than 20 client errors within an hour."""
    return reports.host_error_bursts(spark.read.parquet(table_path(tables_dir, "traced_requests")))


HOURLY_HOST_ERROR_BURSTS_SQL = """
SELECT substr(timestamp, 1, 13) || ':00:00' AS hour_start, host,
       count(DISTINCT (topic, partition, "offset", piece_no)) AS client_errors
FROM traced_requests WHERE host <> '' AND status BETWEEN 400 AND 499
GROUP BY 1, 2 HAVING client_errors > 20
"""


def endpoint_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per kind of page: endpoints that differ only in ids or names count as one."""
    return templates.endpoint_templates(request_log(spark, tables_dir))


def endpoint_transition_rank_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 endpoints that rank highest by visitor movement, with their in-degree."""
    return graph.top_ranked_endpoints(request_log(spark, tables_dir), 20)


def frequent_visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of endpoints that at least one in 1000 visits contains."""
    return paths.frequent_paths(paths.visit_steps(request_log(spark, tables_dir)))


def traffic_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between which traffic moved to a new level."""
    return level_shifts.traffic_level_shifts(request_log(spark, tables_dir))
