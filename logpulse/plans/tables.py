"""Jobs that write tables and reports, then read them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import parsing, redelivery, reports, rotation, running_totals
from logpulse.plans.common import access_lines, request_log, traced_requests
from logpulse.plans.lines import ingested_requests
from logpulse.sources import files
from logpulse.sources.workspace import new_work_dir, read_back, table_path

log = logging.getLogger("logpulse")


def batch_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip, parse and gate every raw line and write the request table as
    unpartitioned Parquet in a new folder; return the table read back."""
    target = new_work_dir(spark, "requests")
    files.append_requests(ingested_requests(spark, tables_dir), target)
    return files.read_requests(spark, target)


def ingest_rotated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest log files without the lines that a file repeats from the end of the one
    before it, and return the stored rows with the ids of their lines."""
    lines = parsing.strip_lines(rotation.drop_repeated_starts(access_lines(spark, tables_dir)))
    return files.append_requests(parsing.parse_and_gate(lines, keep=["line_id"]), new_work_dir(spark, "requests"), ["line_id"])


def recover_undated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest log files, then store what the gate dropped only because of the layout of
    its time; returns these rows with the ids of their lines.

    Lines that can't be recovered are kept apart, in a folder beside the table."""
    folder = new_work_dir(spark, "requests")
    files.append_requests(ingested_requests(spark, tables_dir), f"{folder}/table")
    recovered = read_back(parsing.recover_undated(parsing.undated_lines(access_lines(spark, tables_dir))), "undated")
    lost = recovered.where(F.col("day_of_week").isNull())
    lost.select("line_id", "file_name", "line_no", "line").write.parquet(f"{folder}/quarantine")
    return files.append_requests(parsing.drop_undated(recovered), f"{folder}/table", ["line_id"])


def trace_repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that restarts and redeliveries repeated, each with its first copy.
    The table is written again without them."""
    traced = read_back(redelivery.trace_repeats(traced_requests(spark, tables_dir)), "traced")
    files.append_requests(traced.where(F.col("cause").isNull()), new_work_dir(spark, "requests"))
    return traced.where(F.col("cause").isNotNull()).select("row_id", "cause", "first_row_id")


def update_weekday_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both weekday reports after every ingest run. The earlier runs are added at once;
    the last one is then added to the stored counts, from its own rows only."""
    rows, folder = traced_requests(spark, tables_dir), new_work_dir(spark, "weekday-reports")
    last = rows.agg(F.max("run_id")).first()[0]
    running_totals.add_runs(folder, rows.where(F.col("run_id") < F.lit(last)))
    running_totals.add_runs(folder, rows.where(F.col("run_id") == F.lit(last)))
    return running_totals.read_weekday_reports(spark, folder)


UPDATE_WEEKDAY_REPORTS_SQL = """
WITH runs AS (SELECT DISTINCT run_id AS run FROM traced_requests),
so_far AS (
  SELECT run, day_of_week, endpoint, count(*) AS n, count(*) FILTER (WHERE status = 404) AS missing
  FROM runs JOIN traced_requests ON run_id <= run GROUP BY ALL
)
SELECT run AS run_id, day_of_week, sum(n)::BIGINT AS requests, sum(missing)::BIGINT AS not_found,
       first(endpoint ORDER BY n DESC, endpoint) AS endpoint, max(n) AS count
FROM so_far GROUP BY ALL
"""


def write_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored rows to a new table folder in one write and read
    the folder back."""
    target = new_work_dir(spark, "requests")
    files.append_requests(request_log(spark, tables_dir), target)
    return files.read_requests(spark, target)


def write_reports(requests: DataFrame, report_dir: str) -> DataFrame:
    """Count the table, write report 1 and report 2 as CSV (replacing
    earlier ones) under ``report_dir``, and return report 1 read back."""
    spark = requests.sparkSession
    rows = reports.row_count(requests).first()["row_count"]
    log.info("request table holds %d rows", rows)
    files.write_report_csv(reports.top_endpoint_by_weekday(requests), f"{report_dir}/top_endpoint_by_weekday")
    files.write_report_csv(reports.status_counts_by_weekday(requests, 404), f"{report_dir}/status_404_by_weekday")
    report1 = files.read_report_csv(spark, f"{report_dir}/top_endpoint_by_weekday", files.REPORT1_SCHEMA)
    return reports.by_weekday_order(report1)


def stored_table_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's report phase over the stored request table."""
    stored = files.read_requests(spark, table_path(tables_dir, "request_log"))
    return write_reports(stored, new_work_dir(spark, "reports"))


def report_csv_round_trip(spark: SparkSession, tables_dir: str, report_dir: str) -> DataFrame:
    """Write report 1 over the stored table into ``report_dir`` (replacing
    whatever report is there) and read it back."""
    files.write_report_csv(reports.top_endpoint_by_weekday(request_log(spark, tables_dir)), report_dir)
    return reports.by_weekday_order(files.read_report_csv(spark, report_dir, files.REPORT1_SCHEMA))


def lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the log files under ``folder`` with file path and number."""
    return files.read_lines(spark, folder)


TRACE_REPEATED_REQUESTS_SQL = """
WITH marked AS (
  SELECT *, min(row_id) OVER (PARTITION BY topic, "partition", "offset", piece_no) AS original FROM traced_requests
), originals AS (
  SELECT * FROM marked WHERE row_id = original
), messages AS (
  SELECT topic, "partition", "offset", min(row_id) AS lead,
         list((piece_no, host, timestamp, method, endpoint, protocol, status, content_size, day_of_week) ORDER BY piece_no) AS lines
  FROM originals GROUP BY ALL
), copies AS (
  SELECT *, min(lead) OVER (PARTITION BY lines) AS kept FROM messages
), places AS (
  SELECT o.row_id, o.piece_no, c.lead, c.kept FROM originals o JOIN copies c USING (topic, "partition", "offset")
)
SELECT row_id, 'restart' AS cause, original AS first_row_id FROM marked WHERE row_id <> original
UNION ALL
SELECT p.row_id, 'redelivery', f.row_id
FROM places p JOIN places f ON f.lead = p.kept AND f.piece_no = p.piece_no
WHERE p.lead <> p.kept
"""
