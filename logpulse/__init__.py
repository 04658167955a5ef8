"""logpulse: web-server access-log analytics on Spark.

Raw log lines (from files or from packed topic messages) become a typed
request table through built-in Spark expressions; batch and streaming jobs
then report traffic, errors and data quality from that table.

Subpackages:

* ``functions``  - column expressions (line parsing, text decoding, times)
* ``operators``  - ``DataFrame -> DataFrame`` transforms (framing, parsing,
  reports, analytics, data-quality checks)
* ``sources``    - readers and writers (text logs, Parquet tables, CSV
  reports, message topics)
* ``streaming``  - Structured Streaming ingest and running reports
* ``plans``      - end-to-end jobs over a folder of tables, one per job
"""

from logpulse.schema import (
    MESSAGE_SCHEMA,
    REQUEST_COLUMNS,
    REQUEST_SCHEMA,
    SEP,
    WEEKDAYS,
    WHITESPACE,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "REQUEST_COLUMNS",
    "REQUEST_SCHEMA",
    "SEP",
    "WEEKDAYS",
    "WHITESPACE",
]
