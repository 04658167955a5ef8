"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` (``access_lines``, ``log_messages``,
``request_log``) and returns a DataFrame. Jobs that write tables, reports or
checkpoints put them in a fresh folder under ``spark.checkpoint.dir``.

Where plain SQL can state a job's result, the module holding the job also
holds that SQL as a constant named ``<JOB>_SQL``, written for DuckDB over
views of the same tables; the test suite runs both and compares them.
"""
