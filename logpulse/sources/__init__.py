"""Readers and writers: text log files, the Parquet request table, CSV
reports and message topics."""
