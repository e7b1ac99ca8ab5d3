"""Parquet tables of a log warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``log_lines``: one row per delivered line (line_id, file_id, line_no, host,
  ingested_at, line). A position may be delivered more than once.
* ``log_files``: the file manifest (file_id, host, path, log_date, ...).
* ``hosts``: host inventory (host, service, datacenter, utc_offset_minutes, ...).
* ``run_settings``: stored pattern and interval configurations.
* ``saved_counts``: lines of interval-count files left by interrupted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the warehouse tables. Reading with a declared schema
# skips footer inference and fails fast on a table of the wrong shape.
SCHEMAS = {
    "log_lines": "line_id BIGINT, file_id BIGINT, line_no BIGINT, host STRING, "
    "ingested_at TIMESTAMP_NTZ, line STRING",
    "log_files": "file_id BIGINT, host STRING, path STRING, log_date DATE, compressed BOOLEAN, "
    "n_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "hosts": "host STRING, service STRING, datacenter STRING, utc_offset_minutes INT, retired_at TIMESTAMP_NTZ",
    "run_settings": "setting_id BIGINT, name STRING, pattern STRING, interval_seconds INT, created_at TIMESTAMP_NTZ",
    "saved_counts": "entry_id BIGINT, run_id BIGINT, interval_seconds INT, path STRING, line STRING, "
    "written_at TIMESTAMP_NTZ",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder (with its declared schema when known)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
