"""The log corpus: which delivered lines count, and reading raw log text.

A corpus is every line of every listed or unlisted file except hidden ones
(names starting with '.' or '_': in-progress copies, swap files, success
markers). The collector may deliver a position twice; the copies agree on
everything but ``ingested_at`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small, hidden_file_ids
from loglens.operators.records import once_per_line
from loglens.sources.tables import read_table

LINE_COLUMNS = ("line_id", "file_id", "line_no", "host", "line")


def visible_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Delivered rows whose file is not hidden; unlisted files are kept.

    The hidden-file ids are a filtered slice of the manifest, broadcast after
    a size check, so the line table is filtered where it is scanned.
    """
    return lines.join(broadcast_if_small(hidden_file_ids(files)), "file_id", "left_anti")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All visible deliveries of a warehouse folder, copies included."""
    return visible_deliveries(read_table(spark, folder, "log_lines"), read_table(spark, folder, "log_files"))


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per line_id of a visible file.

    Columns: line_id, file_id, line_no, host, line (copied unchanged).
    """
    return once_per_line(deliveries(spark, folder).select(*LINE_COLUMNS))


def read_log_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of a log file, folder or glob, compressed (.gz, .bz2, ...) or not.

    Returns ``file_path STRING, line STRING``. Hidden files (names starting with
    '.' or '_') are skipped by the file source; ``recursive`` also descends into
    sub-folders. Line ends LF, CR and CRLF are all accepted.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
