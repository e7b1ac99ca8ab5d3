"""The four core reports and the record-level views they are built from.

* ``level_counts``: messages per level.
* ``level_counts_by_interval``: messages per level in each n-second interval of the day.
* ``ranked_error_intervals``: intervals ranked by ERROR messages whose last token
  matches a pattern, ranked from saved per-bucket counts.
* ``longest_matching_token``: per level, the longest last token holding a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, check_interval, check_pattern
from loglens.functions.clock import bucket_of, clock_ms, interval_label
from loglens.functions.text import matches, utf16_length
from loglens.operators import reports
from loglens.operators.records import known_level_records, once_per_line, parse_logs as parse_fields
from loglens.session import new_work_dir
from loglens.sinks.files import read_interval_count_files, write_interval_counts
from loglens.sources.corpus import deliveries, read_logs


def valid_records(spark: SparkSession, folder: str, levels: tuple[str, ...] | None = None) -> DataFrame:
    """Visible deliveries that are valid records, with their positional fields.

    Copies of a line are still present; reports collapse them after narrowing.
    """
    return known_level_records(deliveries(spark, folder), levels)


# ---------------------------------------------------------------- record views


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, clock, thread, level, last_token, n_tokens for every corpus line.

    Lines are parsed where they are scanned; only the parsed fields cross the
    shuffle that collapses repeated deliveries.
    """
    parsed = parse_fields(deliveries(spark, folder)).select(
        "line_id", "clock", "thread", "level", "last_token", "n_tokens"
    )
    return once_per_line(parsed)


def known_level_records_view(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, clock, level, last_token of every valid record."""
    return once_per_line(valid_records(spark, folder).select("line_id", "clock", "level", "last_token"))


def matching_error_lines(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """line_id, line, last_token of ERROR records whose last token matches."""
    errs = valid_records(spark, folder, ("ERROR",)).where(matches("last_token", check_pattern(pattern)))
    return once_per_line(errs.select("line_id", "line", "last_token"))


def line_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, level, ms_of_day of every valid record."""
    recs = valid_records(spark, folder).select("line_id", "level", clock_ms("clock").alias("ms_of_day"))
    return once_per_line(recs)


def line_buckets(spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """line_id, bucket, interval_start of every valid record."""
    n = check_interval(interval_seconds)
    recs = valid_records(spark, folder).select("line_id", bucket_of(clock_ms("clock"), n).alias("bucket"))
    return once_per_line(recs).withColumn("interval_start", interval_label("bucket", n))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, level, token_length (UTF-16 code units) of every valid record."""
    recs = valid_records(spark, folder).select("line_id", "level", utf16_length("last_token").alias("token_length"))
    return once_per_line(recs)


# ---------------------------------------------------------------- reports


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """level, n_messages over the whole corpus, ordered by level."""
    return reports.count_levels(valid_records(spark, folder))


def count_by_bucket_level(spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """bucket, level, n_messages before labelling."""
    n = check_interval(interval_seconds)
    return reports.count_by_bucket_level(valid_records(spark, folder), n)


def level_counts_by_interval(spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """interval_start, level, n_messages ordered by bucket then level."""
    n = check_interval(interval_seconds)
    return reports.level_histogram(valid_records(spark, folder), n)


def error_interval_counts(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """bucket, n_errors: matching ERROR records per bucket (the saved intermediate)."""
    n = check_interval(interval_seconds)
    return reports.matching_error_counts(valid_records(spark, folder, ("ERROR",)), check_pattern(pattern), n)


def ranked_error_intervals(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    counts_path: str | None = None,
) -> DataFrame:
    """interval_start, n_errors ranked by n_errors descending, then bucket.

    Runs in two stages like a resumable job: the per-bucket counts are saved
    as ``bucket<TAB>count`` text at ``counts_path`` (a fresh folder under the
    checkpoint root when not given) and left in place, then the ranking is
    read back from those files.
    """
    n = check_interval(interval_seconds)
    counts = error_interval_counts(spark, folder, pattern, n)
    path = counts_path or new_work_dir(spark, "error-interval-counts")
    write_interval_counts(counts, path)
    return reports.rank_interval_counts(read_interval_count_files(spark, path), n)


def longest_matching_token(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, max_length: the longest matching last token per level."""
    return reports.longest_matching_tokens(valid_records(spark, folder), check_pattern(pattern))


def read_logs_view(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, file_id, line_no, host, line: the corpus, one row per line."""
    return read_logs(spark, folder)


__all__ = [
    "count_by_bucket_level",
    "error_interval_counts",
    "known_level_records_view",
    "level_counts",
    "level_counts_by_interval",
    "line_buckets",
    "line_time_of_day",
    "longest_matching_token",
    "matching_error_lines",
    "parse_logs",
    "ranked_error_intervals",
    "read_logs_view",
    "token_lengths",
    "valid_records",
]
