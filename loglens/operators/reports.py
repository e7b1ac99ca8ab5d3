"""Report builders over valid records.

Each builder takes valid records (the output of ``known_level_records``, from a
table with ``line_id`` or straight from text files without it), narrows them to
the columns it needs, collapses repeated deliveries, aggregates with a partial
aggregate before the exchange, and formats labels only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, check_interval, check_pattern
from loglens.functions.clock import bucket_of, clock_ms, interval_label
from loglens.functions.text import matches, utf16_length
from loglens.operators.records import once_per_line


def narrow(records: DataFrame, *columns) -> DataFrame:
    """Select ``line_id`` (when present) and the given columns or expressions."""
    head = ["line_id"] if "line_id" in records.columns else []
    return records.select(*head, *columns)


def bucketed(records: DataFrame, interval_seconds: int, *columns) -> DataFrame:
    """Narrow records to ``bucket`` plus ``columns``, one row per line."""
    n = check_interval(interval_seconds)
    return once_per_line(narrow(records, bucket_of(clock_ms("clock"), n).alias("bucket"), *columns))


def count_levels(records: DataFrame) -> DataFrame:
    """level, n_messages for every level with a record, ordered by level."""
    one = once_per_line(narrow(records, "level"))
    return one.groupBy("level").agg(F.count(F.lit(1)).alias("n_messages")).orderBy("level")


def count_by_bucket_level(records: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """bucket, level, n_messages: counts per numeric bucket and level, unlabelled."""
    one = bucketed(records, interval_seconds, "level")
    return one.groupBy("bucket", "level").agg(F.count(F.lit(1)).alias("n_messages"))


def count_by_bucket(records: DataFrame) -> DataFrame:
    """bucket, n_errors: records per bucket (needs ``bucket``), one per line."""
    one = once_per_line(narrow(records, "bucket"))
    return one.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_errors"))


def order_by_count(counts: DataFrame) -> DataFrame:
    """Total order by n_errors descending, ties by bucket ascending."""
    return counts.orderBy(F.desc("n_errors"), F.asc("bucket"))


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Total order by the given grouping keys, ascending."""
    return df.orderBy(*keys)


def level_histogram(records: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """interval_start, level, n_messages ordered by bucket then level.

    Groups by the numeric bucket, never by its label, so hours 1 and 25 stay
    apart even though they share a label.
    """
    counts = count_by_bucket_level(records, interval_seconds)
    return counts.orderBy("bucket", "level").select(
        interval_label("bucket", interval_seconds).alias("interval_start"), "level", "n_messages"
    )


def matching_error_counts(
    records: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """bucket, n_errors: ERROR records whose last token matches, per bucket."""
    errs = records.where((F.col("level") == "ERROR") & matches("last_token", check_pattern(pattern)))
    one = bucketed(errs, interval_seconds)
    return one.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_errors"))


def rank_interval_counts(counts: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """interval_start, n_errors ordered by n_errors descending, then bucket."""
    return counts.orderBy(F.desc("n_errors"), F.asc("bucket")).select(
        interval_label("bucket", interval_seconds).alias("interval_start"), "n_errors"
    )


def longest_matching_tokens(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, max_length: longest matching last token per level (UTF-16 units).

    The maximum does not change when a line is counted twice, so no
    collapse of repeated deliveries (and no shuffle of line ids) is needed.
    """
    hits = records.where(matches("last_token", check_pattern(pattern)))
    return (
        hits.groupBy("level")
        .agg(F.max(utf16_length("last_token")).alias("max_length"))
        .orderBy("level")
    )
