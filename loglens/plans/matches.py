"""Reports about pattern matches in the last token (or the whole line).

The matched string of a record is its first match under Java semantics:
leftmost start, then as many units as the pattern's quantifiers take.
Maxima are idempotent, so the maximum reports skip the collapse of repeated
deliveries; counts collapse them on narrow columns first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import DEFAULT_PATTERN, check_pattern
from loglens.functions.text import first_match, matches, utf16_length
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records


def _hits(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return valid_records(spark, folder).where(matches("last_token", check_pattern(pattern)))


def matching_lines_by_level(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, n_matching: valid records per level whose last token matches."""
    one = once_per_line(_hits(spark, folder, pattern).select("line_id", "level"))
    return one.groupBy("level").agg(F.count("*").alias("n_matching")).orderBy("level")


def lines_matching_anywhere(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, n_lines: valid records per level whose whole raw line holds a match."""
    hits = valid_records(spark, folder).where(matches("line", check_pattern(pattern)))
    one = once_per_line(hits.select("line_id", "level"))
    return one.groupBy("level").agg(F.count("*").alias("n_lines")).orderBy("level")


def _matched_strings(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """line_id, match_text: one row per matching record."""
    return once_per_line(
        _hits(spark, folder, pattern).select("line_id", first_match("last_token", pattern).alias("match_text"))
    )


def match_string_counts(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """match_text, n_lines: how many records' last token first-matches each string.

    A few strings may be very frequent; the partial aggregate before the
    exchange reduces each to one row per task.
    """
    return (
        _matched_strings(spark, folder, pattern)
        .groupBy("match_text")
        .agg(F.count("*").alias("n_lines"))
        .orderBy(F.desc("n_lines"), "match_text")
    )


def approx_top_match_strings(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    k: int = 20,
    max_items_tracked: int = 10_000,
    n_groups: int = 64,
) -> DataFrame:
    """match_text, approx_lines: the k most frequent matched strings from
    mergeable frequent-items sketches, without an exact count of every string.

    Strings are spread over ``n_groups`` disjoint groups by a hash of the
    string, so the sketches of different groups merge in different tasks
    instead of all in one; each group's top k are candidates and the final
    top k is taken from at most k x n_groups rows. A string's count error is
    at most a small multiple of (its group's records / max_items_tracked).
    """
    strings = _matched_strings(spark, folder, pattern)
    group = F.pmod(F.xxhash64("match_text"), F.lit(n_groups))
    sketch = F.expr(f"approx_top_k(match_text, {int(k)}, {int(max_items_tracked)})")
    per_group = strings.groupBy(group.alias("g")).agg(sketch.alias("top"))
    candidates = per_group.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("match_text"), F.col("t.count").cast("double").alias("approx_lines")
    )
    return candidates.orderBy(F.desc("approx_lines"), "match_text").limit(k)


def longest_match_per_level(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, max_match_length: length (UTF-16 units) of the longest first match."""
    hits = _hits(spark, folder, pattern)
    return (
        hits.groupBy("level")
        .agg(F.max(utf16_length(first_match("last_token", pattern))).alias("max_match_length"))
        .orderBy("level")
    )


def longest_matching_token_lines(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """level, line_id, token_length: the records that set each level's longest
    matching last token; ties give several rows.

    Spark drops shorter tokens in every task before the shuffle, so only the
    records that may win meet per level.
    """
    hits = _hits(spark, folder, pattern).select("line_id", "level", utf16_length("last_token").alias("token_length"))
    longest = F.rank().over(Window.partitionBy("level").orderBy(F.desc("token_length")))
    winners = hits.withColumn("place", longest).where(F.col("place") == 1).drop("place")
    return once_per_line(winners).select("level", "line_id", "token_length").orderBy("level", "line_id")
