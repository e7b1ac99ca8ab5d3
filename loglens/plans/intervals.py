"""Interval-of-the-day reports beyond the core histogram and ranking.

All of them aggregate first and work on the aggregated, bounded result
(at most one row per bucket and level) for ordering, ranking, running totals
or gap detection. Labels are formatted last.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import (
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_PATTERN,
    LEVELS,
    SECONDS_PER_DAY,
    check_interval,
    check_pattern,
)
from loglens.functions.clock import interval_label
from loglens.operators.joins import broadcast_if_small, file_attributes
from loglens.operators.reports import bucketed, count_by_bucket_level
from loglens.plans.core import error_interval_counts, valid_records
from loglens.sources.tables import read_table


def level_counts_by_day_interval(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """log_date, interval_start, level, n_messages: days kept apart.

    The day is the file's log_date; lines of unlisted or undated files are
    left out. Counts are first reduced per (file, bucket, level), so the
    manifest join sees per-file histograms rather than individual lines.
    """
    n = check_interval(interval_seconds)
    per_file = (
        bucketed(valid_records(spark, folder), n, "file_id", "level")
        .groupBy("file_id", "bucket", "level")
        .agg(F.count("*").alias("n"))
    )
    dates = file_attributes(_files(spark, folder), "log_date").where(F.col("log_date").isNotNull())
    dated = per_file.join(broadcast_if_small(dates), "file_id")
    return (
        dated.groupBy("log_date", "bucket", "level")
        .agg(F.sum("n").alias("n_messages"))
        .orderBy("log_date", "bucket", "level")
        .select("log_date", interval_label("bucket", n).alias("interval_start"), "level", "n_messages")
    )


def error_share_by_interval(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """interval_start, n_messages, n_errors, error_share per bucket (no pattern)."""
    n = check_interval(interval_seconds)
    counts = (
        bucketed(valid_records(spark, folder), n, "level")
        .groupBy("bucket")
        .agg(F.count("*").alias("n_messages"), F.count_if(F.col("level") == "ERROR").alias("n_errors"))
    )
    return counts.orderBy("bucket").select(
        interval_label("bucket", n).alias("interval_start"),
        "n_messages",
        "n_errors",
        (F.col("n_errors") / F.col("n_messages")).cast("double").alias("error_share"),
    )


def top_error_intervals(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    k: int = 10,
) -> DataFrame:
    """rank, interval_start, n_errors: the first k rows of the error ranking.

    The row-number filter is planned as a per-partition top-k before the
    single ordered window, so only k rows per partition meet there.
    """
    n = check_interval(interval_seconds)
    counts = error_interval_counts(spark, folder, pattern, n)
    order = Window.orderBy(F.desc("n_errors"), F.asc("bucket"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.orderBy("rank").select(
        F.col("rank").cast("int").alias("rank"), interval_label("bucket", n).alias("interval_start"), "n_errors"
    )


def error_interval_ranks(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """interval_start, n_errors, rank: the error ranking with a dense rank."""
    n = check_interval(interval_seconds)
    counts = error_interval_counts(spark, folder, pattern, n)
    ranked = counts.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("n_errors"))))
    return ranked.orderBy(F.desc("n_errors"), "bucket").select(
        interval_label("bucket", n).alias("interval_start"), "n_errors", F.col("rank").cast("int").alias("rank")
    )


def busiest_interval_per_level(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """level, interval_start, n_messages: each level's fullest bucket, lowest on ties."""
    n = check_interval(interval_seconds)
    counts = (
        bucketed(valid_records(spark, folder), n, "level")
        .groupBy("bucket", "level")
        .agg(F.count("*").alias("n_messages"))
    )
    best = counts.groupBy("level").agg(F.max(F.struct("n_messages", (-F.col("bucket")).alias("neg"))).alias("b"))
    return best.orderBy("level").select(
        "level",
        interval_label(-F.col("b.neg"), n).alias("interval_start"),
        F.col("b.n_messages").alias("n_messages"),
    )


def level_interval_rollup(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """interval_start, level, n_messages with per-level subtotals and a grand total.

    A NULL interval_start marks a level total; NULL in both columns the grand total.
    """
    n = check_interval(interval_seconds)
    counts = count_by_bucket_level(valid_records(spark, folder), n)
    rolled = counts.rollup("level", "bucket").agg(F.sum("n_messages").alias("n_messages"))
    return rolled.orderBy(F.asc_nulls_last("level"), F.asc_nulls_last("bucket")).select(
        F.when(F.col("bucket").isNotNull(), interval_label("bucket", n)).alias("interval_start"),
        "level",
        "n_messages",
    )


def cumulative_errors_by_interval(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """interval_start, n_errors, running_errors: ERROR counts (no pattern) and
    their running total through the day in bucket order."""
    n = check_interval(interval_seconds)
    counts = bucketed(valid_records(spark, folder, ("ERROR",)), n).groupBy("bucket").agg(F.count("*").alias("n_errors"))
    running = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("running_errors", F.sum("n_errors").over(running))
        .orderBy("bucket")
        .select(interval_label("bucket", n).alias("interval_start"), "n_errors", "running_errors")
    )


def level_counts_by_interval_filled(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """interval_start, level, n_messages over every bucket of the day and every
    level, zero where nothing was logged, plus any bucket beyond the day.

    Buckets are counted with a column per level, the empty buckets of the day
    are added with ``range``, and each bucket then unfolds into its levels. A
    bucket reached beyond the day so gets all four levels too.
    """
    n = check_interval(interval_seconds)
    counts = _pivoted(spark, folder, n)
    day = spark.range(0, math.ceil(SECONDS_PER_DAY / n)).select(
        F.col("id").alias("bucket"), *[F.lit(0).cast("long").alias(v) for v in LEVELS]
    )
    filled = counts.unionByName(day).groupBy("bucket").agg(*[F.sum(v).alias(v) for v in LEVELS])
    levels = F.array(*[F.struct(F.lit(v).alias("level"), F.col(v).alias("n_messages")) for v in LEVELS])
    return filled.select("bucket", F.inline(levels)).orderBy("bucket", "level").select(
        interval_label("bucket", n).alias("interval_start"), "level", "n_messages"
    )


def _pivoted(spark: SparkSession, folder: str, interval_seconds: int) -> DataFrame:
    """bucket, and a count for each level in a column of its name."""
    return bucketed(valid_records(spark, folder), interval_seconds, "level").groupBy("bucket").agg(
        *[F.count_if(F.col("level") == v).alias(v) for v in LEVELS]
    )


def level_counts_pivot_by_interval(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """interval_start, debug, error, info, warn: one row per bucket, a count per level."""
    n = check_interval(interval_seconds)
    return _pivoted(spark, folder, n).orderBy("bucket").select(
        interval_label("bucket", n).alias("interval_start"), *[F.col(v).alias(v.lower()) for v in LEVELS]
    )


def sliding_error_counts(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    window_seconds: int = 300,
    slide_seconds: int = 30,
) -> DataFrame:
    """window_start, n_errors: matching ERROR messages in windows
    [s, s + window) of the day for every s a multiple of the slide up to the
    last window that fits in the day.

    Counts are first reduced per slide-sized bucket, and each bucket count is
    then spread over the (window / slide) windows covering it.
    """
    slide = check_interval(slide_seconds)
    if window_seconds % slide:
        raise ValueError("the window must be a whole number of slides")
    per_window = window_seconds // slide
    last_start = (SECONDS_PER_DAY - window_seconds) // slide
    counts = error_interval_counts(spark, folder, check_pattern(pattern), slide)
    lo = F.greatest(F.col("bucket") - (per_window - 1), F.lit(0))
    hi = F.least(F.col("bucket"), F.lit(last_start))
    spread = counts.where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("w"), "n_errors")
    return (
        spread.groupBy("w")
        .agg(F.sum("n_errors").alias("n_errors"))
        .orderBy("w")
        .select(interval_label("w", slide).alias("window_start"), "n_errors")
    )


def error_bursts(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    threshold: int = 3,
) -> DataFrame:
    """burst_start, burst_end, n_intervals, n_errors: maximal runs of consecutive
    buckets that each hold at least ``threshold`` matching ERROR messages.

    burst_end labels the bucket after the run. Runs are found on the
    aggregated counts (one row per bucket) as gaps-and-islands.
    """
    n = check_interval(interval_seconds)
    busy = error_interval_counts(spark, folder, pattern, n).where(F.col("n_errors") >= threshold)
    island = F.col("bucket") - F.row_number().over(Window.orderBy("bucket"))
    runs = busy.withColumn("island", island).groupBy("island").agg(
        F.min("bucket").alias("first"),
        F.max("bucket").alias("last"),
        F.count("*").alias("n_intervals"),
        F.sum("n_errors").alias("n_errors"),
    )
    return runs.orderBy("first").select(
        interval_label("first", n).alias("burst_start"),
        interval_label(F.col("last") + 1, n).alias("burst_end"),
        "n_intervals",
        "n_errors",
    )


def error_count_anomalies(
    spark: SparkSession, folder: str, slot_seconds: int = 300, n_sd: int = 3
) -> DataFrame:
    """log_date, interval_start, n_errors, mean_errors, z: slots of a day whose
    ERROR count exceeds that slot's mean across days by more than ``n_sd``
    population standard deviations.

    Days are every log_date with a valid record. A day without errors in a
    slot counts as zero; that is folded in arithmetically (sums over the
    observed days divided by the number of days) instead of materialising a
    day-by-slot grid. The data is read once: per-file counts are reduced to
    a (day, slot) table, bounded by days x slots whatever the volume, and the
    per-slot statistics are window aggregates over it. The threshold test is
    exact integer arithmetic.
    """
    n = check_interval(slot_seconds)
    per_file = (
        bucketed(valid_records(spark, folder), n, "file_id", "level")
        .groupBy("file_id", "bucket")
        .agg(F.count_if(F.col("level") == "ERROR").alias("c"))
    )
    dates = file_attributes(_files(spark, folder), "log_date").where(F.col("log_date").isNotNull())
    slots = math.ceil(SECONDS_PER_DAY / n)
    daily = (
        per_file.join(broadcast_if_small(dates), "file_id")
        .groupBy("log_date", "bucket")
        .agg(F.sum("c").alias("c"))
    )
    # One slot of each day stands for the day when days are counted.
    first_slot = F.row_number().over(Window.partitionBy("log_date").orderBy("bucket")) == 1
    daily = daily.withColumn("first_slot", first_slot.cast("long"))
    by_slot = Window.partitionBy("bucket")
    # Days come from every dated valid record; statistics cover the day's slots.
    stats = daily.select(
        "*",
        F.sum("first_slot").over(Window.partitionBy()).alias("n_days"),
        F.sum("c").over(by_slot).alias("s1"),
        F.sum(F.col("c") * F.col("c")).over(by_slot).alias("s2"),
    )
    # num = D^2 * variance, an exact integer; excess = D * (c - mean).
    scored = stats.withColumn("num", F.col("n_days") * F.col("s2") - F.col("s1") * F.col("s1")).withColumn(
        "excess", F.col("c") * F.col("n_days") - F.col("s1")
    )
    above = F.col("excess") * F.col("excess") > (n_sd * n_sd) * F.col("num")
    flagged = scored.where((F.col("bucket") < slots) & (F.col("num") > 0) & (F.col("excess") > 0) & above)
    return flagged.orderBy("log_date", "bucket").select(
        "log_date",
        interval_label("bucket", n).alias("interval_start"),
        F.col("c").alias("n_errors"),
        (F.col("s1") / F.col("n_days")).cast("double").alias("mean_errors"),
        (F.col("excess") / F.sqrt(F.col("num").cast("double"))).alias("z"),
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")
