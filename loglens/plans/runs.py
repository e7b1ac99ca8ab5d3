"""Saved interval counts, run settings, and reports run once per stored setting.

Saved counts are the ``bucket<TAB>count`` lines an interrupted ranking job
left behind; resuming ranks them without recomputing the first stage. Run
settings are stored (pattern, interval) configurations that are validated on
the executors before any job uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import DEFAULT_INTERVAL_SECONDS, MS_PER_DAY
from loglens.functions.clock import bucket_of, clock_ms, label_of_ms
from loglens.functions.text import java_regex_is_valid, matches
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records
from loglens.sinks.files import count_line_fields
from loglens.sources.tables import read_table


# ------------------------------------------------------------ saved counts


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_counts")


def parse_saved_counts(saved: DataFrame) -> DataFrame:
    """Add ``bucket``, ``n_errors`` and ``reason`` to saved count lines.

    reason is NULL for readable lines, else 'overflow' (the shape is there but
    a number exceeds 64 bits), 'empty' (empty or white space only) or 'no_count'.
    """
    has_shape, bucket, n_errors = count_line_fields("line")
    blank = F.col("line").rlike(r"^\s*$")
    readable = has_shape & bucket.isNotNull() & n_errors.isNotNull()
    reason = (
        F.when(readable, F.lit(None).cast("string"))
        .when(has_shape, "overflow")
        .when(blank, "empty")
        .otherwise("no_count")
    )
    return saved.select(
        "*",
        F.when(readable, bucket).alias("bucket"),
        F.when(readable, n_errors).alias("n_errors"),
        reason.alias("reason"),
    )


def read_interval_counts(spark: SparkSession, folder: str) -> DataFrame:
    """entry_id, run_id, bucket, n_errors for every readable saved count line."""
    parsed = parse_saved_counts(_saved(spark, folder))
    return parsed.where(F.col("reason").isNull()).select("entry_id", "run_id", "bucket", "n_errors")


def saved_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """entry_id, run_id, line, reason for every saved count line that cannot be read."""
    parsed = parse_saved_counts(_saved(spark, folder))
    return parsed.where(F.col("reason").isNotNull()).select("entry_id", "run_id", "line", "reason")


def _label_with_interval(bucket: Column, seconds: Column) -> Column:
    # bucket * seconds * 1000 modulo a day, without overflowing 64 bits.
    start = F.pmod(bucket, F.lit(MS_PER_DAY)) * F.pmod(seconds.cast("long") * 1000, F.lit(MS_PER_DAY))
    return label_of_ms(start)


def ranked_error_intervals_resume(spark: SparkSession, folder: str) -> DataFrame:
    """run_id, bucket, interval_start, n_errors: each interrupted run's saved
    counts ranked (n_errors descending, bucket, entry_id), one row per line.

    The run's interval labels its buckets; NULL means the default of 30 s.
    """
    counts = parse_saved_counts(_saved(spark, folder)).where(F.col("reason").isNull())
    seconds = F.coalesce(F.col("interval_seconds"), F.lit(DEFAULT_INTERVAL_SECONDS))
    return counts.orderBy("run_id", F.desc("n_errors"), "bucket", "entry_id").select(
        "run_id", "bucket", _label_with_interval(F.col("bucket"), seconds).alias("interval_start"), "n_errors"
    )


def ranked_counts_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The resumed rankings with an ``_order`` column giving each row's rank
    within its run, for writing one report file per run."""
    counts = parse_saved_counts(_saved(spark, folder)).where(F.col("reason").isNull())
    seconds = F.coalesce(F.col("interval_seconds"), F.lit(DEFAULT_INTERVAL_SECONDS))
    return counts.select(
        "run_id",
        _label_with_interval(F.col("bucket"), seconds).alias("interval_start"),
        "n_errors",
        F.struct((-F.col("n_errors")).alias("n"), "bucket", "entry_id").alias("_order"),
    )


# ------------------------------------------------------------ run settings


def check_settings(settings: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` ('bad_interval', 'no_pattern', 'bad_pattern')."""
    interval = F.col("interval_seconds")
    reason = (
        F.when(interval.isNull() | (interval < 1), "bad_interval")
        .when(F.col("pattern").isNull(), "no_pattern")
        .when(~java_regex_is_valid("pattern"), "bad_pattern")
    )
    return settings.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """setting_id, name, valid, reason for every stored setting."""
    checked = check_settings(read_table(spark, folder, "run_settings"))
    return checked.orderBy("setting_id").select("setting_id", "name", "valid", "reason")


def valid_settings(spark: SparkSession, folder: str) -> list[tuple[int, str, int]]:
    """(setting_id, pattern, interval_seconds) of every valid setting.

    Settings are configuration that people write, not data: the table is small.
    """
    checked = check_settings(read_table(spark, folder, "run_settings")).where("valid")
    rows = checked.select("setting_id", "pattern", "interval_seconds").collect()
    return sorted((r.setting_id, r.pattern, r.interval_seconds) for r in rows)


def _per_second(records: DataFrame, *columns: str) -> DataFrame:
    """``columns``, second, n: records per second of the day, whatever the interval.

    A whole number of seconds makes every interval, so buckets of any width
    follow from these counts.
    """
    second = bucket_of(clock_ms("clock"), 1).alias("second")
    return records.select(second, *columns).groupBy("second", *columns).agg(F.count("*").alias("n"))


def _in_buckets(counts: DataFrame, width: str) -> DataFrame:
    """Adds ``bucket``, the interval of ``width`` seconds that holds ``second``."""
    seconds = F.col(width)
    return counts.withColumn("bucket", ((F.col("second") - F.pmod(F.col("second"), seconds)) / seconds).cast("long"))


def level_counts_by_interval_per_setting(spark: SparkSession, folder: str) -> DataFrame:
    """setting_id, interval_start, level, n_messages: the level histogram once per
    valid setting, with that setting's interval.

    Records are counted per second and level first. That small table is spread
    over the distinct intervals in use, and only then matched to setting ids.
    """
    settings = valid_settings(spark, folder)
    if not settings:
        return spark.createDataFrame([], "setting_id BIGINT, interval_start STRING, level STRING, n_messages BIGINT")
    widths = F.array(*[F.lit(n) for n in sorted({n for _, _, n in settings})])
    lines = once_per_line(valid_records(spark, folder).select("line_id", "level", "clock"))
    spread = _in_buckets(_per_second(lines, "level").withColumn("width", F.explode(widths)), "width")
    counts = spread.groupBy("width", "bucket", "level").agg(F.sum("n").alias("n_messages"))
    ids = spark.createDataFrame([(sid, n) for sid, _, n in settings], "setting_id BIGINT, width INT")
    return counts.join(ids, "width").orderBy("setting_id", "bucket", "level").select(
        "setting_id", _label_with_interval(F.col("bucket"), F.col("width")).alias("interval_start"), "level", "n_messages"
    )


def ranked_error_intervals_per_setting(spark: SparkSession, folder: str) -> DataFrame:
    """setting_id, interval_start, n_errors: the error ranking once per valid
    setting with its own pattern and interval, ranked within each setting.

    Every distinct pattern is searched where the lines are read. Only lines
    that match one go on, with the numbers of their patterns, and only their
    clocks are read.
    """
    settings = valid_settings(spark, folder)
    if not settings:
        return spark.createDataFrame([], "setting_id BIGINT, interval_start STRING, n_errors BIGINT")
    number = {p: k for k, p in enumerate(sorted({p for _, p, _ in settings}))}
    found = F.array_compact(F.array(*[F.when(matches("last_token", p), F.lit(k)) for p, k in number.items()]))
    errors = valid_records(spark, folder, ("ERROR",)).select("line_id", "clock", found.alias("patterns"))
    hits = once_per_line(errors.where(F.size("patterns") > 0))
    counts = _per_second(hits.select("clock", F.explode("patterns").alias("pattern")), "pattern")
    ids = spark.createDataFrame([(sid, number[p], n) for sid, p, n in settings], "setting_id BIGINT, pattern INT, width INT")
    ranked = _in_buckets(counts.join(ids, "pattern"), "width").groupBy("setting_id", "width", "bucket").agg(F.sum("n").alias("n_errors"))
    return ranked.orderBy("setting_id", F.desc("n_errors"), "bucket").select(
        "setting_id", _label_with_interval(F.col("bucket"), F.col("width")).alias("interval_start"), "n_errors"
    )
