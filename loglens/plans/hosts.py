"""Reports per host, service, file and thread, and arrival-lag reports.

The host of a line is its own ``host``, else the host its file has in the
manifest, else NULL (a group of its own). Per-file and per-host counts are
reduced before any join with a side table where the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import DEFAULT_INTERVAL_SECONDS, MS_PER_DAY, check_interval
from loglens.functions.clock import bucket_of, clock_ms, interval_label, label_of_ms, micros_since_midnight_of, trunc_div
from loglens.functions.text import thread_name
from loglens.operators.joins import broadcast_if_small, file_attributes, with_effective_host
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records
from loglens.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")


def _hosts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hosts")


def _host_records(spark: SparkSession, folder: str, *columns) -> DataFrame:
    """One row per valid line with ``eff_host`` and the given columns."""
    recs = once_per_line(valid_records(spark, folder).select("line_id", "host", "file_id", *columns))
    return with_effective_host(recs, _files(spark, folder))


def level_counts_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """host, level, n_messages."""
    recs = _host_records(spark, folder, "level")
    return (
        recs.groupBy("eff_host", "level")
        .agg(F.count("*").alias("n_messages"))
        .orderBy(F.asc_nulls_last("eff_host"), "level")
        .select(F.col("eff_host").alias("host"), "level", "n_messages")
    )


def level_counts_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """service, level, n_messages through the host inventory (NULL when unknown)."""
    per_host = _host_records(spark, folder, "level").groupBy("eff_host", "level").agg(F.count("*").alias("n"))
    services = _hosts(spark, folder).select(F.col("host").alias("eff_host"), "service")
    joined = per_host.join(broadcast_if_small(services), "eff_host", "left")
    return (
        joined.groupBy("service", "level")
        .agg(F.sum("n").alias("n_messages"))
        .orderBy(F.asc_nulls_last("service"), "level")
    )


def level_counts_by_interval_per_host(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """host, interval_start, level, n_messages."""
    n = check_interval(interval_seconds)
    recs = _host_records(spark, folder, bucket_of(clock_ms("clock"), n).alias("bucket"), "level")
    return (
        recs.groupBy("eff_host", "bucket", "level")
        .agg(F.count("*").alias("n_messages"))
        .orderBy(F.asc_nulls_last("eff_host"), "bucket", "level")
        .select(F.col("eff_host").alias("host"), interval_label("bucket", n).alias("interval_start"), "level", "n_messages")
    )


def error_share_by_service_interval(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """service, interval_start, n_messages, n_errors, error_share: the share of
    ERROR messages per service in each interval of the day, to see which
    service drives an error spike. service is NULL for unknown hosts.

    Counts are reduced per host and bucket before the (small) host inventory
    is joined.
    """
    n = check_interval(interval_seconds)
    recs = _host_records(spark, folder, bucket_of(clock_ms("clock"), n).alias("bucket"), "level")
    per_host = recs.groupBy("eff_host", "bucket").agg(
        F.count("*").alias("n"), F.count_if(F.col("level") == "ERROR").alias("e")
    )
    services = _hosts(spark, folder).select(F.col("host").alias("eff_host"), "service")
    per_service = (
        per_host.join(broadcast_if_small(services), "eff_host", "left")
        .groupBy("service", "bucket")
        .agg(F.sum("n").alias("n_messages"), F.sum("e").alias("n_errors"))
    )
    return per_service.orderBy(F.asc_nulls_last("service"), "bucket").select(
        "service",
        interval_label("bucket", n).alias("interval_start"),
        "n_messages",
        "n_errors",
        (F.col("n_errors") / F.col("n_messages")).cast("double").alias("error_share"),
    )


def file_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """file_id, path, level, n_messages; path is NULL for unlisted files."""
    counts = (
        once_per_line(valid_records(spark, folder).select("line_id", "file_id", "level"))
        .groupBy("file_id", "level")
        .agg(F.count("*").alias("n_messages"))
    )
    paths = file_attributes(_files(spark, folder), "path")
    return (
        counts.join(broadcast_if_small(paths), "file_id", "left")
        .orderBy("file_id", "level")
        .select("file_id", "path", "level", "n_messages")
    )


def thread_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """thread, level, n_messages; the thread without one enclosing pair of brackets."""
    recs = once_per_line(valid_records(spark, folder).select("line_id", thread_name("thread").alias("thread"), "level"))
    return recs.groupBy("thread", "level").agg(F.count("*").alias("n_messages")).orderBy("thread", "level")


def host_zone_interval_counts(
    spark: SparkSession, folder: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """host, bucket, interval_start, level, n_messages with clocks read in each
    host's zone: bucket = (ms - offset) / width truncated toward zero, labelled
    by its start shifted back by the offset, modulo a day. Lines whose host is
    unknown or has no offset are left out."""
    n = check_interval(interval_seconds)
    width = n * 1000
    recs = _host_records(spark, folder, clock_ms("clock").alias("ms"), "level")
    zones = (
        _hosts(spark, folder)
        .where(F.col("utc_offset_minutes").isNotNull())
        .select(F.col("host").alias("eff_host"), F.col("utc_offset_minutes").cast("long").alias("o"))
    )
    zoned = recs.join(broadcast_if_small(zones), "eff_host")
    shifted = zoned.withColumn("bucket", trunc_div(F.col("ms") - F.col("o") * 60_000, width))
    counts = shifted.groupBy("eff_host", "o", "bucket", "level").agg(F.count("*").alias("n_messages"))
    start_ms = F.pmod(F.col("bucket") * width + F.col("o") * 60_000, F.lit(MS_PER_DAY))
    return counts.orderBy("eff_host", "bucket", "level").select(
        F.col("eff_host").alias("host"), "bucket", label_of_ms(start_ms).alias("interval_start"), "level", "n_messages"
    )


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    """eff_host, lag_seconds per valid line of a dated file: first arrival minus
    event time (log_date plus the clock), possibly negative."""
    recs = valid_records(spark, folder).select(
        "line_id", "host", "file_id", clock_ms("clock").alias("ms"), "ingested_at"
    )
    first = recs.repartition("line_id").groupBy("line_id", "file_id", "ms").agg(
        F.max("host").alias("host"), F.min("ingested_at").alias("arrival")
    )
    side = file_attributes(_files(spark, folder), "host", "log_date").where(F.col("log_date").isNotNull())
    side = side.select("file_id", F.col("host").alias("file_host"), "log_date")
    dated = first.join(broadcast_if_small(side), "file_id")
    micros = micros_since_midnight_of("log_date", "arrival")
    return dated.select(
        F.coalesce("host", "file_host").alias("eff_host"),
        ((micros - F.col("ms") * 1000) / F.lit(1_000_000)).cast("double").alias("lag_seconds"),
    )


def late_line_report(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """host, n_lines, n_late, max_lag_seconds: lines of dated files per host and
    how many first arrived more than ``late_after_seconds`` after being written."""
    return (
        _lags(spark, folder)
        .groupBy("eff_host")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("lag_seconds") > late_after_seconds).alias("n_late"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
        .orderBy(F.asc_nulls_last("eff_host"))
        .withColumnRenamed("eff_host", "host")
    )


def ingest_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 2_000) -> DataFrame:
    """host, p50_lag_seconds, p99_lag_seconds estimated with mergeable quantile
    sketches. The rank error is about 1/accuracy, a tenth of the 0.005 allowed."""
    q = F.percentile_approx("lag_seconds", [0.5, 0.99], accuracy)
    return (
        _lags(spark, folder)
        .groupBy("eff_host")
        .agg(q.alias("q"))
        .orderBy(F.asc_nulls_last("eff_host"))
        .select(
            F.col("eff_host").alias("host"),
            F.col("q")[0].cast("double").alias("p50_lag_seconds"),
            F.col("q")[1].cast("double").alias("p99_lag_seconds"),
        )
    )


__all__ = [
    "error_share_by_service_interval",
    "file_level_counts",
    "host_zone_interval_counts",
    "ingest_lag_quantiles",
    "late_line_report",
    "level_counts_by_interval_per_host",
    "level_counts_by_service",
    "level_counts_per_host",
    "thread_level_counts",
]
