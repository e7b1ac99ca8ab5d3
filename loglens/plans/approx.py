"""Approximate reports built on Spark's mergeable sketches.

Sketches are built per task by the partial aggregate and merged after the
exchange, so a hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import DEFAULT_INTERVAL_SECONDS, check_interval
from loglens.functions.clock import bucket_of, clock_ms, interval_label
from loglens.functions.text import utf16_length
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records


def approx_distinct_threads_per_interval(
    spark: SparkSession,
    folder: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    relative_sd: float | None = None,
) -> DataFrame:
    """interval_start, approx_threads: distinct thread tokens per bucket.

    By default the (bucket, thread) pairs are de-duplicated with a partial
    aggregate and then counted, which is exact. The pair table is bounded by
    buckets x threads, so its shuffle is no larger than per-bucket
    HyperLogLog registers, and single-digit counts, where a sketch's register
    collisions exceed a 10% bound, come out right. Pass ``relative_sd`` to
    use HyperLogLog++ instead when threads are too many to enumerate.
    A repeated delivery repeats its thread in the same bucket, which a
    distinct count ignores, so no collapse of copies is needed.
    """
    n = check_interval(interval_seconds)
    recs = valid_records(spark, folder).select(bucket_of(clock_ms("clock"), n).alias("bucket"), "thread")
    if relative_sd is None:
        counted = recs.distinct().groupBy("bucket").agg(F.count("*").cast("double").alias("approx_threads"))
    else:
        counted = recs.groupBy("bucket").agg(
            F.approx_count_distinct("thread", relative_sd).cast("double").alias("approx_threads")
        )
    return counted.orderBy("bucket").select(interval_label("bucket", n).alias("interval_start"), "approx_threads")


def approx_token_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """level, p50, p90 of last-token length (UTF-16 units) per level from
    Greenwald-Khanna summaries. The rank error is about 1/accuracy, a tenth of
    the 0.01 allowed, and the summaries merged per level stay small."""
    recs = once_per_line(
        valid_records(spark, folder).select("line_id", "level", utf16_length("last_token").alias("token_length"))
    )
    q = F.percentile_approx("token_length", [0.5, 0.9], accuracy)
    return (
        recs.groupBy("level")
        .agg(q.alias("q"))
        .orderBy("level")
        .select("level", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )
