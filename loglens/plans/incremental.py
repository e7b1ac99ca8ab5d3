"""Incremental count tables, folded in one batch of lines at a time by upsert.

A store folder holds, under numbers that count the commits:

* ``counts/version=<n>``: the whole count table as of that commit (small,
  bounded by buckets x levels), rewritten by a full-outer-join upsert;
* ``seen/version=<n>``: the line ids that the commit added, so later batches
  skip lines merged before;
* ``commits``: one row per commit, appended last.

The current table is that of the highest committed number, in whatever order
days arrive. A day may be folded in again at any time: only lines that no
commit holds are added, and a batch without any changes nothing. A batch
interrupted before its commit is redone under the same number, overwriting its
own folders, so a stop at any point loses and double-counts nothing. Every
batch reads the previous version from files, so lineage never grows.

Folding many days reads their lines once and the ids of earlier commits once:
what is new is kept by day under ``incoming`` until the last day is merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, check_interval, check_pattern
from loglens.functions.clock import bucket_of, clock_ms, interval_label
from loglens.functions.text import matches
from loglens.operators.records import known_level_records, once_per_line
from loglens.operators.reports import rank_interval_counts
from loglens.session import new_work_dir, remove_folder
from loglens.sources.corpus import deliveries


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at a path, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """(version, batch) of every commit, in order."""
    stored = _read_stored(spark, f"{store}/commits")
    return sorted((r.version, r.batch) for r in stored.collect()) if stored is not None else []


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Dates (ISO strings) of the batches committed to ``store``, in order."""
    return sorted({batch for _, batch in _commits(spark, store)})


def read_counts(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The count table as of the last commit (empty before the first)."""
    return _counts_after(spark, store, _commits(spark, store), schema)


def _counts_after(spark: SparkSession, store: str, commits: list[tuple[int, str]], schema: str) -> DataFrame:
    if not commits:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{store}/counts/version={commits[-1][0]}")


def _not_merged(spark: SparkSession, store: str, commits: list[tuple[int, str]], rows: DataFrame) -> DataFrame:
    """The rows whose line_id no commit holds.

    Give it a table read from files: with its size known, Spark can send its ids
    to the history instead of shuffling every id ever merged.
    """
    seen = spark.read.parquet(*[f"{store}/seen/version={n}" for n, _ in commits]).select("line_id")
    return rows.join(seen.join(rows.select("line_id"), "line_id", "left_semi"), "line_id", "left_anti")


def merge_batch(
    spark: SparkSession,
    store: str,
    batch: str,
    records: DataFrame,
    key: list[str],
    count_column: str,
    schema: str,
    all_new: bool = False,
) -> bool:
    """Upsert one batch of (line_id, *key) records into the store.

    Returns False (and changes nothing) when earlier commits hold every line.
    ``all_new`` says that they hold none, which saves the search for them.
    """
    commits = _commits(spark, store)
    version = commits[-1][0] + 1 if commits else 1
    new = once_per_line(records.select("line_id", *key))
    if commits and not all_new:
        new.write.mode("overwrite").parquet(f"{store}/incoming/version={version}")
        new = _not_merged(spark, store, commits, spark.read.parquet(f"{store}/incoming/version={version}"))
    new.write.mode("overwrite").parquet(f"{store}/seen/version={version}")
    added = spark.read.parquet(f"{store}/seen/version={version}")
    if commits and added.isEmpty():
        return False
    delta = added.groupBy(*key).agg(F.count("*").alias("delta"))
    previous = _counts_after(spark, store, commits, schema)
    merged = previous.join(delta, key, "full_outer").select(
        *key, (F.coalesce(F.col(count_column), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).alias(count_column)
    )
    merged.write.mode("overwrite").parquet(f"{store}/counts/version={version}")
    spark.createDataFrame([(version, batch)], "version INT, batch STRING").write.mode("append").parquet(f"{store}/commits")
    return True


def batch_dates(lines: DataFrame) -> list[str]:
    """Calendar dates of ingested_at present in the lines, in order (one per batch)."""
    rows = lines.select(F.to_date("ingested_at").cast("string").alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


def _keep_by_day(lines: DataFrame, path: str) -> DataFrame:
    """Write lines in a folder for each ``day``, and read them back."""
    lines.write.partitionBy("day").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _on_several_days(lines: DataFrame, path: str) -> DataFrame:
    """line_id, first_day, last_day of the lines that arrived on more than one day, kept in a folder."""
    days = lines.groupBy("line_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    repeated = days.where(F.col("first_day") < F.col("last_day"))
    repeated.write.parquet(path)
    return lines.sparkSession.read.schema(repeated.schema).parquet(path)


def fold_daily_batches(
    spark: SparkSession,
    store: str,
    lines: DataFrame,
    to_records: Callable[[DataFrame], DataFrame],
    key: list[str],
    count_column: str,
    schema: str,
) -> DataFrame:
    """Merge what every ingest date of ``lines`` adds, in date order, and return
    the final count table. After a stop, what was committed isn't added again.

    ``lines`` are read once and kept by day until they are merged, so give only
    the rows that count and the columns that ``to_records`` needs. It gets the
    lines of one day, with ``day`` in place of ``ingested_at``.
    """
    incoming = f"{store}/incoming/run={uuid.uuid4().hex}"
    try:
        new = _keep_by_day(lines.withColumn("day", F.to_date("ingested_at")).drop("ingested_at"), f"{incoming}/arrived")
        commits = _commits(spark, store)
        if commits:
            new = _keep_by_day(_not_merged(spark, store, commits, new), f"{incoming}/new")
        repeated = _on_several_days(new, f"{incoming}/repeated")
        for date in batch_dates(new.select(F.col("day").alias("ingested_at"))):
            day = F.lit(date).cast("date")
            earlier = repeated.where((F.col("first_day") < day) & (F.col("last_day") >= day)).select("line_id")
            batch = new.where(F.col("day") == day).join(earlier, "line_id", "left_anti")
            merge_batch(spark, store, date, to_records(batch), key, count_column, schema, all_new=True)
    finally:
        remove_folder(spark, incoming)
    return read_counts(spark, store, schema)


def incremental_level_counts_merge(
    spark: SparkSession,
    folder: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    store: str | None = None,
) -> DataFrame:
    """interval_start, level, n_messages of a stored (bucket, level) count table
    built by folding each ingest day's new valid records in by upsert."""
    n = check_interval(interval_seconds)
    path = store or new_work_dir(spark, "level-counts-store")

    valid = known_level_records(deliveries(spark, folder)).select("line_id", "ingested_at", "clock", "level")

    def to_records(batch: DataFrame) -> DataFrame:
        return batch.select("line_id", bucket_of(clock_ms("clock"), n).alias("bucket"), "level")

    table = fold_daily_batches(
        spark, path, valid, to_records, ["bucket", "level"], "n_messages",
        "bucket BIGINT, level STRING, n_messages BIGINT",
    )
    return table.orderBy("bucket", "level").select(
        interval_label("bucket", n).alias("interval_start"), "level", "n_messages"
    )


def incremental_error_interval_merge(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    store: str | None = None,
) -> DataFrame:
    """interval_start, n_errors: a stored per-bucket count of matching ERROR
    records folded in daily by upsert, then ranked from the stored table."""
    n = check_interval(interval_seconds)
    p = check_pattern(pattern)
    path = store or new_work_dir(spark, "error-counts-store")

    errs = known_level_records(deliveries(spark, folder), ("ERROR",)).where(matches("last_token", p))

    def to_records(batch: DataFrame) -> DataFrame:
        return batch.select("line_id", bucket_of(clock_ms("clock"), n).alias("bucket"))

    table = fold_daily_batches(
        spark, path, errs.select("line_id", "ingested_at", "clock"), to_records, ["bucket"], "n_errors",
        "bucket BIGINT, n_errors BIGINT",
    )
    return rank_interval_counts(table, n)
