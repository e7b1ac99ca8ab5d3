"""Streaming reports over a stream of delivered log lines.

The input is a stream of rows shaped like the ``log_lines`` table, e.g. Parquet
files dropped into a landing folder by the collector in arrival order. Every
job:

* keeps its counts per file and looks the files up in the manifest when it
  publishes. The manifest is read anew for each micro-batch, so a file listed
  while the query runs counts, and one listed as hidden stops counting;
* drops repeated deliveries by ``line_id`` with Spark's streaming
  de-duplication state (exact; pass ``dedupe_horizon`` to bound the state with
  an event-time watermark on ``ingested_at`` when copies are known to arrive
  within that horizon);
* keeps its aggregation in the state store, checkpointed under
  ``checkpoint``, so a restarted query neither loses nor double-counts lines;
* publishes the whole (bounded) result table after every micro-batch as
  ``<output>/epoch=<id>``; a replayed epoch overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, check_interval, check_pattern
from loglens.functions.clock import bucket_of, clock_ms, duration_of
from loglens.functions.text import matches
from loglens.operators.joins import broadcast_if_small, file_attributes, hidden_file_ids
from loglens.operators.records import known_level_records
from loglens.session import STATE_STORE, with_settings
from loglens.sources.tables import SCHEMAS

LOG_LINE_SCHEMA = SCHEMAS["log_lines"]


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first.

    Queries over the stream keep their state outside the heap, in about as many
    parts as there are cores: each part is saved after every micro-batch, however
    little has changed. A restarted query keeps the parts it began with.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, 2 * spark.sparkContext.defaultParallelism))
    session = with_settings(spark, {
        "spark.sql.shuffle.partitions": parts,
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    })
    reader = session.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def first_deliveries(stream: DataFrame, dedupe_horizon: str | None = None, *also: str) -> DataFrame:
    """One row per line_id (and the columns ``also``), the first one seen.

    Without a horizon the state keeps every line_id ever seen (exact for any
    lateness). With one, state older than the watermark is dropped.
    """
    if dedupe_horizon:
        # Watermarks need a zone-aware timestamp; arrivals are wall-clock times.
        timed = stream.withColumn("_arrival", F.col("ingested_at").cast("timestamp"))
        return (
            timed.withWatermark("_arrival", dedupe_horizon)
            .dropDuplicatesWithinWatermark(["line_id", *also])
            .drop("_arrival")
        )
    return stream.dropDuplicates(["line_id", *also])


def level_counts_stream(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Running file_id, level, n over distinct line ids; publish with ``visible_level_counts``."""
    records = known_level_records(stream).select("line_id", "ingested_at", "file_id", "level")
    return first_deliveries(records, dedupe_horizon).groupBy("file_id", "level").agg(F.count("*").alias("n"))


def visible_level_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """level, n_messages of the files that the manifest doesn't hide."""
    return _visible(counts, files).groupBy("level").agg(F.sum("n").alias("n_messages"))


def level_counts_by_interval_stream(
    stream: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    max_lag_seconds: int = 7200,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Running file_id, first_date, bucket, level, n; publish with ``visible_interval_counts``.

    A line counts only when a delivery arrives at most ``max_lag_seconds`` after
    its event time, the file's log_date plus the clock. ``first_date`` is the
    earliest log_date for which a delivery is in time. All timely deliveries of
    a line share it, as none arrives most of a day before it was written.
    """
    n = check_interval(interval_seconds)
    recs = known_level_records(stream).withColumn("ms", clock_ms("clock"))
    latest = F.col("ingested_at") - duration_of(F.col("ms") + F.lit(max_lag_seconds * 1000))
    day = latest.cast("date")
    recs = recs.withColumn("first_date", F.when(day.cast("timestamp_ntz") < latest, F.date_add(day, 1)).otherwise(day))
    return (
        first_deliveries(recs.select("line_id", "ingested_at", "file_id", "level", "ms", "first_date"), dedupe_horizon, "first_date")
        .withColumn("bucket", bucket_of("ms", n))
        .groupBy("file_id", "first_date", "bucket", "level")
        .agg(F.count("*").alias("n"))
    )


def visible_interval_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """log_date, bucket, level, n_messages of dated files, days kept apart."""
    dates = file_attributes(files, "log_date").where(F.col("log_date").isNotNull())
    dated = _visible(counts, files).join(broadcast_if_small(dates), "file_id").where(F.col("first_date") <= F.col("log_date"))
    return dated.groupBy("log_date", "bucket", "level").agg(F.sum("n").alias("n_messages"))


def error_intervals_stream(
    stream: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Running file_id, bucket, n of ERROR lines whose last token matches; publish with ``visible_error_counts``."""
    n = check_interval(interval_seconds)
    errs = known_level_records(stream, ("ERROR",)).where(matches("last_token", check_pattern(pattern)))
    firsts = first_deliveries(errs.select("line_id", "ingested_at", "file_id", "clock"), dedupe_horizon)
    return (
        firsts.withColumn("bucket", bucket_of(clock_ms("clock"), n))
        .groupBy("file_id", "bucket")
        .agg(F.count("*").alias("n"))
    )


def visible_error_counts(counts: DataFrame, files: DataFrame) -> DataFrame:
    """bucket, n_errors of the files that the manifest doesn't hide."""
    return _visible(counts, files).groupBy("bucket").agg(F.sum("n").alias("n_errors"))


def _visible(counts: DataFrame, files: DataFrame) -> DataFrame:
    return counts.join(broadcast_if_small(hidden_file_ids(files)), "file_id", "left_anti")


def publish_each_batch(
    counts: DataFrame,
    finish: Callable[[DataFrame, DataFrame], DataFrame],
    manifest: Callable[[], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``counts`` in complete mode, writing the whole report after each
    micro-batch to ``<output>/epoch=<id>``.

    The report is ``finish(counts, manifest())``; ``manifest`` is called for
    every micro-batch, so it must read the table anew. Of the reports that this
    query has written, the last two stay.
    """
    written: list[str] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        path = f"{output}/epoch={epoch_id}"
        finish(batch, manifest()).write.mode("overwrite").parquet(path)
        written.append(path)
        while len(written) > 2:
            _remove(batch.sparkSession, written.pop(0))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The latest published version of a result table."""
    published = spark.read.parquet(output)
    latest = published.agg(F.max("epoch")).first()[0]
    return published.where(F.col("epoch") == latest).drop("epoch")


def _emit_first_arrivals(output: str):
    def emit(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.repartition("line_id").groupBy("line_id").agg(
            F.min(F.struct("ingested_at", "file_id", "line_no", "host", "line")).alias("r")
        )
        try:
            earlier = spark.read.parquet(output).where(F.col("epoch") < epoch_id).select("line_id")
            firsts = firsts.join(earlier, "line_id", "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # nothing emitted yet
                raise
        firsts.select(
            "line_id", "r.file_id", "r.line_no", "r.host", "r.ingested_at", "r.line"
        ).write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    return emit


def start_first_arrivals(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Pass each line_id on exactly once, as the row of its earliest arrival.

    Each micro-batch keeps its earliest copy per line id, drops ids emitted by
    earlier epochs, and appends the rest as ``<output>/epoch=<id>``. A replayed
    epoch overwrites its own folder, so nothing is emitted twice.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_emit_first_arrivals(output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """All lines emitted by ``start_first_arrivals``."""
    return spark.read.parquet(output).drop("epoch")
