"""The log as typed events: a dated table, message templates, and what
happened around errors in the same file or in other services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import DEFAULT_PATTERN, MS_PER_DAY, check_pattern
from loglens.functions.clock import clock_ms, duration_of
from loglens.functions.text import matches, thread_name
from loglens.functions.tokens import logger_token, message_text
from loglens.operators.joins import broadcast_if_small
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records
from loglens.session import new_work_dir
from loglens.sources.corpus import deliveries
from loglens.sources.tables import read_table

#: Words with anything but letters, and the last word of a message.
_VARIABLE_WORD = r"(?<![^ ])(?:\p{L}*+[^ \p{L}][^ ]*|[^ ]+\z)"


def _with_date_and_service(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """Add log_date and service, and fill a missing host from the manifest."""
    files = read_table(spark, folder, "log_files").select("file_id", F.col("host").alias("file_host"), "log_date")
    services = read_table(spark, folder, "hosts").select("host", "service")
    dated = records.join(broadcast_if_small(files), "file_id", "left").withColumn("host", F.coalesce("host", "file_host"))
    return dated.join(broadcast_if_small(services), "host", "left")


def structured_log_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """line_id, log_date, event_time, host, service, level, thread, logger, message
    of every valid record, as a Parquet table partitioned by log_date.

    The table is written to ``output`` (a fresh folder under the checkpoint root
    when not given) and returned as read from there. Records of unlisted and
    undated files have no log_date and lie in a partition of their own.
    """
    records = once_per_line(
        valid_records(spark, folder).select(
            "line_id", "file_id", "host", "level", clock_ms("clock").alias("ms"), thread_name("thread").alias("thread"),
            logger_token("line").alias("logger"), message_text("line").alias("message"),
        )
    )
    events = _with_date_and_service(spark, folder, records).select(
        "line_id", "log_date", (F.col("log_date").cast("timestamp_ntz") + duration_of("ms")).alias("event_time"),
        "host", "service", "level", "thread", "logger", "message",
    )
    path = output or new_work_dir(spark, "events")
    # Few files for each date, and several tasks for a large one.
    events.hint("rebalance", F.col("log_date")).write.partitionBy("log_date").parquet(path)
    return spark.read.schema(events.schema).parquet(path).select(*events.columns)


def template_of(message: str | Column) -> Column:
    """A message with <*> for its last word and for words that hold anything but letters.

    Neighbouring masks are one, and words are a single space apart.
    """
    masked = F.regexp_replace(message, _VARIABLE_WORD, "<*>")
    return F.regexp_replace(F.regexp_replace(masked, " +", " "), r"<\*>(?: <\*>)++", "<*>")


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """level, template, n_messages, first_date, last_date: the kinds of message,
    how often each was logged, and the dates of the first and last file with it.

    Messages are counted per file before dates are joined.
    """
    records = once_per_line(
        valid_records(spark, folder).select("line_id", "file_id", "level", template_of(message_text("line")).alias("template"))
    )
    per_file = records.groupBy("file_id", "level", "template").agg(F.count("*").alias("n"))
    dates = read_table(spark, folder, "log_files").select("file_id", "log_date")
    return (
        per_file.join(broadcast_if_small(dates), "file_id", "left")
        .groupBy("level", "template")
        .agg(F.sum("n").alias("n_messages"), F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"))
    )


def error_context_lines(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN, around: int = 5) -> DataFrame:
    """error_line_id, line_offset, line_id, line: each matching ERROR line with
    the lines up to ``around`` before and after it in its file.

    Every hit names the positions that it wants, so the corpus is joined on
    (file, line number) and a large file spreads over many tasks.
    """
    hits = valid_records(spark, folder, ("ERROR",)).where(matches("last_token", check_pattern(pattern)))
    wanted = once_per_line(hits.select("line_id", "file_id", "line_no")).select(
        F.col("line_id").alias("error_line_id"), "file_id", F.col("line_no").alias("hit_no"),
        F.explode(F.sequence(F.col("line_no") - around, F.col("line_no") + around)).alias("line_no"),
    )
    found = deliveries(spark, folder).select("line_id", "file_id", "line_no", "line").join(wanted, ["file_id", "line_no"])
    return found.select(
        "error_line_id", (F.col("line_no") - F.col("hit_no")).cast("int").alias("line_offset"), "line_id", "line"
    ).distinct()


def service_error_cascades(spark: SparkSession, folder: str, within_seconds: int = 30) -> DataFrame:
    """from_service, to_service, n_errors, n_followed, n_preceded, followed_share
    for every ordered pair of services that both log errors.

    n_followed counts the errors of from_service with an error of to_service
    later by at most ``within_seconds``, n_preceded those with one earlier.
    """
    errors = once_per_line(
        valid_records(spark, folder, ("ERROR",)).select("line_id", "file_id", "host", clock_ms("clock").alias("ms"))
    )
    at = F.unix_date("log_date").cast("long") * MS_PER_DAY + F.col("ms")
    timed = _with_date_and_service(spark, folder, errors).select("service", at.alias("at")).dropna()
    return count_cascades(timed, within_seconds * 1000)


def count_cascades(errors: DataFrame, within: int) -> DataFrame:
    """Cascades among ``errors`` (service, at), with ``at`` and ``within`` in the same unit.

    Time is cut into slots as long as the span looked at. An error is followed
    by a service if that service's last error in the same slot is later, or its
    first one in the next slot is near enough. So the first and last error of
    each slot answer for all of them, and no pairs of errors are formed.
    """
    moments = errors.groupBy("service", "at").agg(F.count("*").alias("n")).withColumn("slot", F.floor(F.col("at") / within))
    slots = moments.groupBy("service", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    near = slots.select(F.col("service").alias("to_service"), "slot", "first", "last", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    seen = lambda step, value: F.max(F.when(F.col("step") == step, F.col(value)))
    near = near.groupBy("to_service", (F.col("slot") + F.col("step")).alias("slot")).agg(
        seen(0, "first").alias("first"), seen(0, "last").alias("last"), seen(-1, "first").alias("next"), seen(1, "last").alias("previous")
    )
    followed = (F.col("last") > F.col("at")) | (F.col("next") <= F.col("at") + within)
    preceded = (F.col("first") < F.col("at")) | (F.col("previous") >= F.col("at") - within)
    counted = (
        moments.join(near, "slot").where(F.col("service") != F.col("to_service"))
        .groupBy(F.col("service").alias("from_service"), "to_service")
        .agg(F.sum(F.when(followed, F.col("n"))).alias("followed"), F.sum(F.when(preceded, F.col("n"))).alias("preceded"))
    )
    # One row for each service, so the list of all services is short.
    pairs = moments.groupBy("service").agg(F.sum("n").alias("n_errors")).select(
        F.col("service").alias("from_service"), "n_errors", F.collect_list("service").over(Window.partitionBy()).alias("all")
    ).select("from_service", "n_errors", F.explode("all").alias("to_service")).where("from_service != to_service")
    n_followed = F.coalesce("followed", F.lit(0))
    return pairs.join(counted, ["from_service", "to_service"], "left").select(
        "from_service", "to_service", "n_errors", n_followed.alias("n_followed"), F.coalesce("preceded", F.lit(0)).alias("n_preceded"),
        (n_followed / F.col("n_errors")).alias("followed_share"),
    )


__all__ = [
    "count_cascades",
    "error_context_lines",
    "message_templates",
    "service_error_cascades",
    "structured_log_table",
    "template_of",
]
