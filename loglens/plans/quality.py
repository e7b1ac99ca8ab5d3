"""Data-quality reports: rejected lines, odd clocks and levels, delivery
problems, de-duplication, and stack traces attached to ERROR lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import LEVELS
from loglens.functions.clock import clock_ms, floor_div, is_strict_clock
from loglens.functions.tokens import is_valid_record, level_token, token_count
from loglens.operators.joins import broadcast_if_small
from loglens.operators.records import once_per_line
from loglens.plans.core import valid_records
from loglens.sources.corpus import deliveries
from loglens.sources.tables import read_table


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, reason, level_token, line for every corpus line no report counts.

    reason: 'no_tokens' (empty or all spaces), 'short' (one or two tokens),
    'unknown_level' (token 3 is not one of the four levels, exactly).
    """
    bad = deliveries(spark, folder).where(~is_valid_record("line"))
    n = token_count("line")
    reason = F.when(n == 0, "no_tokens").when(n < 3, "short").otherwise("unknown_level")
    return once_per_line(
        bad.select("line_id", reason.alias("reason"), level_token("line").alias("level_token"), "line")
    )


def unrecognised_levels(spark: SparkSession, folder: str) -> DataFrame:
    """level_token, n_lines: third tokens that are not one of the four levels."""
    third = level_token("line")
    odd = deliveries(spark, folder).where(third.isNotNull() & ~third.isin(*LEVELS))
    one = once_per_line(odd.select("line_id", third.alias("level_token")))
    return one.groupBy("level_token").agg(F.count("*").alias("n_lines")).orderBy(F.desc("n_lines"), "level_token")


def lenient_clock_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, clock, ms_of_day of valid records whose clock is not strict HH:mm:ss.SSS."""
    odd = valid_records(spark, folder).where(~is_strict_clock("clock"))
    return once_per_line(odd.select("line_id", "clock", clock_ms("clock").alias("ms_of_day")))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_id, n_lines, min_line_no, max_line_no for files that deliver lines
    but are missing from the manifest (hidden files irrelevant)."""
    lines = read_table(spark, folder, "log_lines")
    listed = read_table(spark, folder, "log_files").select("file_id").distinct()
    unlisted = lines.join(broadcast_if_small(listed), "file_id", "left_anti")
    one = unlisted.select("file_id", "line_id", "line_no").distinct()
    return (
        one.groupBy("file_id")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("min_line_no"), F.max("line_no").alias("max_line_no"))
        .orderBy("file_id")
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, deliveries, first_ingested_at, last_ingested_at for lines
    delivered two or more times (exact copies included)."""
    lines = read_table(spark, folder, "log_lines").select("line_id", "ingested_at")
    # Line ids are nearly unique and copies sit in different input tasks, so
    # rows are shuffled by line_id and aggregated only after the exchange.
    return (
        lines.repartition("line_id")
        .groupBy("line_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def dedupe_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, file_id, line_no, host, line, first_ingested_at, deliveries:
    every delivered line once (hidden files included), with its first arrival.

    Running it on its own output changes nothing but deliveries.
    """
    lines = read_table(spark, folder, "log_lines")
    return dedupe_deliveries(lines)


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """Collapse delivered rows to one per line_id with first arrival and count.

    Copies share text, file and position (the grouping keys); a host missing
    on some copies is taken from the others.
    """
    by_line = lines.repartition("line_id")
    return by_line.groupBy("line_id", "file_id", "line_no", "line").agg(
        F.max("host").alias("host"), F.min("ingested_at").alias("first_ingested_at"), F.count("*").alias("deliveries")
    ).select("line_id", "file_id", "line_no", "host", "line", "first_ingested_at", "deliveries")


def _strip_colon(token):
    return F.when(token.endswith(":"), token.substr(F.lit(1), F.length(token) - 1))


def error_stack_traces(spark: SparkSession, folder: str, block_lines: int = 1_000_000) -> DataFrame:
    """line_id, n_continuation, n_frames, exception, root_cause for each valid
    ERROR record followed in its file by a run of continuation lines."""
    lines = deliveries(spark, folder).select("line_id", "file_id", "line_no", "line")
    return stack_traces(lines, block_lines)


def stack_traces(lines: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    """Traces of ERROR records in ``lines`` (line_id, file_id, line_no, line).

    A continuation line begins with a tab or 'Caused by: ', or its first
    space-separated token ends with ':'. The trace of an ERROR record is the
    run of continuation lines right after it, up to a gap or another line;
    an ERROR record may itself be a continuation line of an earlier trace.
    Only ERROR records and continuation lines are kept, so any other line
    shows up as a gap in line numbers.

    Runs (a line plus the consecutive continuation lines after it) are found
    per (file, block of ``block_lines`` line numbers), so a file holding a
    large share of the corpus still spreads over many tasks. A run crossing a
    block edge leaves a fragment open at the start of the next block; only
    such open fragments and fragments ending on a block's last line number
    (at most two per block) are stitched per file. Each kept line then learns
    its run, and a window over each run gives every ERROR record the
    continuation lines that follow it.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be at least 1")
    first_token = F.substring_index(F.col("line"), " ", 1)
    cont = F.col("line").startswith("\t") | F.col("line").startswith("Caused by: ") | first_token.endswith(":")
    err = is_valid_record("line", ("ERROR",))
    # Only ERROR records and continuation lines cross the shuffle that
    # collapses repeated deliveries.
    kept = once_per_line(
        lines.select(
            "line_id", "file_id", "line_no", cont.alias("cont"), err.alias("err"), first_token.alias("first_token"),
            F.col("line").startswith("\tat ").cast("long").alias("frame"),
            F.when(F.col("line").startswith("Caused by: "), F.regexp_extract("line", "^Caused by: +([^ ]+)", 1)).alias("cause"),
        ).where(F.col("cont") | F.col("err"))
    )
    kept = kept.withColumn("block", floor_div(F.col("line_no"), block_lines))
    in_block = Window.partitionBy("file_id", "block").orderBy("line_no")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_no = F.lag("line_no").over(in_block)
    brk = (~F.col("cont")) | prev_no.isNull() | (prev_no != F.col("line_no") - 1)
    rows = (
        kept.withColumn("brk", brk)
        .withColumn("seg", F.sum(F.col("brk").cast("int")).over(running))
        .withColumn("seg_first", F.last(F.when(F.col("brk"), F.col("line_no")), ignorenulls=True).over(running))
    )

    # Fragments that may continue across a block edge, stitched per file.
    block_start = F.col("block") * block_lines
    frags = rows.groupBy("file_id", "block", "seg").agg(
        F.min("line_no").alias("first_no"),
        F.max("line_no").alias("last_no"),
        F.min(F.struct("line_no", "cont")).alias("head"),
    )
    is_open = F.col("head.cont") & (F.col("first_no") == block_start)
    at_end = F.col("last_no") == block_start + (block_lines - 1)
    by_file = Window.partitionBy("file_id").orderBy("first_no")
    boundary = frags.where(is_open | at_end).withColumn("open", is_open)
    link = F.col("open") & (F.lag("last_no").over(by_file) == F.col("first_no") - 1)
    chained = boundary.withColumn(
        "chain", F.sum(1 - link.cast("int")).over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    roots = chained.select(
        "file_id", "block", "seg", F.min("first_no").over(Window.partitionBy("file_id", "chain")).alias("root")
    )
    # At most two rows per block. They derive from the scan itself, so the
    # broadcast is left to adaptive execution, which checks their actual size
    # at run time and otherwise joins by shuffle, instead of a counting pass.
    runs = rows.join(roots, ["file_id", "block", "seg"], "left").withColumn(
        "run", F.coalesce(F.col("root"), F.col("seg_first"))
    )

    # Every line of a run after a line is a continuation line. The windows run
    # from the end of the run, so that each frame only ever grows.
    from_end = Window.partitionBy("file_id", "run").orderBy(F.desc("line_no"))
    after = from_end.rowsBetween(Window.unboundedPreceding, -1)
    traced = runs.select(
        "line_id",
        "err",
        F.count(F.lit(1)).over(after).alias("n_continuation"),
        F.sum("frame").over(after).alias("n_frames"),
        F.lag("first_token").over(from_end).alias("next_token"),
        F.first("cause", ignorenulls=True).over(after).alias("cause"),
    ).where(F.col("err") & (F.col("n_continuation") > 0))
    return traced.select(
        "line_id",
        "n_continuation",
        "n_frames",
        _strip_colon(F.col("next_token")).alias("exception"),
        F.when(F.col("cause") != "", F.coalesce(_strip_colon(F.col("cause")), F.col("cause"))).alias("root_cause"),
    )


def exception_counts(spark: SparkSession, folder: str) -> DataFrame:
    """exception, root_cause, n_errors, n_continuation: how many ERROR records
    carry each (exception, root cause) pair in their stack traces, and how many
    continuation lines those traces hold in total. Either name may be NULL."""
    traces = error_stack_traces(spark, folder)
    return (
        traces.groupBy("exception", "root_cause")
        .agg(F.count("*").alias("n_errors"), F.sum("n_continuation").alias("n_continuation"))
        .orderBy(F.desc("n_errors"), F.asc_nulls_last("exception"), F.asc_nulls_last("root_cause"))
    )


__all__ = [
    "stack_traces",
    "exception_counts",
    "dedupe_deliveries",
    "dedupe_log_lines",
    "error_stack_traces",
    "lenient_clock_lines",
    "orphan_lines",
    "rejected_lines",
    "repeated_deliveries",
    "unrecognised_levels",
]
