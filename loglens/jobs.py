"""Path-to-path jobs and a command line for ``spark-submit``.

Each job reads raw log text (a file, folder or glob, compressed or not),
computes one report and writes it as a single headerless delimited file:

* ``level-counts INPUT OUTPUT``: ``LEVEL,COUNT`` ordered by level.
* ``level-counts-by-interval INPUT OUTPUT [--interval N]``: ``HH:mm:ss,LEVEL,COUNT``
  ordered by interval, then level.
* ``ranked-error-intervals INPUT COUNTS OUTPUT [--pattern P] [--interval N]``:
  saves ``bucket<TAB>count`` files at COUNTS (left in place), then ranks from
  them into ``HH:mm:ss<TAB>COUNT``, most errors first.
* ``resume-ranking COUNTS OUTPUT [--interval N]``: ranks saved counts only.
* ``longest-matching-token INPUT OUTPUT [--pattern P]``: ``LEVEL,LENGTH``.

Jobs over a warehouse folder of Parquet tables:

* ``quarantine-rejected-lines TABLES OUTPUT``: rejected lines with reasons (Parquet).
* ``dedupe-log-lines TABLES OUTPUT``: each delivered line once (Parquet).
* ``split-saved-counts TABLES READABLE QUARANTINE``: readable saved counts and
  unreadable lines with reasons, written apart (Parquet).
* ``resume-rankings TABLES OUTPUT``: one ranked TSV file per interrupted run.

With ``--tables`` the four jobs above read a warehouse folder of Parquet
tables instead of raw text, counting repeated deliveries once.

Every job checks its parameters before reading, refuses an existing output
path, and exits with a non-zero status when any stage fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, check_interval, check_pattern
from loglens.operators import reports
from loglens.operators.records import known_level_records
from loglens.plans import core, quality, runs
from loglens.session import build_session
from loglens.sinks.files import (
    read_interval_count_files,
    write_interval_counts,
    write_quarantine,
    write_report,
    write_reports_per_run,
)
from loglens.sources.corpus import read_log_text


def text_records(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Valid records of raw log text, with their positional fields."""
    return known_level_records(read_log_text(spark, path, recursive))


def input_records(spark: SparkSession, path: str, recursive: bool = False, tables: bool = False) -> DataFrame:
    """Valid records of raw log text, or of a warehouse folder's visible
    deliveries (with ``line_id``, so reports count repeated deliveries once)."""
    return core.valid_records(spark, path) if tables else text_records(spark, path, recursive)


def run_level_counts(
    spark: SparkSession, input_path: str, output_path: str, recursive: bool = False, tables: bool = False
) -> None:
    write_report(reports.count_levels(input_records(spark, input_path, recursive, tables)), output_path)


def run_level_counts_by_interval(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    recursive: bool = False,
    tables: bool = False,
) -> None:
    n = check_interval(interval_seconds)
    write_report(reports.level_histogram(input_records(spark, input_path, recursive, tables), n), output_path)


def run_ranked_error_intervals(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    output_path: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    recursive: bool = False,
    tables: bool = False,
) -> None:
    """Two stages: save per-bucket counts at ``counts_path``, then rank them."""
    n = check_interval(interval_seconds)
    p = check_pattern(pattern)
    counts = reports.matching_error_counts(input_records(spark, input_path, recursive, tables), p, n)
    write_interval_counts(counts, counts_path)
    run_resume_ranking(spark, counts_path, output_path, n)


def run_resume_ranking(
    spark: SparkSession, counts_path: str, output_path: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> None:
    """Rank saved ``bucket<TAB>count`` files without recomputing them."""
    n = check_interval(interval_seconds)
    ranked = reports.rank_interval_counts(read_interval_count_files(spark, counts_path), n)
    write_report(ranked, output_path, sep="\t")


def run_longest_matching_token(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str = DEFAULT_PATTERN,
    recursive: bool = False,
    tables: bool = False,
) -> None:
    p = check_pattern(pattern)
    records = input_records(spark, input_path, recursive, tables)
    write_report(reports.longest_matching_tokens(records, p), output_path)


def run_quarantine_rejected_lines(spark: SparkSession, folder: str, path: str) -> None:
    """Write every corpus line no report counts, with its reason, as Parquet."""
    write_quarantine(quality.rejected_lines(spark, folder), path)


def run_dedupe_log_lines(spark: SparkSession, folder: str, path: str) -> None:
    """Write the delivered lines once each, with first arrival and deliveries, as Parquet."""
    quality.dedupe_log_lines(spark, folder).write.mode("errorifexists").parquet(path)


def run_split_saved_counts(spark: SparkSession, folder: str, readable_path: str, quarantine_path: str) -> None:
    """Write readable saved counts and the unreadable lines (with reasons) apart."""
    runs.read_interval_counts(spark, folder).write.mode("errorifexists").parquet(readable_path)
    write_quarantine(runs.saved_count_rejects(spark, folder), quarantine_path)


def run_resume_rankings(spark: SparkSession, folder: str, output_path: str) -> None:
    """Finish every interrupted run from its saved counts: one TSV file per run."""
    write_reports_per_run(runs.ranked_counts_per_run(spark, folder), output_path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description="Application-log reports on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    def add(name: str, *paths: str, pattern: bool = False, interval: bool = False) -> None:
        p = sub.add_parser(name)
        for path in paths:
            p.add_argument(path)
        if pattern:
            p.add_argument("--pattern", default=DEFAULT_PATTERN)
        if interval:
            p.add_argument("--interval", type=int, default=DEFAULT_INTERVAL_SECONDS)
        p.add_argument("--recursive", action="store_true", help="descend into sub-folders of the input")
        p.add_argument("--tables", action="store_true", help="the input is a warehouse folder of Parquet tables")

    add("level-counts", "input", "output")
    add("level-counts-by-interval", "input", "output", interval=True)
    add("ranked-error-intervals", "input", "counts", "output", pattern=True, interval=True)
    add("resume-ranking", "counts", "output", interval=True)
    add("longest-matching-token", "input", "output", pattern=True)
    for name, paths in (
        ("quarantine-rejected-lines", ("tables", "output")),
        ("dedupe-log-lines", ("tables", "output")),
        ("split-saved-counts", ("tables", "readable", "quarantine")),
        ("resume-rankings", ("tables", "output")),
    ):
        p = sub.add_parser(name)
        for path in paths:
            p.add_argument(path)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if hasattr(args, "interval"):
        check_interval(args.interval)
    spark = build_session(f"loglens-{args.job}")
    try:
        if args.job == "level-counts":
            run_level_counts(spark, args.input, args.output, args.recursive, args.tables)
        elif args.job == "level-counts-by-interval":
            run_level_counts_by_interval(spark, args.input, args.output, args.interval, args.recursive, args.tables)
        elif args.job == "ranked-error-intervals":
            run_ranked_error_intervals(
                spark, args.input, args.counts, args.output, args.pattern, args.interval, args.recursive, args.tables
            )
        elif args.job == "resume-ranking":
            run_resume_ranking(spark, args.counts, args.output, args.interval)
        elif args.job == "longest-matching-token":
            run_longest_matching_token(spark, args.input, args.output, args.pattern, args.recursive, args.tables)
        elif args.job == "quarantine-rejected-lines":
            run_quarantine_rejected_lines(spark, args.tables, args.output)
        elif args.job == "dedupe-log-lines":
            run_dedupe_log_lines(spark, args.tables, args.output)
        elif args.job == "split-saved-counts":
            run_split_saved_counts(spark, args.tables, args.readable, args.quarantine)
        elif args.job == "resume-rankings":
            run_resume_rankings(spark, args.tables, args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
