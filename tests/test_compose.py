"""The record steps compose with DataFrame.transform into the core reports."""

from __future__ import annotations

import glob
import os

from loglens.operators import records, reports
from loglens.plans import core
from loglens.sinks import write_csv_report, write_tsv_report
from loglens.sources.corpus import read_logs
from tests.conftest import spark_rows


def test_histogram_from_composed_steps(spark, folder):
    composed = (
        read_logs(spark, folder)
        .transform(records.parse_logs)
        .transform(records.drop_short_lines)
        .transform(records.keep_known_levels)
        .transform(records.with_time_of_day)
        .transform(lambda df: records.with_bucket(df, 30))
        .groupBy("bucket", "level")
        .count()
        .withColumnRenamed("count", "n_messages")
        .transform(lambda df: reports.order_by_key(df, "bucket", "level"))
        .transform(lambda df: records.with_interval_start(df, 30))
        .select("interval_start", "level", "n_messages")
    )
    assert spark_rows(composed) == spark_rows(core.level_counts_by_interval(spark, folder))


def test_ranking_from_composed_steps(spark, folder):
    composed = (
        read_logs(spark, folder)
        .transform(records.parse_logs)
        .transform(records.drop_short_lines)
        .transform(records.keep_known_levels)
        .transform(records.keep_errors)
        .transform(records.keep_matching)
        .transform(records.with_time_of_day)
        .transform(lambda df: records.with_bucket(df, 30))
        .select("line_id", "bucket")
        .transform(reports.count_by_bucket)
        .transform(reports.order_by_count)
        .transform(lambda df: records.with_interval_start(df, 30))
        .select("interval_start", "n_errors")
    )
    assert spark_rows(composed) == spark_rows(core.ranked_error_intervals(spark, folder))


def test_csv_and_tsv_writers(spark, folder, tmp_path):
    df = core.level_counts(spark, folder)
    write_csv_report(df, str(tmp_path / "csv"))
    write_tsv_report(df, str(tmp_path / "tsv"))
    csv = open(glob.glob(os.path.join(tmp_path, "csv", "part-*"))[0]).read()
    tsv = open(glob.glob(os.path.join(tmp_path, "tsv", "part-*"))[0]).read()
    assert csv.replace(",", "\t") == tsv
    assert csv.splitlines()[0].startswith("DEBUG,")
