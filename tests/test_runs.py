"""Saved counts, run settings and per-setting reports."""

from __future__ import annotations

import datetime

import pytest

from loglens.operators.reports import rank_interval_counts
from loglens.plans import core, runs
from loglens.plans import reference_sql as ref
from loglens.sources.tables import SCHEMAS
from tests.conftest import assert_same, spark_rows


@pytest.mark.parametrize(
    "query,sql,ordered",
    [
        (runs.read_interval_counts, ref.READ_INTERVAL_COUNTS_SQL, False),
        (runs.saved_count_rejects, ref.SAVED_COUNT_REJECTS_SQL, False),
        (runs.ranked_error_intervals_resume, ref.RANKED_ERROR_INTERVALS_RESUME_SQL, True),
    ],
    ids=["read_interval_counts", "saved_count_rejects", "ranked_error_intervals_resume"],
)
def test_saved_counts_match_reference(spark, duck, folder, query, sql, ordered):
    assert_same(query(spark, folder), duck, sql, ordered=ordered)


def test_count_line_shapes(spark):
    # Made-up saved-count lines covering every documented shape.
    lines = [
        (1, "  17\t5"), (2, "17 5"), (3, "17\t5\r"), (4, "17\t5\textra 7"), (5, "#17\t5 (retry)"),
        (6, "17\t"), (7, ""), (8, "bucket\tcount"), (9, "99999999999999999999\t3"), (10, " \t "),
        (11, "17\x0b5"),
    ]
    df = spark.createDataFrame(lines, "entry_id BIGINT, line STRING")
    got = {r.entry_id: (r.bucket, r.n_errors, r.reason) for r in runs.parse_saved_counts(df).collect()}
    for i in (1, 2, 3, 4, 5, 11):
        assert got[i] == (17, 5, None)
    assert got[6][2] == "no_count"
    assert got[7][2] == "empty"
    assert got[8][2] == "no_count"
    assert got[9][2] == "overflow"
    assert got[10][2] == "empty"


def test_validate_run_settings(spark):
    # Made-up settings, one per rejection rule plus valid edge cases.
    rows = [
        (1, "ok", "([a-c][e-g][0-3]){5,15}", 30),
        (2, "zero", "a", 0),
        (3, "null interval", "a", None),
        (4, "null pattern", None, 30),
        (5, "unbalanced", "([a-c]", 30),
        (6, "empty", "", 30),
        (7, "lookahead", "(?=[A-Z])([A-Z][5-9][f-w]){5}", 120),
        (8, "letters", r"\p{L}{3,}\d", 45),
    ]
    df = spark.createDataFrame(rows, "setting_id BIGINT, name STRING, pattern STRING, interval_seconds INT")
    got = {r.setting_id: (r.valid, r.reason) for r in runs.check_settings(df).collect()}
    assert got == {
        1: (True, None), 2: (False, "bad_interval"), 3: (False, "bad_interval"), 4: (False, "no_pattern"),
        5: (False, "bad_pattern"), 6: (True, None), 7: (True, None), 8: (True, None),
    }


def test_histogram_per_setting_matches_single_runs(spark, folder):
    per_setting = spark_rows(runs.level_counts_by_interval_per_setting(spark, folder))
    settings = runs.valid_settings(spark, folder)
    assert settings
    for sid, _, n in settings:
        mine = sorted(r[1:] for r in per_setting if r[0] == sid)
        single = sorted(spark_rows(core.level_counts_by_interval(spark, folder, interval_seconds=n)))
        assert mine == single, sid


def test_ranking_per_setting_matches_single_runs(spark, folder):
    per_setting = spark_rows(runs.ranked_error_intervals_per_setting(spark, folder))
    for sid, pattern, n in runs.valid_settings(spark, folder):
        mine = [r[1:] for r in per_setting if r[0] == sid]
        counts = core.error_interval_counts(spark, folder, pattern=pattern, interval_seconds=n)
        single = spark_rows(rank_interval_counts(counts, n))
        assert mine == single, sid


def _tables(spark, path, lines, settings):
    """A warehouse folder with made-up log lines and run settings."""
    rows = [(i, 1, i, "h", datetime.datetime(2026, 1, 1), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["log_lines"]).write.parquet(f"{path}/log_lines.parquet")
    spark.createDataFrame([], SCHEMAS["log_files"]).write.parquet(f"{path}/log_files.parquet")
    rows = [(i, f"s{i}", p, n, datetime.datetime(2026, 1, 1)) for i, (p, n) in enumerate(settings)]
    spark.createDataFrame(rows, SCHEMAS["run_settings"]).write.parquet(f"{path}/run_settings.parquet")
    return str(path)


def test_hundreds_of_settings_and_a_bad_clock_that_no_pattern_selects(spark, tmp_path):
    lines = ["00:01:00.000 [t] ERROR x7", "00:01:59.999 [t] ERROR x7", "00:00:00.500 [t] ERROR x299"]
    settings = [(f"x{k}$", k + 1) for k in range(300)]
    folder = _tables(spark, tmp_path / "good", lines, settings)
    counted = runs.level_counts_by_interval_per_setting(spark, folder).groupBy("setting_id").sum("n_messages").collect()
    assert sorted(map(tuple, counted)) == [(k, 3) for k in range(300)]
    folder = _tables(spark, tmp_path / "bad", [*lines, "never [t] ERROR nothing"], settings)
    ranked = [tuple(r) for r in runs.ranked_error_intervals_per_setting(spark, folder).collect()]
    assert ranked == [(7, "00:00:56", 1), (7, "00:01:52", 1), (299, "00:00:00", 1)]
