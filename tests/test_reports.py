"""Interval, host, match and quality reports against the reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from loglens.plans import hosts, intervals, matches, quality
from loglens.plans import reference_sql as ref
from tests.conftest import TABLES, assert_same, data_dir

CASES = [
    (intervals.level_counts_by_day_interval, ref.LEVEL_COUNTS_BY_DAY_INTERVAL_SQL, False),
    (intervals.error_share_by_interval, ref.ERROR_SHARE_BY_INTERVAL_SQL, False),
    (intervals.top_error_intervals, ref.TOP_ERROR_INTERVALS_SQL, True),
    (intervals.error_interval_ranks, ref.ERROR_INTERVAL_RANKS_SQL, False),
    (intervals.busiest_interval_per_level, ref.BUSIEST_INTERVAL_PER_LEVEL_SQL, False),
    (intervals.level_interval_rollup, ref.LEVEL_INTERVAL_ROLLUP_SQL, False),
    (intervals.cumulative_errors_by_interval, ref.CUMULATIVE_ERRORS_BY_INTERVAL_SQL, False),
    (intervals.level_counts_by_interval_filled, ref.LEVEL_COUNTS_BY_INTERVAL_FILLED_SQL, False),
    (intervals.level_counts_pivot_by_interval, ref.LEVEL_COUNTS_PIVOT_BY_INTERVAL_SQL, False),
    (intervals.sliding_error_counts, ref.SLIDING_ERROR_COUNTS_SQL, False),
    (intervals.error_bursts, ref.ERROR_BURSTS_SQL, False),
    (intervals.error_count_anomalies, ref.ERROR_COUNT_ANOMALIES_SQL, False),
    (hosts.level_counts_per_host, ref.LEVEL_COUNTS_PER_HOST_SQL, False),
    (hosts.level_counts_by_service, ref.LEVEL_COUNTS_BY_SERVICE_SQL, False),
    (hosts.level_counts_by_interval_per_host, ref.LEVEL_COUNTS_BY_INTERVAL_PER_HOST_SQL, False),
    (hosts.file_level_counts, ref.FILE_LEVEL_COUNTS_SQL, False),
    (hosts.error_share_by_service_interval, ref.ERROR_SHARE_BY_SERVICE_INTERVAL_SQL, False),
    (hosts.thread_level_counts, ref.THREAD_LEVEL_COUNTS_SQL, False),
    (hosts.host_zone_interval_counts, ref.HOST_ZONE_INTERVAL_COUNTS_SQL, False),
    (hosts.late_line_report, ref.LATE_LINE_REPORT_SQL, False),
    (matches.matching_lines_by_level, ref.MATCHING_LINES_BY_LEVEL_SQL, False),
    (matches.lines_matching_anywhere, ref.LINES_MATCHING_ANYWHERE_SQL, False),
    (matches.match_string_counts, ref.MATCH_STRING_COUNTS_SQL, False),
    (matches.longest_match_per_level, ref.LONGEST_MATCH_PER_LEVEL_SQL, False),
    (matches.longest_matching_token_lines, ref.LONGEST_MATCHING_TOKEN_LINES_SQL, False),
    (quality.rejected_lines, ref.REJECTED_LINES_SQL, False),
    (quality.unrecognised_levels, ref.UNRECOGNISED_LEVELS_SQL, False),
    (quality.lenient_clock_lines, ref.LENIENT_CLOCK_LINES_SQL, False),
    (quality.orphan_lines, ref.ORPHAN_LINES_SQL, False),
    (quality.repeated_deliveries, ref.REPEATED_DELIVERIES_SQL, False),
    (quality.dedupe_log_lines, ref.DEDUPE_LOG_LINES_SQL, False),
    (quality.error_stack_traces, ref.ERROR_STACK_TRACES_SQL, False),
    (quality.exception_counts, ref.EXCEPTION_COUNTS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, folder, query, sql, ordered):
    assert_same(query(spark, folder), duck, sql, ordered=ordered)


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7, 1000])
def test_stack_traces_stitch_across_blocks(spark, duck, folder, block_lines):
    got = quality.error_stack_traces(spark, folder, block_lines=block_lines)
    assert_same(got, duck, ref.ERROR_STACK_TRACES_SQL)


@pytest.fixture(scope="module")
def duck_sf01():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('sf0.1')}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "query,sql",
    [(intervals.error_count_anomalies, ref.ERROR_COUNT_ANOMALIES_SQL), (intervals.error_bursts, ref.ERROR_BURSTS_SQL)],
    ids=["error_count_anomalies", "error_bursts"],
)
def test_rare_event_reports_on_larger_tables(spark, duck_sf01, query, sql):
    # At the smallest scale neither report has rows; the larger tables do.
    got = query(spark, data_dir("sf0.1"))
    assert got.count() > 0
    assert_same(got, duck_sf01, sql)
