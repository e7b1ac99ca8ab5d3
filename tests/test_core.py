"""The core reports and record views against the reference SQL."""

from __future__ import annotations

import pytest

from loglens.plans import core
from loglens.plans import reference_sql as ref
from tests.conftest import assert_same, spark_rows

CASES = [
    (core.level_counts, ref.LEVEL_COUNTS_SQL, True),
    (core.level_counts_by_interval, ref.LEVEL_COUNTS_BY_INTERVAL_SQL, True),
    (core.ranked_error_intervals, ref.RANKED_ERROR_INTERVALS_SQL, False),
    (core.longest_matching_token, ref.LONGEST_MATCHING_TOKEN_SQL, True),
    (core.count_by_bucket_level, ref.COUNT_BY_BUCKET_LEVEL_SQL, False),
    (core.error_interval_counts, ref.ERROR_INTERVAL_COUNTS_SQL, False),
    (core.read_logs_view, ref.READ_LOGS_SQL, False),
    (core.parse_logs, ref.PARSE_LOGS_SQL, False),
    (core.known_level_records_view, ref.KNOWN_LEVEL_RECORDS_SQL, False),
    (core.matching_error_lines, ref.MATCHING_ERROR_LINES_SQL, False),
    (core.line_time_of_day, ref.LINE_TIME_OF_DAY_SQL, False),
    (core.line_buckets, ref.LINE_BUCKETS_SQL, False),
    (core.token_lengths, ref.TOKEN_LENGTHS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, folder, query, sql, ordered):
    assert_same(query(spark, folder), duck, sql, ordered=ordered)


def test_ranking_order(spark, folder):
    rows = spark_rows(core.ranked_error_intervals(spark, folder))
    counts = [r[1] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_histogram_sums_to_level_counts(spark, folder):
    per_level = {}
    for _, level, n in spark_rows(core.level_counts_by_interval(spark, folder)):
        per_level[level] = per_level.get(level, 0) + n
    assert per_level == dict(spark_rows(core.level_counts(spark, folder)))


def test_bad_interval_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        core.level_counts_by_interval(spark, "/nonexistent-folder", interval_seconds=0)
