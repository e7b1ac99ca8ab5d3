"""Laws that tie the reports together, at several interval widths."""

from __future__ import annotations

from collections import Counter

import pytest

from loglens.plans import core, intervals, matches
from tests.conftest import spark_rows


@pytest.mark.parametrize("n", [1, 7, 30, 86400])
def test_histogram_and_ranking_laws(spark, folder, n):
    per_level = dict(spark_rows(core.level_counts(spark, folder)))
    histogram = spark_rows(core.count_by_bucket_level(spark, folder, interval_seconds=n))
    totals = Counter()
    errors = {}
    for bucket, level, count in histogram:
        totals[level] += count
        if level == "ERROR":
            errors[bucket] = count
    assert dict(totals) == per_level
    assert len({(b, lv) for b, lv, _ in histogram}) == len(histogram)
    ranked = spark_rows(core.error_interval_counts(spark, folder, interval_seconds=n))
    for bucket, count in ranked:
        assert count <= errors[bucket]
    if n == 86400:
        assert {b for b, _, _ in histogram} == {0}


def test_matching_laws(spark, folder):
    matching = dict(spark_rows(matches.matching_lines_by_level(spark, folder)))
    anywhere = dict(spark_rows(matches.lines_matching_anywhere(spark, folder)))
    ranked_total = sum(n for _, n in spark_rows(core.ranked_error_intervals(spark, folder)))
    assert matching["ERROR"] == ranked_total
    assert len(spark_rows(core.matching_error_lines(spark, folder))) == ranked_total
    for level, count in matching.items():
        assert anywhere[level] >= count


def test_rollup_and_pivot_laws(spark, folder):
    per_level = dict(spark_rows(core.level_counts(spark, folder)))
    rollup = spark_rows(intervals.level_interval_rollup(spark, folder))
    grand = [n for start, level, n in rollup if start is None and level is None]
    assert grand == [sum(per_level.values())]
    assert {level: n for start, level, n in rollup if start is None and level is not None} == per_level
    pivot = spark_rows(intervals.level_counts_pivot_by_interval(spark, folder))
    sums = [sum(r[i] for r in pivot) for i in range(1, 5)]
    assert sums == [per_level.get(v, 0) for v in ("DEBUG", "ERROR", "INFO", "WARN")]
    filled = spark_rows(intervals.level_counts_by_interval_filled(spark, folder))
    assert len(filled) == 11520
    assert sorted(r for r in filled if r[2] > 0) == sorted(spark_rows(core.level_counts_by_interval(spark, folder)))
