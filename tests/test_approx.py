"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from loglens.plans import approx, core, hosts, matches
from loglens.plans import reference_sql as ref


def exact_quantile(values, q):
    """Smallest v with at least a fraction q of the values at or below v."""
    ordered = sorted(values)
    return ordered[max(math.ceil(q * len(ordered)) - 1, 0)]


def test_distinct_threads_within_ten_percent(spark, duck, folder):
    exact = dict(duck.execute(ref.RECORDS_CTE + f"""
        SELECT {ref.label_sql('(ms_of_day // 30000) * 30000')}, count(DISTINCT thread) FROM timed GROUP BY 1
    """).fetchall())
    got = {r.interval_start: r.approx_threads for r in approx.approx_distinct_threads_per_interval(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v, k


def test_token_length_quantiles_within_rank_error(spark, folder):
    per_level = defaultdict(list)
    for r in core.token_lengths(spark, folder).collect():
        per_level[r.level].append(r.token_length)
    got = {r.level: (r.p50, r.p90) for r in approx.approx_token_length_quantiles(spark, folder).collect()}
    assert set(got) == set(per_level)
    for level, values in per_level.items():
        for q, est in zip((0.5, 0.9), got[level]):
            assert exact_quantile(values, q - 0.01) <= est <= exact_quantile(values, q + 0.01)


def test_lag_quantiles_within_rank_error(spark, duck, folder):
    rows = duck.execute(ref.RECORDS_CTE + ref._LAGS + "SELECT host, lag_seconds FROM lags").fetchall()
    per_host = defaultdict(list)
    for h, lag in rows:
        per_host[h].append(lag)
    got = {r.host: (r.p50_lag_seconds, r.p99_lag_seconds) for r in hosts.ingest_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(per_host)
    for h, values in per_host.items():
        for q, est in zip((0.5, 0.99), got[h]):
            lo, hi = exact_quantile(values, q - 0.005), exact_quantile(values, q + 0.005)
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_top_match_strings_within_error(spark, folder):
    exact = Counter({r.match_text: r.n_lines for r in matches.match_string_counts(spark, folder).collect()})
    m = sum(exact.values())
    got = {r.match_text: r.approx_lines for r in matches.approx_top_match_strings(spark, folder).collect()}
    assert len(got) <= 20
    for text, est in got.items():
        assert abs(est - exact[text]) <= 0.001 * m
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for text, n in exact.items():
        if n > twentieth + 0.002 * m:
            assert text in got
