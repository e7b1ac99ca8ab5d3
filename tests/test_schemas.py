"""Output schemas are part of each query's interface."""

from __future__ import annotations

import pytest

from loglens.plans import approx, core, intervals, matches, runs

EXPECTED = [
    (core.parse_logs, "line_id:bigint,clock:string,thread:string,level:string,last_token:string,n_tokens:int"),
    (core.level_counts_by_interval, "interval_start:string,level:string,n_messages:bigint"),
    (core.line_buckets, "line_id:bigint,bucket:bigint,interval_start:string"),
    (intervals.top_error_intervals, "rank:int,interval_start:string,n_errors:bigint"),
    (intervals.error_interval_ranks, "interval_start:string,n_errors:bigint,rank:int"),
    (intervals.error_share_by_interval, "interval_start:string,n_messages:bigint,n_errors:bigint,error_share:double"),
    (approx.approx_distinct_threads_per_interval, "interval_start:string,approx_threads:double"),
    (approx.approx_token_length_quantiles, "level:string,p50:double,p90:double"),
    (matches.approx_top_match_strings, "match_text:string,approx_lines:double"),
    (runs.validate_run_settings, "setting_id:bigint,name:string,valid:boolean,reason:string"),
    (runs.ranked_error_intervals_per_setting, "setting_id:bigint,interval_start:string,n_errors:bigint"),
    (runs.level_counts_by_interval_per_setting, "setting_id:bigint,interval_start:string,level:string,n_messages:bigint"),
]


@pytest.mark.parametrize("query,schema", EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_schema(spark, folder, query, schema):
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in query(spark, folder).schema.fields)
    assert got == schema
