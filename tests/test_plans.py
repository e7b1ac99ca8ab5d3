"""Physical plans: JVM-only expressions, pruned scans, partial aggregation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from loglens.plans import core, hosts, intervals, matches, quality


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


QUERIES = [
    core.level_counts,
    core.level_counts_by_interval,
    core.error_interval_counts,
    core.longest_matching_token,
    intervals.error_count_anomalies,
    hosts.level_counts_per_host,
    matches.match_string_counts,
    quality.error_stack_traces,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, folder, query):
    plan = formatted_plan(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = formatted_plan(core.level_counts(spark, folder))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "line" in line]
    assert read_schemas == ["ReadSchema: struct<line_id:bigint,file_id:bigint,line:string>"]


def simple_plan(df) -> list[str]:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return [line.lstrip(" :+-") for line in buffer.getvalue().splitlines()]


def test_one_line_id_shuffle_then_partial_aggregates(spark, folder):
    nodes = simple_plan(core.level_counts_by_interval(spark, folder))
    by_line = [i for i, n in enumerate(nodes) if n.startswith("Exchange hashpartitioning(line_id")]
    by_report = [i for i, n in enumerate(nodes) if n.startswith("Exchange hashpartitioning(bucket")]
    # Copies are collapsed right after one shuffle by line id ...
    assert len(by_line) == 1
    assert nodes[by_line[0] - 1].startswith("HashAggregate")
    # ... and the report's own shuffle moves partial aggregates only.
    assert len(by_report) == 1
    assert nodes[by_report[0] + 1].startswith("HashAggregate") and "partial_count" in nodes[by_report[0] + 1]


def test_side_tables_are_broadcast(spark, folder):
    plan = formatted_plan(core.level_counts(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_stack_trace_windows_split_files_into_blocks(spark, folder):
    nodes = simple_plan(quality.error_stack_traces(spark, folder))
    found = [re.search(r"\], \[([^\]]*)\], \[", n) for n in nodes if n.startswith("Window ")]
    keys = [m.group(1) for m in found if m]
    # The line-level windows are keyed by file and block, so one huge file
    # spreads over many tasks; only the fragment-level stitch is per file.
    line_level = [k for k in keys if "block" in k]
    assert line_level and all(k.startswith("file_id") for k in line_level)
