"""Stack traces against a plain-Python walk over made-up files."""

from __future__ import annotations

import random

import pytest

from loglens.plans import quality

# Made-up log lines of every kind the trace rules distinguish.
ERROR = "09:00:00.000 [main] ERROR app.Svc - failed"
ERROR_AND_CONT = "09:00:00.000: [main] ERROR app.Svc - failed again"
INFO = "09:00:01.000 [main] INFO app.Svc - fine"
FRAME = "\tat org.sample.Svc.run(Svc.java:12)"
MORE = "\t... 4 more"
CAUSED = "Caused by: org.sample.io.Timeout: peer closed"
CAUSED_PLAIN = "Caused by: boom"
CAUSED_BY_NOTHING = "Caused by: "
EXCEPTION = "org.sample.QuotaExceeded: over limit"
KINDS = [ERROR, ERROR_AND_CONT, INFO, FRAME, MORE, CAUSED, CAUSED_PLAIN, CAUSED_BY_NOTHING, EXCEPTION, "plain text", ""]


def is_cont(line):
    return line.startswith("\t") or line.startswith("Caused by: ") or line.split(" ", 1)[0].endswith(":")


def is_error(line):
    tokens = line.rstrip(" ").split(" ")
    tokens = [t for i, t in enumerate(tokens) if t != "" or i == 0]
    return len(tokens) >= 3 and tokens[2] == "ERROR"


def expected(rows):
    by_file = {}
    for line_id, file_id, line_no, line in rows:
        by_file.setdefault(file_id, {})[line_no] = line
    out = set()
    for line_id, file_id, line_no, line in rows:
        if not is_error(line):
            continue
        lines = by_file[file_id]
        trace, k = [], line_no + 1
        while k in lines and is_cont(lines[k]):
            trace.append(lines[k])
            k += 1
        if not trace:
            continue
        first = trace[0].split(" ", 1)[0]
        exception = first[:-1] if first.endswith(":") else None
        causes = [t for t in trace if t.startswith("Caused by: ")]
        root = None
        if causes:
            token = causes[-1][len("Caused by: "):].split(" ", 1)[0]
            root = (token[:-1] if token.endswith(":") else token) or None
        frames = sum(1 for t in trace if t.startswith("\tat "))
        out.add((line_id, len(trace), frames, exception, root))
    return out


def random_rows(seed):
    rng = random.Random(seed)
    rows, line_id = [], 0
    for file_id in range(4):
        line_no = rng.randint(0, 3)
        for _ in range(rng.randint(5, 120)):
            line_no += 1 if rng.random() < 0.9 else rng.randint(2, 4)
            line_id += 1
            weights = [6, 2, 3, 6, 2, 3, 1, 1, 2, 1, 1]
            rows.append((line_id, file_id, line_no, rng.choices(KINDS, weights)[0]))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block_lines", [1, 2, 5, 1000])
def test_traces_match_a_direct_walk(spark, seed, block_lines):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "line_id BIGINT, file_id BIGINT, line_no BIGINT, line STRING")
    got = {tuple(r) for r in quality.stack_traces(df, block_lines).collect()}
    assert got == expected(rows)


def test_a_very_long_trace_and_a_cause_after_two_spaces(spark):
    n = 200_000
    lines = spark.range(n).selectExpr(
        "id AS line_id", "0L AS file_id", "id AS line_no",
        f"CASE id WHEN 0 THEN '{ERROR}' WHEN {n - 1} THEN 'Caused by:  late.Failure: x' ELSE '{FRAME}' END AS line",
    )
    assert [tuple(r) for r in quality.stack_traces(lines).collect()] == [(0, n - 1, n - 2, None, "late.Failure")]
