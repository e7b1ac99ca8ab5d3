"""Path-to-path jobs over raw log text: edge cases, report bytes, failures."""

from __future__ import annotations

import bz2
import glob
import gzip
import os
import subprocess
import sys

import pytest

from loglens import jobs
from loglens.plans import core, runs
from loglens.sources.corpus import read_log_text

# Made-up log lines, one per parsing rule, with the purpose of each.
EDGE_LINES = [
    "09:00:00.000 [main] INFO  app.Svc - started",  # padded level, no match
    "09:00:29.999 [main] ERROR app.Svc - ae1ae1ae1ae1ae1",  # last instant of a bucket
    "09:00:30.000 [main] ERROR app.Svc - xxB7kB7kB7kB7kB7kyy",  # next bucket, length 19
    "09:00:31.000 [main] ERROR app.Svc - ae1B7kae1B7kae1   ",  # trailing spaces
    "09:00:32.000 [main] ERROR app.Svc - ae1ae1ae1ae1zzzzzzzzzzzz",  # four units only
    "09:00:33.000 [main] ERROR app.Svc - ae1ae1ae1ae1ae1 done",  # match not in last token
    " 09:00:34.000 [main] ERROR app.Svc - ae1ae1ae1ae1ae1",  # leading space shifts tokens
    "09:00:35.000 [pool 1] ERROR app.Svc - ae1ae1ae1ae1ae1",  # space in thread name
    "09:00:36.000\t[main]\tERROR\tae1ae1ae1ae1ae1",  # tabs are not separators
    "09:00:37.000 [main] TRACE app.Svc - ae1ae1ae1ae1ae1",  # unknown level
    "09:00:38.000 [main] error app.Svc - ae1ae1ae1ae1ae1",  # lower case level
    "Caused by: java.io.IOException: closed",  # dropped before the clock is read
    "",  # empty line
    "09:01:00.000 [main] WARN",  # three tokens are enough
    "09:01:01.000 [main] DEBUG - ae1ae1ae1ae1ae1\U0001F600",  # astral character counts 2
    "9:1:2.5 [main] INFO app.Svc - ae1ae1ae1ae1ae1!",  # short clock fields
    "09:00:00.123456 [main] DEBUG app.Svc - micros",  # six fraction digits
    "23:59:59.999 [main] ERROR app.Svc - cg3cg3cg3cg3cg3",  # ties with 09:00:00
    "25:00:00.000 [main] WARN app.Svc - late",  # hour 25 has its own bucket
]


def _write(path, lines, compress=False):
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def _report(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(parts) == 1
    with open(parts[0], "rb") as f:
        return f.read()


@pytest.fixture()
def logs(tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    _write(folder / "app.log", EDGE_LINES)
    return str(folder)


def test_level_counts_report(spark, logs, tmp_path):
    out = str(tmp_path / "q3")
    jobs.run_level_counts(spark, logs, out)
    assert _report(out) == b"DEBUG,2\nERROR,6\nINFO,2\nWARN,2\n"


def test_histogram_report(spark, logs, tmp_path):
    out = str(tmp_path / "q1")
    jobs.run_level_counts_by_interval(spark, logs, out)
    assert _report(out) == (
        b"09:00:00,ERROR,1\n09:00:00,INFO,1\n09:00:30,ERROR,4\n09:01:00,DEBUG,1\n09:01:00,INFO,1\n"
        b"09:01:00,WARN,1\n09:02:00,DEBUG,1\n23:59:30,ERROR,1\n01:00:00,WARN,1\n"
    )


def test_ranking_report_and_saved_counts(spark, logs, tmp_path):
    counts, out = str(tmp_path / "counts"), str(tmp_path / "q2")
    jobs.run_ranked_error_intervals(spark, logs, counts, out)
    assert _report(out) == b"09:00:30\t2\n09:00:00\t1\n23:59:30\t1\n"
    saved = set()
    for part in glob.glob(os.path.join(counts, "part-*")):
        with open(part) as f:
            saved |= {tuple(line.rstrip("\n").split("\t")) for line in f if line.strip()}
    assert saved == {("1080", "1"), ("1081", "2"), ("2879", "1")}
    again = str(tmp_path / "q2-resumed")
    jobs.run_resume_ranking(spark, counts, again)
    assert _report(again) == _report(out)


def test_longest_token_report(spark, logs, tmp_path):
    out = str(tmp_path / "q4")
    jobs.run_longest_matching_token(spark, logs, out)
    assert _report(out) == b"DEBUG,17\nERROR,19\nINFO,16\n"


def test_existing_output_is_refused(spark, logs, tmp_path):
    out = str(tmp_path / "q3")
    jobs.run_level_counts(spark, logs, out)
    with pytest.raises(Exception):
        jobs.run_level_counts(spark, logs, out)


def test_bad_clock_fails_histogram_but_not_counts(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    _write(folder / "a.log", ["junk [main] ERROR plain"])
    with pytest.raises(Exception, match="unparsable clock"):
        jobs.run_level_counts_by_interval(spark, str(folder), str(tmp_path / "q1"))
    jobs.run_level_counts(spark, str(folder), str(tmp_path / "q3"))
    assert _report(str(tmp_path / "q3")) == b"ERROR,1\n"
    jobs.run_longest_matching_token(spark, str(folder), str(tmp_path / "q4"))
    assert _report(str(tmp_path / "q4")) == b""


def test_blank_input_gives_empty_reports(spark, tmp_path):
    folder = tmp_path / "blank"
    folder.mkdir()
    _write(folder / "a.log", ["   "])
    for name, run in [("q1", jobs.run_level_counts_by_interval), ("q3", jobs.run_level_counts),
                      ("q4", jobs.run_longest_matching_token)]:
        run(spark, str(folder), str(tmp_path / name))
        assert _report(str(tmp_path / name)) == b""


def test_text_source_skips_hidden_and_reads_gzip(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    _write(folder / "a.log", ["09:00:00.000 [main] INFO x"])
    _write(folder / "b.log.gz", ["09:00:01.000 [main] WARN y"], compress=True)
    _write(folder / "_c.log", ["09:00:02.000 [main] ERROR z"])
    _write(folder / ".d.log.swp", ["09:00:03.000 [main] DEBUG w"])
    with open(folder / "crlf.log", "wb") as f:
        f.write(b"09:00:04.000 [main] INFO u\r\n09:00:05.000 [main] INFO v\r\n")
    lines = sorted(r.line for r in read_log_text(spark, str(folder)).collect())
    assert lines == [
        "09:00:00.000 [main] INFO x", "09:00:01.000 [main] WARN y",
        "09:00:04.000 [main] INFO u", "09:00:05.000 [main] INFO v",
    ]


def test_interval_checked_before_reading(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.run_level_counts_by_interval(spark, str(tmp_path / "missing"), str(tmp_path / "o"), interval_seconds=0)


def test_warehouse_jobs(spark, folder, tmp_path):
    jobs.run_quarantine_rejected_lines(spark, folder, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert set(rejected.columns) == {"line_id", "reason", "level_token", "line"}
    assert rejected.count() == rejected.select("line_id").distinct().count() > 0

    jobs.run_dedupe_log_lines(spark, folder, str(tmp_path / "dedupe"))
    once = spark.read.parquet(str(tmp_path / "dedupe"))
    assert once.count() == once.select("line_id").distinct().count()

    jobs.run_split_saved_counts(spark, folder, str(tmp_path / "readable"), str(tmp_path / "bad"))
    readable = spark.read.parquet(str(tmp_path / "readable")).count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    total = spark.read.parquet(os.path.join(folder, "saved_counts.parquet")).count()
    assert readable + bad == total and bad > 0


def test_one_ranked_file_per_run(spark, folder, tmp_path):
    out = str(tmp_path / "per-run")
    jobs.run_resume_rankings(spark, folder, out)
    expected = {}
    for r in runs.ranked_error_intervals_resume(spark, folder).collect():
        expected.setdefault(r.run_id, []).append(f"{r.interval_start}\t{r.n_errors}")
    run_dirs = sorted(glob.glob(os.path.join(out, "run_id=*")))
    assert len(run_dirs) == len(expected)
    for d in run_dirs:
        run_id = int(d.rsplit("=", 1)[1])
        parts = glob.glob(os.path.join(d, "part-*"))
        assert len(parts) == 1
        with open(parts[0]) as f:
            assert f.read().splitlines() == expected[run_id]


def test_command_line_exit_status(logs, tmp_path):
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    ok = subprocess.run(
        [sys.executable, "-m", "loglens.jobs", "level-counts", logs, str(tmp_path / "out")],
        env=env, capture_output=True, timeout=600,
    )
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert _report(str(tmp_path / "out")) == b"DEBUG,2\nERROR,6\nINFO,2\nWARN,2\n"
    again = subprocess.run(
        [sys.executable, "-m", "loglens.jobs", "level-counts", logs, str(tmp_path / "out")],
        env=env, capture_output=True, timeout=600,
    )
    assert again.returncode != 0


def test_core_jobs_over_warehouse_tables(spark, folder, tmp_path):
    jobs.run_level_counts(spark, folder, str(tmp_path / "q3"), tables=True)
    want = "".join(f"{r.level},{r.n_messages}\n" for r in core.level_counts(spark, folder).collect())
    assert _report(str(tmp_path / "q3")).decode() == want
    jobs.run_ranked_error_intervals(spark, folder, str(tmp_path / "counts"), str(tmp_path / "q2"), tables=True)
    want = "".join(f"{r.interval_start}\t{r.n_errors}\n" for r in core.ranked_error_intervals(spark, folder).collect())
    assert _report(str(tmp_path / "q2")).decode() == want


def test_text_source_recursive_and_bzip2(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "2026-03-02" / "host-a").mkdir(parents=True)
    (root / "2026-03-03" / "host-b").mkdir(parents=True)
    _write(root / "2026-03-02" / "host-a" / "app.log", ["09:00:00.000 [main] INFO a"])
    with open(root / "2026-03-03" / "host-b" / "app.log.bz2", "wb") as f:
        f.write(bz2.compress(b"09:00:01.000 [main] WARN b\n"))
    assert read_log_text(spark, str(root)).count() == 0
    got = sorted((os.path.basename(r.file_path), r.line) for r in read_log_text(spark, str(root), recursive=True).collect())
    assert got == [("app.log", "09:00:00.000 [main] INFO a"), ("app.log.bz2", "09:00:01.000 [main] WARN b")]
    glob_read = sorted(r.line for r in read_log_text(spark, str(root / "*" / "*")).collect())
    assert glob_read == ["09:00:00.000 [main] INFO a", "09:00:01.000 [main] WARN b"]
