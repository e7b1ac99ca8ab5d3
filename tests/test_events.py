"""Typed events, templates, and what surrounds errors, with answers worked out by hand or by brute force."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from loglens.plans import core, events
from loglens.sources.tables import SCHEMAS
from tests.conftest import data_dir

HIT = "ae0ae0ae0ae0ae0"
DAY, NEXT = date(2026, 3, 8), date(2026, 3, 9)

# Made-up lines: line_id, file_id, line_no, host, text. File 4 is hidden, file 9 isn't listed.
LINES = [
    (1, 1, 1, None, "23:59:50.000 [main] INFO  app.Shop - cache  miss for key 1cfd52d5 o3;vv  "),
    (2, 1, 3, "a", f"23:59:55.250 [t] ERROR - - failed\t{HIT} x {HIT}"),
    (3, 1, 8, "a", ""),
    (4, 1, 9, "a", "too far"),
    (5, 2, 1, "b", "00:00:10.000 w ERROR"),
    (6, 2, 2, "b", "00:00:26.000 [w] ERROR app.Mail -"),
    (7, 9, 1, None, "00:00:10.000 [w] INFO cache miss für key ②"),
    (8, 4, 1, "a", f"00:00:10.000 [w] ERROR {HIT}"),
    (9, 3, 1, "a", "00:00:10.000 [w] WARN -x - y"),
]
FILES = [(1, "a", "l/app.log", DAY), (2, "b", "l/b.log", NEXT), (3, "a", "l/c.log", None), (4, "a", "l/.d.log", DAY)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    write = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    write("log_lines", [(i, f, n, h, datetime(2026, 3, 9, hour), line) for i, f, n, h, line in LINES for hour in (3, 4)])
    write("log_files", [(*f, False, 1, datetime(2026, 3, 8)) for f in FILES])
    write("hosts", [("a", "shop", "dc1", 60, None), ("b", "mail", "dc1", None, None)])
    return str(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_events(spark, tables, tmp_path):
    got = rows(events.structured_log_table(spark, tables, f"{tmp_path}/events"))
    assert got == [
        (1, DAY, datetime(2026, 3, 8, 23, 59, 50), "a", "shop", "INFO", "main", "app.Shop", "cache  miss for key 1cfd52d5 o3;vv"),
        (2, DAY, datetime(2026, 3, 8, 23, 59, 55, 250_000), "a", "shop", "ERROR", "t", None, f"- failed\t{HIT} x {HIT}"),
        (5, NEXT, datetime(2026, 3, 9, 0, 0, 10), "b", "mail", "ERROR", "w", None, ""),
        (6, NEXT, datetime(2026, 3, 9, 0, 0, 26), "b", "mail", "ERROR", "w", "app.Mail", ""),
        (7, None, None, None, None, "INFO", "w", None, "cache miss für key ②"),
        (9, None, None, "a", "shop", "WARN", "w", "-x", "y"),
    ]
    one_day = spark.read.parquet(f"{tmp_path}/events/log_date=2026-03-08")
    assert {r.line_id for r in one_day.collect()} == {1, 2}


def test_templates(spark, tables):
    assert rows(events.message_templates(spark, tables)) == sorted([
        ("INFO", "cache miss for key <*>", 1, DAY, DAY), ("INFO", "cache miss für key <*>", 1, None, None),
        ("ERROR", "<*> x <*>", 1, DAY, DAY), ("ERROR", "", 2, NEXT, NEXT), ("WARN", "<*>", 1, None, None),
    ], key=str)


def test_context_of_errors(spark, tables):
    text = {i: line for i, _, _, _, line in LINES}
    assert rows(events.error_context_lines(spark, tables)) == sorted([(2, -2, 1, text[1]), (2, 0, 2, text[2]), (2, 5, 3, "")], key=str)


def test_cascades_cross_midnight(spark, tables):
    assert rows(events.service_error_cascades(spark, tables)) == [("mail", "shop", 2, 0, 1, 0.0), ("shop", "mail", 1, 1, 0, 1.0)]


def test_cascades_match_brute_force(spark):
    rng = random.Random(4)
    errors = [(rng.choice("abbbc"), rng.randint(-300, 900)) for _ in range(150)] + [("far", 10_000)]
    near = lambda a, b, sign: sum(s == a and any(o == b and 0 < sign * (u - t) <= 10 for o, u in errors) for s, t in errors)
    names = {s for s, _ in errors}
    total = {a: sum(s == a for s, _ in errors) for a in names}
    expected = [(a, b, total[a], near(a, b, 1), near(a, b, -1), near(a, b, 1) / total[a]) for a in names for b in names if a != b]
    assert rows(events.count_cascades(spark.createDataFrame(errors, "service string, at long"), 10)) == sorted(expected, key=str)


def test_totals_agree_with_the_core_reports(spark):
    folder = data_dir("sf0.001")
    levels = rows(core.level_counts(spark, folder))
    assert rows(events.structured_log_table(spark, folder).groupBy("level").count()) == levels
    assert rows(events.message_templates(spark, folder).groupBy("level").sum("n_messages")) == levels
    hits = events.error_context_lines(spark, folder).where("line_offset = 0").select("line_id", "line")
    assert rows(hits) == rows(core.matching_error_lines(spark, folder).select("line_id", "line"))
