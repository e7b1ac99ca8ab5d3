"""Interval, host and match reports over one small set of tables, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loglens.plans import core, hosts, intervals, matches, quality
from loglens.sources.tables import SCHEMAS

HIT, LONGER_HIT = "ae0ae0ae0ae0ae0", "<ae0ae0ae0ae0ae0>"
ARRIVED = datetime(2026, 3, 8, 2, 30)  # an hour that New York's clocks skip

# Made-up lines: line_id, file_id, host, arrival, text. File 3 is hidden, file 9 isn't listed.
LINES = [
    (1, 1, "a", ARRIVED, f"00:00:01.000 [t] ERROR {HIT}"),
    (1, 1, None, datetime(2026, 3, 8, 9), f"00:00:01.000 [t] ERROR {HIT}"),
    (2, 1, None, ARRIVED, "00:00:29.999 [t] INFO fine"),
    (3, 2, "b", ARRIVED, f"00:00:30.000 [t] ERROR {LONGER_HIT}"),
    (4, 2, "b", ARRIVED, "00:00:31.000 [t] ERROR other"),
    (5, 3, "b", ARRIVED, "00:00:31.000 [t] ERROR hidden"),
    (6, 9, None, ARRIVED, "00:00:31.000 [t] WARN"),
    # A line break after the level is part of the token.
    (7, 2, "b", ARRIVED, "00:00:31.000 [t] ERROR\r"),
    (8, 2, "b", ARRIVED, "00:00:31.000 [t] INFO\x85"),
    (9, 2, "b", ARRIVED, "00:00:31.000 [t] WARN "),
]
FILES = [
    (1, "a", "logs/x/a/app.log", date(2026, 3, 8)), (2, "b", "logs/x/b/app.log", date(2026, 3, 8)),
    (3, "b", "logs/x/b/.app.log", date(2026, 3, 8)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    write = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    write("log_lines", [(i, f, i, h, at, line) for i, f, h, at, line in LINES])
    write("log_files", [(*f, False, 1, datetime(2026, 3, 8)) for f in FILES])
    write("hosts", [("a", "shop", "dc1", 60, None), ("b", "mail", "dc1", None, None)])
    return str(path)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (core.level_counts, [("ERROR", 3), ("INFO", 1), ("WARN", 1)]),
        (core.level_counts_by_interval, [("00:00:00", "ERROR", 1), ("00:00:00", "INFO", 1), ("00:00:30", "ERROR", 2), ("00:00:30", "WARN", 1)]),
        (core.ranked_error_intervals, [("00:00:00", 1), ("00:00:30", 1)]),
        (core.longest_matching_token, [("ERROR", 17)]),
        (intervals.level_counts_pivot_by_interval, [("00:00:00", 0, 1, 1, 0), ("00:00:30", 0, 2, 0, 1)]),
        (intervals.error_share_by_interval, [("00:00:00", 2, 1, 0.5), ("00:00:30", 3, 2, 2 / 3)]),
        (intervals.cumulative_errors_by_interval, [("00:00:00", 1, 1), ("00:00:30", 2, 3)]),
        (intervals.busiest_interval_per_level, [("ERROR", "00:00:30", 2), ("INFO", "00:00:00", 1), ("WARN", "00:00:30", 1)]),
        (intervals.level_interval_rollup, [
            ("00:00:00", "ERROR", 1), ("00:00:30", "ERROR", 2), (None, "ERROR", 3), ("00:00:00", "INFO", 1), (None, "INFO", 1),
            ("00:00:30", "WARN", 1), (None, "WARN", 1), (None, None, 5),
        ]),
        (hosts.level_counts_per_host, [("a", "ERROR", 1), ("a", "INFO", 1), ("b", "ERROR", 2), (None, "WARN", 1)]),
        (hosts.level_counts_by_service, [("mail", "ERROR", 2), ("shop", "ERROR", 1), ("shop", "INFO", 1), (None, "WARN", 1)]),
        (matches.longest_matching_token_lines, [("ERROR", 3, 17)]),
        (matches.longest_match_per_level, [("ERROR", 15)]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_report(spark, tables, report, expected):
    assert rows(report(spark, tables)) == expected


def test_every_bucket_of_the_day_is_filled(spark, tables):
    got = rows(intervals.level_counts_by_interval_filled(spark, tables))
    assert len(got) == 2880 * 4
    assert [r for r in got if r[2]] == rows(core.level_counts_by_interval(spark, tables))


def test_a_level_with_a_line_break_is_rejected(spark, tables):
    assert {r[0] for r in rows(core.known_level_records_view(spark, tables))} == {1, 2, 3, 4, 6}
    assert {r["line_id"] for r in quality.rejected_lines(spark, tables).collect()} == {7, 8, 9}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lags_do_not_depend_on_the_time_zone(spark, tables, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(hosts.late_line_report(spark, tables)) == [("a", 2, 2, 8999.0), ("b", 2, 2, 8970.0)]
        assert rows(hosts.ingest_lag_quantiles(spark, tables)) == [("a", 8970.001, 8999.0), ("b", 8969.0, 8970.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
