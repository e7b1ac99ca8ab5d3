"""Record rules against a plain-Python statement of them, on random and odd lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from loglens.functions.clock import clock_ms, duration_of
from loglens.functions.text import matches, utf16_length
from loglens.functions.tokens import (
    clock_token,
    is_valid_record,
    last_token,
    level_token,
    thread_token,
    token_count,
)

LEVELS = {"DEBUG", "ERROR", "INFO", "WARN"}
PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"


def tokens(line):
    """Split on runs of U+0020 after removing trailing U+0020; empty -> none."""
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else re.split(" +", trimmed)


def lenient_ms(clock):
    m = re.match(r"([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})", clock)
    if not m:
        return None
    h, mi, s, f = (int(g) for g in m.groups())
    return h * 3_600_000 + mi * 60_000 + s * 1000 + f


def random_lines(seed, n):
    rng = random.Random(seed)
    # Made-up fragments mixing clocks, levels, spaces of several kinds and matches.
    pieces = [
        "09:00:00.000", "9:1:2.5", "23:59:59.999", "00:00:00.123456", "12:34:56.789xyz", "1:2:3", "ab:cd:ef.gh",
        "[main]", "[pool 1]", "[worker-3]", "INFO", "INFO ", "WARN", "ERROR", "DEBUG", "TRACE", "info", "FATAL",
        "app.Svc", "-", "ae1ae1ae1ae1ae1", "B7kB7kB7kB7kB7k", "ae1ae1ae1ae1", "xéy", "\U0001F600", "z" * 40,
        "\t", " ", "　", "", "Caused by:", "\tat x.y(Z.java:1)",
    ]
    lines = []
    for _ in range(n):
        k = rng.randint(0, 7)
        seps = [rng.choice([" ", " ", "  ", "   ", "\t", ""]) for _ in range(k)]
        parts = [rng.choice(pieces) for _ in range(k)]
        line = "".join(p + s for p, s in zip(parts, seps))
        if rng.random() < 0.2:
            line = " " + line
        if rng.random() < 0.2:
            line = line + " " * rng.randint(1, 3)
        lines.append(line)
    return lines


def test_fields_match_the_rules(spark):
    lines = random_lines(7, 3000) + ["", " ", "   ", "a", "a b", "a b INFO", " a b INFO", "a  b  INFO  c"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i BIGINT, line STRING")
    rows = df.select(
        "i",
        clock_token("line").alias("clock"),
        thread_token("line").alias("thread"),
        level_token("line").alias("level"),
        last_token("line").alias("last"),
        token_count("line").alias("n"),
        is_valid_record("line").alias("valid"),
        is_valid_record("line", ("ERROR",)).alias("error"),
        utf16_length(last_token("line")).alias("u16"),
        matches(last_token("line"), PATTERN).alias("hit"),
    ).collect()
    for r in rows:
        line = lines[r.i]
        t = tokens(line)
        assert r.n == len(t), line
        assert r.clock == (t[0] if len(t) > 0 else None), line
        assert r.thread == (t[1] if len(t) > 1 else None), line
        assert r.level == (t[2] if len(t) > 2 else None), line
        assert r.last == (t[-1] if t else None), line
        valid = len(t) >= 3 and t[2] in LEVELS
        assert r.valid == valid, line
        assert r.error == (valid and t[2] == "ERROR"), line
        if t:
            assert r.u16 == len(t[-1].encode("utf-16-le")) // 2, line
            assert r.hit == bool(re.search(PATTERN, t[-1])), line


def test_clock_reading_matches_the_rules(spark):
    clocks = ["09:00:00.000", "9:1:2.5", "00:00:00.123456", "12:34:56.789xyz", "25:00:00.000",
              "999999999:0:0.0", "23:59:59.999", "0:0:0.0", "07:08:09.010"]
    rng = random.Random(3)
    for _ in range(500):
        clocks.append(
            f"{rng.randint(0, 99):0{rng.randint(1, 3)}d}:{rng.randint(0, 99):0{rng.randint(1, 2)}d}:"
            f"{rng.randint(0, 99):0{rng.randint(1, 2)}d}.{rng.randint(0, 999999):0{rng.randint(1, 6)}d}"
        )
    df = spark.createDataFrame([(c,) for c in clocks], "clock STRING")
    got = [r.ms for r in df.select(clock_ms("clock").alias("ms")).collect()]
    assert got == [lenient_ms(c) for c in clocks]


def test_unparsable_clock_is_null_without_fail(spark):
    df = spark.createDataFrame([("junk",), ("1:2:3",), ("ab:cd:ef.gh",)], "clock STRING")
    assert [r.ms for r in df.select(clock_ms("clock", fail=False).alias("ms")).collect()] == [None, None, None]
    assert df.select(F.count("*")).first()[0] == 3


def test_a_clock_of_any_number_of_hours_has_a_duration(spark):
    clocks = ["09:01:02.005", "25:00:00.000", "999999999:999999999:999999999.999999999"]
    rows = spark.createDataFrame([(c,) for c in clocks], "clock string").select(clock_ms("clock").alias("ms"))
    got = rows.select("ms", (F.unix_micros((F.lit("2000-01-01").cast("timestamp_ntz") + duration_of("ms")).cast("timestamp")) - 946684800000000).alias("us"))
    assert all(r.us == r.ms * 1000 for r in got.collect())
