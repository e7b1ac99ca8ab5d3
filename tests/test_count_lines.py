"""Saved count lines against a plain-Python reading of the rule."""

from __future__ import annotations

import random
import re

from loglens.plans import runs

SHAPE = re.compile(r"([0-9]+)[ \t\n\x0b\f\r]+([0-9]+)")
LONG_MAX = 2**63 - 1


def expected(line):
    m = SHAPE.search(line)
    if not m:
        return (None, None, "empty" if re.fullmatch(r"[ \t\n\x0b\f\r]*", line) else "no_count")
    bucket, count = int(m.group(1)), int(m.group(2))
    if bucket > LONG_MAX or count > LONG_MAX:
        return (None, None, "overflow")
    return (bucket, count, None)


def random_lines(seed, n):
    rng = random.Random(seed)
    # Made-up fragments of saved count files: numbers, separators and junk.
    pieces = ["0", "7", "17", "00042", "9223372036854775807", "9223372036854775808", "123456789012345678901234",
              " ", "\t", "\r", "\x0b", "\f", "\n", "#", "bucket", "count", "x", "-", "５"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(n)]


def test_count_lines_follow_the_rule(spark):
    lines = random_lines(11, 2000) + ["", "17\t", "17\t5", "  17\t5", "#17\t5 (retry)", "9223372036854775808\t1"]
    df = spark.createDataFrame(list(enumerate(lines)), "entry_id BIGINT, line STRING")
    got = {r.entry_id: (r.bucket, r.n_errors, r.reason) for r in runs.parse_saved_counts(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected(line), repr(line)
