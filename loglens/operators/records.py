"""Record-level operators: DataFrame -> DataFrame steps that compose with
``DataFrame.transform``.

The input is a DataFrame with a ``line`` column (and usually ``line_id``). The
filters here depend only on the line text, so they give the same answer for
every copy of a delivered line; they therefore run before the copies are
collapsed, and only the narrow columns a report needs cross the shuffle that
collapses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, LEVELS, check_interval, check_pattern
from loglens.functions.clock import bucket_of, clock_ms, interval_label
from loglens.functions.text import matches, utf16_length
from loglens.functions.tokens import (
    clock_token,
    is_valid_record,
    last_token,
    level_token,
    record_regex,
    thread_token,
    token_count,
)


def parse_logs(lines: DataFrame) -> DataFrame:
    """Add positional fields: clock, thread, level, last_token, n_tokens."""
    return lines.select(
        "*",
        clock_token("line").alias("clock"),
        thread_token("line").alias("thread"),
        level_token("line").alias("level"),
        last_token("line").alias("last_token"),
        token_count("line").alias("n_tokens"),
    )


def known_level_records(lines: DataFrame, levels: tuple[str, ...] | None = None) -> DataFrame:
    """Keep valid records (3+ tokens, token 3 a known level) and add their fields.

    ``levels`` narrows the kept levels, e.g. ``("ERROR",)``. The expression
    that decides validity also captures the first three tokens.
    """
    wanted = tuple(levels) if levels else LEVELS
    pattern = record_regex(wanted)
    kept = lines.where(is_valid_record("line", wanted))
    return kept.select(
        *lines.columns,
        F.regexp_extract("line", pattern, 1).alias("clock"),
        F.regexp_extract("line", pattern, 2).alias("thread"),
        F.regexp_extract("line", pattern, 3).alias("level"),
        last_token("line").alias("last_token"),
    )


def drop_short_lines(logs: DataFrame) -> DataFrame:
    """Keep parsed lines with three or more tokens (needs ``n_tokens``)."""
    return logs.where(F.col("n_tokens") > 2)


def keep_known_levels(logs: DataFrame) -> DataFrame:
    """Keep parsed lines whose level token is exactly one of the four levels."""
    return logs.where(F.col("level").isin(*LEVELS))


def keep_errors(records: DataFrame) -> DataFrame:
    """Keep ERROR records."""
    return records.where(F.col("level") == "ERROR")


def keep_matching(records: DataFrame, pattern: str = DEFAULT_PATTERN, column: str = "last_token") -> DataFrame:
    """Keep records whose ``column`` contains a match of the Java regex."""
    return records.where(matches(column, check_pattern(pattern)))


def once_per_line(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per line_id.

    Copies of a line carry the same text, file and position, so every column
    derived from them agrees across copies. Copies of one line arrive at
    different times and so sit in different input tasks, which makes a
    map-side partial aggregate useless here; the rows are hash-partitioned by
    line_id and collapsed after the exchange, in one stage with no extra
    shuffle. The collector's ``host`` may be missing on some copies only;
    when ``df`` carries it, the copies keep the non-NULL host. Text read
    straight from files has no line identity and passes unchanged. Call it
    after filtering and narrowing, so the shuffle carries only the columns
    the report needs.
    """
    if "line_id" not in df.columns:
        return df
    if "ingested_at" in df.columns:
        raise ValueError("drop ingested_at before collapsing copies; copies differ in it")
    by_line = df.repartition("line_id")
    if "host" not in df.columns:
        return by_line.distinct()
    keys = [c for c in df.columns if c != "host"]
    return by_line.groupBy(*keys).agg(F.max("host").alias("host")).select(*df.columns)


def with_time_of_day(records: DataFrame) -> DataFrame:
    """Add ``ms_of_day`` from the clock (fails on a clock that does not parse)."""
    return records.withColumn("ms_of_day", clock_ms("clock"))


def with_bucket(records: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Add ``bucket``: the n-second interval of the day holding ``ms_of_day``."""
    return records.withColumn("bucket", bucket_of("ms_of_day", interval_seconds))


def with_interval_start(df: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Add ``interval_start``: the bucket's start as HH:mm:ss, modulo 24 h."""
    return df.withColumn("interval_start", interval_label("bucket", check_interval(interval_seconds)))


def with_token_length(records: DataFrame) -> DataFrame:
    """Add ``token_length``: the last token's length in UTF-16 code units."""
    return records.withColumn("token_length", utf16_length("last_token"))
