"""Positional fields of a log line.

A line is split on runs of U+0020 after its trailing U+0020 characters are
removed. Tabs, no-break and ideographic spaces are ordinary characters. A
leading space yields an empty first token, and a line that is empty after the
removal has no tokens at all.

Tokens are picked out with anchored regular expressions, which stop after the
first three tokens and reuse one compiled pattern, rather than splitting every
line into all of its tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.config import LEVELS

# Token 2 and token 3 of a line whose trailing spaces are removed; token 1
# may be empty (a leading space), the others never are.
_SECOND = r"^[^ ]* +([^ ]+)"
_THIRD = r"^[^ ]* +[^ ]+ +([^ ]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line: str | Column) -> Column:
    """The line without trailing U+0020 (and nothing else)."""
    return F.rtrim(_col(line))


def token_count(line: str | Column) -> Column:
    """Number of tokens as INT; 0 for empty or all-space lines."""
    t = trimmed(line)
    return F.when(t == "", F.lit(0)).otherwise(F.regexp_count(t, F.lit(" +")).cast("int") + 1)


def clock_token(line: str | Column) -> Column:
    """Token 1, or NULL when the line has no tokens."""
    t = trimmed(line)
    return F.when(t != "", F.substring_index(t, " ", 1))


def thread_token(line: str | Column) -> Column:
    """Token 2, or NULL when the line has fewer than two tokens."""
    return F.nullif(F.regexp_extract(trimmed(line), _SECOND, 1), F.lit(""))


def level_token(line: str | Column) -> Column:
    """Token 3, or NULL when the line has fewer than three tokens."""
    return F.nullif(F.regexp_extract(trimmed(line), _THIRD, 1), F.lit(""))


def last_token(line: str | Column) -> Column:
    """The final token (the level itself on a three-token line); NULL if none."""
    t = trimmed(line)
    return F.when(t != "", F.substring_index(t, " ", -1))


def is_known_level(level: str | Column) -> Column:
    """True when the level token is exactly one of the four known levels."""
    return F.coalesce(_col(level).isin(*LEVELS), F.lit(False))


def record_regex(levels: tuple[str, ...] = LEVELS) -> str:
    """Token 1 (possibly empty after a leading space), token 2, then token 3
    ending at a space or at the very end of the line (``$`` would also stop
    before a final line break), each captured."""
    return r"^([^ ]*) +([^ ]+) +(" + "|".join(levels) + r")(?: |\z)"


def is_valid_record(line: str | Column, levels: tuple[str, ...] = LEVELS) -> Column:
    """True when the line has 3+ tokens and token 3 is exactly one of ``levels``.

    One anchored regular expression on the raw line decides it, so the filter
    never splits lines it is about to drop. Equivalent to
    ``is_known_level(level_token(line))`` restricted to ``levels``.
    """
    return F.coalesce(_col(line).rlike(record_regex(tuple(levels))), F.lit(False))


# What follows the level: a logger ended by a lone '-', or the '-' alone, then the message.
_AFTER_LEVEL = r"(?s)^[^ ]* +[^ ]+ +[^ ]+(?: +(?:-(?: +|\z)|([^ ]+) +-(?: +|\z))?(.*))?\z"


def logger_token(line: str | Column) -> Column:
    """Token 4 if token 5 is a lone '-' (and token 4 isn't), else NULL."""
    return F.nullif(F.regexp_extract(trimmed(line), _AFTER_LEVEL, 1), F.lit(""))


def message_text(line: str | Column) -> Column:
    """The raw text after the level, or after the first lone '-' among tokens 4 and 5.

    Inner spacing stays; trailing U+0020 go. Empty when nothing follows.
    """
    return F.regexp_extract(trimmed(line), _AFTER_LEVEL, 2)
