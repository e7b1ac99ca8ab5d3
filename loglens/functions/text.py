"""Text measures and Java regular-expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units as BIGINT: characters beyond U+FFFF count 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16LE")) / 2).cast("long")


def matches(text: str | Column, pattern: str | Column) -> Column:
    """Unanchored Java regular-expression search; NULL text never matches."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(F.regexp_like(_col(text), p), F.lit(False))


def first_match(text: str | Column, pattern: str) -> Column:
    """The first match under Java semantics (leftmost start, then the regex's own
    greediness), or NULL when there is none."""
    t = _col(text)
    return F.when(matches(t, pattern), F.regexp_extract(t, pattern, 0))


def thread_name(thread: str | Column) -> Column:
    """Thread token without one enclosing pair of square brackets."""
    t = _col(thread)
    bracketed = t.startswith("[") & t.endswith("]") & (F.length(t) >= 2)
    return F.when(bracketed, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def java_regex_is_valid(pattern: str | Column) -> Column:
    """True when the pattern compiles as a Java regular expression.

    Compiles on the executors through ``try_reflect``, which yields NULL when
    ``Pattern.compile`` throws. A NULL pattern gives NULL.
    """
    p = _col(pattern)
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    return F.when(p.isNotNull(), compiled.isNotNull())
