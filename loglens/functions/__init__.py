"""Column expressions: tokenising, clock reading, bucketing and text measures.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation and never enters a Python worker.
"""

from loglens.functions.clock import (
    bucket_of,
    clock_ms,
    interval_label,
    is_strict_clock,
    label_of_ms,
)
from loglens.functions.text import (
    first_match,
    java_regex_is_valid,
    matches,
    thread_name,
    utf16_length,
)
from loglens.functions.tokens import (
    clock_token,
    is_known_level,
    last_token,
    level_token,
    token_count,
    thread_token,
)

__all__ = [
    "bucket_of",
    "clock_ms",
    "clock_token",
    "first_match",
    "interval_label",
    "is_known_level",
    "is_strict_clock",
    "java_regex_is_valid",
    "label_of_ms",
    "last_token",
    "level_token",
    "matches",
    "thread_name",
    "thread_token",
    "token_count",
    "utf16_length",
]
