"""Defaults and parameter checks shared by every job."""

from __future__ import annotations

# The default search pattern: five to fifteen three-character units, each a
# lower-case triple ([a-c][e-g][0-3]) or an upper-case triple ([A-Z][5-9][f-w]).
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# Default bucket width in seconds.
DEFAULT_INTERVAL_SECONDS = 30

# The four severity levels a record may carry, in report order.
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

SECONDS_PER_DAY = 86_400
MS_PER_DAY = 86_400_000


def check_interval(interval_seconds: int) -> int:
    """Return the interval as an int, refusing anything below one second.

    Called before any data is read so that a bad setting fails fast.
    """
    if isinstance(interval_seconds, bool) or not isinstance(interval_seconds, int):
        raise TypeError(f"interval_seconds must be an int, got {interval_seconds!r}")
    if interval_seconds < 1:
        raise ValueError(f"interval_seconds must be at least 1, got {interval_seconds}")
    return interval_seconds


def check_pattern(pattern: str) -> str:
    """Return the pattern, refusing a missing one. Validity is checked by the JVM."""
    if pattern is None:
        raise ValueError("a search pattern is required")
    if not isinstance(pattern, str):
        raise TypeError(f"pattern must be a string, got {pattern!r}")
    return pattern
