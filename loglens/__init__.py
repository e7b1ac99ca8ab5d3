"""loglens: application-log analytics on Apache Spark.

Log lines are read as DataFrames, split into positional fields with built-in
column expressions, and reduced to reports: message counts per level, level
histograms per n-second interval of the day, intervals ranked by pattern-matching
ERROR messages, longest matching payloads, plus data-quality, per-host,
approximate, streaming and incremental variants of those reports.

Every step is a DataFrame transformation made of JVM-side expressions, so
Catalyst plans the scans, partial aggregates and exchanges.
"""

from loglens.config import DEFAULT_INTERVAL_SECONDS, DEFAULT_PATTERN, LEVELS

__all__ = ["DEFAULT_INTERVAL_SECONDS", "DEFAULT_PATTERN", "LEVELS"]
