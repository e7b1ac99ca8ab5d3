"""Structured Streaming versions of the reports, for lines that keep arriving."""

from loglens.streaming.jobs import (
    LOG_LINE_SCHEMA,
    error_intervals_stream,
    first_deliveries,
    level_counts_by_interval_stream,
    level_counts_stream,
    publish_each_batch,
    read_first_arrivals,
    read_line_stream,
    read_published,
    start_first_arrivals,
    visible_error_counts,
    visible_interval_counts,
    visible_level_counts,
)

__all__ = [
    "LOG_LINE_SCHEMA",
    "error_intervals_stream",
    "first_deliveries",
    "level_counts_by_interval_stream",
    "level_counts_stream",
    "publish_each_batch",
    "read_first_arrivals",
    "read_line_stream",
    "read_published",
    "start_first_arrivals",
    "visible_error_counts",
    "visible_interval_counts",
    "visible_level_counts",
]
