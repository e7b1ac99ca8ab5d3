"""Sinks: delimited report files, interval-count files and quarantine tables."""

from loglens.sinks.files import (
    parse_interval_count_lines,
    read_interval_count_files,
    write_csv_report,
    write_interval_counts,
    write_quarantine,
    write_report,
    write_tsv_report,
)

__all__ = [
    "parse_interval_count_lines",
    "read_interval_count_files",
    "write_csv_report",
    "write_interval_counts",
    "write_quarantine",
    "write_report",
    "write_tsv_report",
]
