"""Sources: log tables, log text files, saved interval counts and run settings."""

from loglens.sources.corpus import (
    deliveries,
    read_log_text,
    read_logs,
    visible_deliveries,
)
from loglens.sources.tables import read_table

__all__ = ["deliveries", "read_log_text", "read_logs", "read_table", "visible_deliveries"]
