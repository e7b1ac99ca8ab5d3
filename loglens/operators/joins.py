"""Joins against small side tables with a checked size.

A side table is broadcast only after counting it: below the bound every
executor gets a copy and the large side is never shuffled; above it the join
falls back to a shuffle join, which adaptive execution may still convert or
split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table broadcast to every executor, in bytes of its values.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``side`` for broadcast when its values take at most ``max_bytes``.

    Adding up their sizes runs one small job over the side table, a bounded
    cost paid once per query to guarantee the broadcast never grows with the
    large side.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in side.dtypes if kind == "string"]
    size = sum(texts, F.lit(16 * len(side.columns)))
    total = side.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(side) if total <= max_bytes else side


def hidden_file_ids(files: DataFrame) -> DataFrame:
    """Manifest entries whose file name (text after the last '/') starts with
    '.' or '_': in-progress copies, swap files and success markers."""
    name = F.substring_index(F.col("path"), "/", -1)
    hidden = name.startswith(".") | name.startswith("_")
    return files.where(hidden).select("file_id")


def file_attributes(files: DataFrame, *columns: str) -> DataFrame:
    """The requested manifest columns by file_id (unique in the manifest)."""
    return files.select("file_id", *columns)


def with_effective_host(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``eff_host``: the line's own host, else the host of its file, else NULL."""
    side = file_attributes(files, "host").select("file_id", F.col("host").alias("file_host"))
    joined = df.join(broadcast_if_small(side), "file_id", "left")
    return joined.withColumn("eff_host", F.coalesce("host", "file_host")).drop("file_host")
