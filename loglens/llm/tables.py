"""Reading corpus tables and sizing the groups that operators work on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def total_bytes(texts: DataFrame, column: str) -> int:
    """Bytes of all values of a text column."""
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def group_count(total: int | None, spark: SparkSession, group_bytes: int) -> int:
    """Number of groups so that each holds about ``group_bytes`` of ``total``.

    Never under the session's shuffle partitions, so small tables use every core.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil((total or 0) / group_bytes))
