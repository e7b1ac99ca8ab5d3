"""Removes lines that many sites share, found by the number of sites that hold them.

Each line is known by its hash. A HyperLogLog sketch per hash estimates how many
sites hold the line; sketches are built and merged by Spark's aggregation, so a
line in every document costs one small sketch for each task. Lines whose
estimate lies near the threshold are counted exactly. The document with the
smallest doc_id keeps the line, so nothing vanishes from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.tables import read_table

#: Sites from which a line counts as boilerplate.
SITES = 10
#: Estimates within this share of the threshold are checked by exact counts.
MARGIN = 0.2
#: Binary logarithm of a sketch's registers: a standard error of about 2 percent.
_REGISTERS = 11


def shared_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """(line_hash, keeper): lines on at least ``sites`` distinct sites, and the smallest doc_id that holds each."""
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line")).where(
        F.col("line").rlike(r"\S")
    ).select("doc_id", "site", F.xxhash64("line").alias("line_hash"))
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_REGISTERS))).alias("estimate"), F.min("doc_id").alias("keeper")
    ).where(F.col("estimate") >= (1 - MARGIN) * sites)
    sure = F.col("estimate") > (1 + MARGIN) * sites
    near = spread.where(~sure)
    exact = lines.join(near.select("line_hash"), "line_hash", "left_semi").select("line_hash", "site").where(
        "site is not null"
    ).distinct().groupBy("line_hash").count().where(F.col("count") >= sites)
    return spread.where(sure).select("line_hash", "keeper").union(
        near.join(exact, "line_hash", "left_semi").select("line_hash", "keeper")
    )


def remove_shared_lines(docs: DataFrame, *, site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` without the lines that ``sites`` or more sites hold, except in the first document of each.

    Adds ``n_lines_removed``; other columns stay as they are. Lines are equal if
    all their characters are, and blank ones always stay. A null text stays null
    and null sites count for nothing. Rows with a null doc_id keep a line only
    if no other row holds it. Rows that repeat a doc_id count as one document.
    """
    shared = shared_lines(docs, site, sites)
    held = docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x)))).alias("line_hash"))
    gone = (
        held.join(shared, "line_hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_hash").alias("_gone"))
    )
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~(F.array_contains("_gone", F.xxhash64(x)) & x.rlike(r"\S")))
    return (
        docs.drop("n_lines_removed").join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumn("_left", F.when(F.col("_gone").isNotNull(), left))
        .withColumn("n_lines_removed", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)))
        .withColumn("text", F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")))
        .drop("_id", "_gone", "_left")
    )


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus folder without the lines that many sources share."""
    return remove_shared_lines(read_table(spark, folder, "documents")).select("doc_id", "n_lines_removed", "text")
