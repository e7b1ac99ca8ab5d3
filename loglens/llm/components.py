"""Connected components of a large graph, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import new_work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours, until nothing changes: the graph has become stars.
    The number of rounds grows with the logarithm of the graph. A round is
    written to the shared checkpoint folder, so a lost executor costs no more
    than the round at work. Links of a node to itself and nulls are ignored.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{name}")
        stored = spark.read.schema(edges.schema).parquet(f"{folder}/{name}")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    # u > v from here on.
    edges, state = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "0"
    )
    turn = 0
    while state[0]:
        turn += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges, after = written(
            large.join(small, "u").select(F.explode(F.array(
                F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
            )).alias("x")).select("x.*").where("u != v").distinct(), str(turn)
        )
        if after == state:
            break
        state = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
