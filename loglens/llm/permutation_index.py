"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order: near vectors see the
pivots in nearly the same order. Vectors are dealt into blocks. Each block posts
its vectors in one inverted file for each pivot, with the pivot's place in their
order. A query reads the files of its own pivots, which gives the footrule
distance between its order and that of every vector. The best part of a block is
ranked again by exact cosine, and the best of all blocks are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.spans import expand
from loglens.llm.tables import read_table

#: Pivots, and how many of them a vector's order keeps.
PIVOTS, ORDER = 256, 64
#: Share of a block that is ranked by exact cosine, and how many vectors at least; ties come on top.
RERANK, _LEAST = 0.15, 200
#: Vectors from which pivots are chosen.
_SAMPLE = 2048
#: Vectors of a block, and queries that meet it in one task.
_BLOCK, _QUERIES = 8192, 4096


def _units(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    rows = np.asarray(flat.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _orders(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :ORDER]


def _spread_out(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS directions from a sample, each the farthest from those before it."""
    units = np.unique(sample / np.linalg.norm(sample, axis=1)[:, None], axis=0)
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(PIVOTS, len(units)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _search(pivots, nearest: int):
    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if vectors.num_rows and queries.num_rows:
            points, asked = _units(vectors.column("vector")), _units(queries.column("vector"))
            ids, query_ids = (np.asarray(t.column("vec_id").to_numpy(), np.int64) for t in (vectors, queries))
            order = _orders(points, pivots.value)
            kept = order.shape[1]
            by = np.argsort(order.ravel(), kind="stable")
            post, place = by // kept, by % kept
            files = np.searchsorted(order.ravel()[by], np.arange(len(pivots.value) + 1))
            most = max(_LEAST, math.ceil(RERANK * len(ids)))
            for k, pivot in enumerate(_orders(asked, pivots.value)):
                sizes = files[pivot + 1] - files[pivot]
                at = expand(files[pivot], sizes)
                # A pivot outside an order stands right after it. So the footrule distance is the same
                # number for all vectors, less twice this sum over the pivots in both orders.
                both = kept - np.maximum(np.repeat(np.arange(kept), sizes), place[at])
                closeness = np.bincount(post[at], both, len(ids))
                # All that are as close as the last one belong to the part: scaled copies share one closeness.
                least = np.partition(closeness, len(ids) - most)[len(ids) - most] if most < len(ids) else 0
                chosen = np.flatnonzero(closeness >= least)
                chosen = chosen[ids[chosen] != query_ids[k]]
                score = (points[chosen] * asked[k]).sum(axis=1)  # row by row: equal vectors get equal scores
                top = np.lexsort((ids[chosen], -score))[: 2 * nearest]
                found.append((np.full(len(top), query_ids[k]), ids[chosen][top], score[top]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, nearest: int = 5) -> DataFrame:
    """The ``nearest`` vectors by cosine for each query: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` and ``embedding``; a query's own vec_id is not
    among its neighbours. Ties go to the smaller vec_id. Vectors that are null,
    empty, zero or hold a null or non-finite component take no part, nor does a
    null vec_id. Repeated rows count once. Of vectors with the same components
    only the ``nearest`` + 1 smallest ids can be neighbours, so no more are
    indexed. All vectors must have the same length.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.select("vec_id", vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
        )

    spark = vectors.sparkSession
    # Pivots come from a sample of fixed size, the first vectors by a hash of the id.
    points, asked = usable(vectors), usable(queries).distinct()
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).collect()
    schema = "query_id long, vec_id long, score double"
    if sample:
        pivots = spark.sparkContext.broadcast(_spread_out(np.array([r["vector"] for r in sample])))
        same = Window.partitionBy("vector").orderBy("vec_id")
        indexed = points.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= nearest + 1).drop("copy")
        blocks = math.ceil(points.count() / _BLOCK)
        rounds = max(1, math.ceil(asked.count() / _QUERIES))
        # Every block of vectors meets every block of queries, in a task of its own.
        dealt = indexed.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
        sent = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int").alias("round"))
        found = dealt.groupBy("block", "round").cogroup(sent.groupBy("block", "round")).applyInArrow(_search(pivots, nearest), schema)
    else:
        found = spark.createDataFrame([], schema)
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all of them."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
