"""Hard negatives for training embeddings, found with cover trees.

For each anchor, the vectors of its label with the largest inner products are its
positives. Its hard negatives are vectors of other labels whose inner product comes
close to that of a positive without exceeding it.

Vectors are dealt into blocks of bounded size, and each task builds the cover tree of
one block. Anchors first ask all blocks for their positives, then for what lies in the
window below each of them. A tree skips the balls whose bounds lie outside the window,
and the best of all blocks are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.cover_tree import CoverTree

#: Vectors of a block, and anchors that meet it in one task.
_BLOCK, _ANCHORS = 4096, 2048


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table.column(name).combine_chunks()
    return np.asarray(flat.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(flat), -1)


def _search(most: int, same_label: bool):
    def best(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        """The block's best rows for each query, by inner product within its window."""
        rows: list[tuple[int, int | None, int, float]] = []
        if vectors.num_rows and asked.num_rows:
            tree, queries = CoverTree(_matrix(vectors, "vector")), _matrix(asked, "query")
            ids, labels = (np.asarray(vectors.column(c).to_numpy(), np.int64) for c in ("vec_id", "label"))
            alike = {x: (labels == x) == same_label for x in set(asked.column("own_label").to_pylist())}
            for k, (anchor, positive, label, low, high) in enumerate(zip(*(asked.column(c).to_pylist() for c in ("anchor_id", "positive_id", "own_label", "low", "high")), strict=True)):
                for score, row in tree.best(queries[k], most, ids, alike[label] & (ids != anchor), low, high):
                    rows.append((anchor, positive, int(ids[row]), score))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], ["anchor_id", "positive_id", "vec_id", "score"])

    return best


def _best_of_all(vectors: DataFrame, queries: DataFrame, most: int, same_label: bool, blocks: int, rounds: int) -> DataFrame:
    """(anchor_id, positive_id, rank, vec_id, score): the ``most`` best vectors for each query, over all blocks."""
    # Vectors of different lengths have no inner product, so each length has blocks of its own.
    keys = ["length", "block", "turn"]
    dealt = vectors.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("turn"))
    sent = queries.select("*", F.size("query").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("anchor_id"), F.lit(rounds)).cast("int").alias("turn"))
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(_search(most, same_label), "anchor_id long, positive_id long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    An anchor's positives are the ``positives`` other rows of its label with the
    largest inner products. For each, up to ``negatives`` rows of other labels
    follow, the largest inner products first, among those from ``percent``
    percent of the positive's up to the positive's own. Ties go to the smaller vec_id.

    ``vectors`` needs vec_id, label and ``vector``. Rows with a null in any of
    these take no part, nor do empty vectors and those with a null or non-finite
    component. Of rows that share a vec_id, the one with the smallest label and
    vector counts. Scores are exact for whole numbers below 2**53. A
    vector only meets others of its length. An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        "vec_id is not null and label is not null and size(vector) > 0"
    ).where(finite).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    n_anchors = rows.where(anchors).count()
    blocks, rounds = max(1, math.ceil(rows.count() / _BLOCK)), max(1, math.ceil(n_anchors / _ANCHORS))
    asking = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"))
    anywhere = asking.select("*", F.lit(None).cast("long").alias("positive_id"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"))
    near = _best_of_all(rows, anywhere, positives, True, blocks, rounds).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))
    near = near.checkpoint()
    # No score lies between the bounds of a negative positive.
    below = asking.join(near, "anchor_id").where("high >= 0").withColumn("low", F.lit(percent) * F.col("high") / 100)
    found = _best_of_all(rows, below, negatives, False, blocks, rounds).join(near, ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
