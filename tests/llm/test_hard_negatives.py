"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import hard_negatives as module
from loglens.llm.cover_tree import CoverTree
from loglens.llm.hard_negatives import hard_negatives


def expected(rows, positives=5, negatives=5):
    rows = [(k, label, np.array(v)) for k, label, v in rows if None not in (k, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        scored = sorted(((-float(w @ v), k, other) for k, other, w in rows if k != anchor and len(w) == len(v)))
        for high, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 80 * -high <= 100 * -x[0] <= 100 * -high][:negatives]
            found += [(anchor, positive, rank, k, -high, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 60])
def test_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "_BLOCK", block)
    monkeypatch.setattr(module, "_ANCHORS", 15)
    rng = np.random.default_rng(3)
    centers = rng.normal(0, 6, (7, 6))
    # Made-up whole-number vectors with many ties, equal vectors and odd rows.
    rows = [(k, int(rng.integers(0, 4)), np.floor(centers[rng.integers(0, 7)] + rng.normal(0, 1.5, 6)).tolist()) for k in range(400)]
    rows += [(400 + k, k % 3, [5.0, -3.0, 2.0, 0.0, 1.0, 4.0]) for k in range(60)]
    rows += [(500, None, [1.0] * 6), (None, 1, [1.0] * 6), (510, 1, None), (520, 1, []), (530, 1, [1.0, None] * 3), (540, 1, [math.nan] * 6), (550, 2, [math.inf] * 6)]
    rows += [(560, 1, [0.0] * 6), (570, 1, [2.0, 3.0]), (571, 1, [3.0, 3.0]), (572, 2, [2.0, 3.0]), (580, 9, [9.0] * 6), rows[0]]
    vectors = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, label int, vector array<double>, length int, score int")
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == expected(rows[:-1])


def test_tree_skips_what_lies_outside_the_window():
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(k * 50, 1, (500, 3)) for k in range(8)])
    tree = CoverTree(vectors)
    opened = []
    tree._members = type("Seen", (list,), {"__getitem__": lambda self, k: (opened.append(k), list.__getitem__(self, k))[1]})(tree._members)
    query = np.ones(3)
    found = tree.best(query, 5, np.arange(len(vectors)), np.ones(len(vectors), bool), low=400, high=460)
    scores = vectors @ query
    assert [s for s, _ in found] == sorted(scores[(scores >= 400) & (scores <= 460)], reverse=True)[:5]
    assert len(opened) < len(tree.radii) / 4


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, label int, vector array<float>"), F.lit(True)).collect() == []
