"""Document quality: fixed rules, and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed word and byte n-grams, each
as a share of its text. Its scores are calibrated to probabilities on rows that
it wasn't trained on, and a document stays if the probability of label 1 reaches
a fixed threshold. Texts are scored in Arrow batches, all of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashed_text import BUCKETS, Sparse, char_grams, fit_logistic, lines, sigmoid, word_grams, words
from loglens.llm.labelled import labelled_sample
from loglens.llm.spans import SpanHashes, mix, packed, slices
from loglens.llm.tables import read_table

#: Labelled texts of each class that the classifier is trained on, at most.
TRAINING_TEXTS = 1500
#: Probability of good quality from which a document stays.
KEEP_FROM = 0.5
_SLICE = 1 << 20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FAMILIES = (char_grams, word_grams)


@dataclass
class QualityModel:
    """Weights for each family of n-grams, and the calibration of their sum."""

    weights: list[np.ndarray]
    slope: float
    offset: float

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        grams = [family(data, offsets) for family in _FAMILIES]
        raw = sum(g.sums(w) / np.maximum(np.diff(g.edges), 1) for w, g in zip(self.weights, grams, strict=True))
        return sigmoid(self.slope * raw + self.offset)


def train(texts: list[bytes], good: np.ndarray) -> QualityModel:
    """A model from labelled texts; every third one only calibrates.

    Without texts of both labels every text gets probability 1.
    """
    held = np.arange(len(texts)) % 3 == 2
    if any(len(set(good[x])) < 2 for x in (held, ~held)):
        return QualityModel([np.zeros(BUCKETS) for _ in _FAMILIES], 0.0, 60.0)
    weights, raw = [], np.zeros(held.sum())
    for family in _FAMILIES:
        counts = Sparse.of([t for t, h in zip(texts, held, strict=True) if not h], family)
        counts = counts.only(counts.columns_telling(good[~held], 1 << 13, 5))
        w, _ = fit_logistic(counts, 100 * counts.count / counts.sizes[counts.row], good[~held])
        weights.append(100 * w)
        others = Sparse.of([t for t, h in zip(texts, held, strict=True) if h], family)
        raw += np.bincount(others.row, weights[-1][others.column] * others.count, len(raw)) / np.maximum(others.sizes, 1)
    return QualityModel(weights, *_calibrate(raw, good[held]))


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt's method)."""
    middle, spread = score.mean(), score.std() + 1e-9
    x = np.column_stack([(score - middle) / spread, np.ones(len(score))])
    ones = good.sum()
    target = np.where(good > 0, (ones + 1) / (ones + 2), 1 / (len(good) - ones + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """What the fixed rules count in each text."""
    n = len(offsets) - 1
    starts, ends = words(data, offsets)
    hashes = SpanHashes(data)
    word, row = hashes.of(starts, ends), np.searchsorted(offsets, starts, "right") - 1
    within = np.append(0, np.cumsum(ends - starts))[np.searchsorted(starts, offsets)]
    # Bytes of a word that start a character; white space is never one of the others.
    later = np.append(0, np.cumsum((data & 0xC0) == 0x80))[offsets]
    repeated = np.zeros(len(word), bool)
    if len(word) > 2:
        whole = np.flatnonzero(row[2:] == row[:-2])
        three = mix(mix(word[whole] + np.uint64(1)) + word[whole + 1]) + word[whole + 2]
        twice = whole[_counts(row[whole], three) > 1]
        for step in range(3):
            repeated[twice + step] = True
    line_row, a, b = lines(data, offsets)
    filled = np.searchsorted(starts, b) > np.searchsorted(starts, a)
    line_row, line = line_row[filled], hashes.of(a[filled], b[filled])
    first = np.unique(np.stack([line_row.astype(np.uint64), line], axis=1), axis=0)[:, 0] if len(line) else line
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": np.diff(within) - np.diff(later),
        "n_symbols": np.diff(np.append(0, np.cumsum(_SYMBOL[data]))[offsets]),
        "n_dup_lines": np.bincount(line_row, minlength=n) - np.bincount(first.astype(np.int64), minlength=n),
        "n_repeat_words": np.bincount(row[repeated], minlength=n),
    }


def _counts(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each value stands in its row."""
    if not len(row):
        return np.zeros(0, np.int64)
    order = np.lexsort((value, row))
    r, v = row[order], value[order]
    first = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (v[1:] != v[:-1])))
    sizes = np.diff(first, append=len(order))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.repeat(sizes, sizes)
    return counts


def with_quality(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Each document with its counts, ``base_failed``, ``quality`` and ``kept``.

    A document fails the fixed rules with under 50 words, or if over half of
    them lie in three-word runs found twice. It is kept if it passes them and
    its probability of good quality is at least ``keep_from``. A null text is
    empty. Columns of these names that ``docs`` has already are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in docs.columns if c not in {*names, "base_failed", "quality", "kept"}]
    docs = docs.select(*rest)
    schema = docs.select("*", *[F.lit(0).cast("long").alias(c) for c in names], F.lit(True).alias("base_failed"), F.lit(0.0).alias("quality"), F.lit(True).alias("kept")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, _SLICE):
                text, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                counts = base_counts(text, at)
                failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
                quality = shared.value.probability(text, at)
                added = [*(counts[c].astype(np.int64) for c in names), failed, quality, ~failed & (quality >= keep_from)]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, *map(pa.array, added)], schema.names)

    return docs.mapInArrow(score, schema)


def trained_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """A model trained on at most ``most`` texts of each quality label."""
    texts, good, _ = labelled_sample(docs, labels, "quality", most)
    return train(texts, good)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    model = trained_on(docs, read_table(spark, folder, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
