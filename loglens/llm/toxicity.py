"""Toxicity scores learnt by weak supervision.

1. *Voters* are mined from labelled texts: words (a lexicon) and word beginnings
   (patterns) that stand mostly in toxic ones. A voter says "toxic" where it
   finds its string and "clean" elsewhere.
2. A generative label model weighs them. From the votes alone, expectation-
   maximisation estimates how often each voter fires on toxic and on clean texts.
   Votes that still agree within a class count as one, by their estimated
   correlations. Of the given labels only the share of
   toxic ones plays a part here, so wrong ones are put right.
3. A linear classifier over hashed words and word beginnings, as shares of a
   text, learns the model's posterior labels. It scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashed_text import BUCKETS, Sparse, fit_logistic, sigmoid, word_beginnings
from loglens.llm.labelled import labelled_sample, unlike_texts
from loglens.llm.spans import packed, slices
from loglens.llm.tables import read_table

#: Labelled texts of each class that the model is trained on, at most.
TRAINING_TEXTS = 2500
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
#: Voters, at most.
VOTERS = 300
#: Cues that the classifier weighs, at most.
FEATURES = 300
#: Features added to each text's number, those of ten words, keep short texts from extreme shares.
_ADDED = 70
#: A voter fires at least this many times as often on toxic texts as on clean ones.
_TELLING = 5
#: Correlation within a class from which voters share their say.
_TOGETHER = 0.5
_SLICE = 1 << 20


@dataclass
class LabelModel:
    """How often each voter fires on toxic and clean texts, and what its vote counts."""

    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray
    share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts are toxic, given their rows of votes."""
        fired = np.log(self.toxic / self.clean) * self.weight
        silent = np.log((1 - self.toxic) / (1 - self.clean)) * self.weight
        return sigmoid(votes @ (fired - silent) + silent.sum() + np.log(self.share / (1 - self.share)))


def fit_label_model(votes: np.ndarray, share: float | None = None, rounds: int = 40) -> LabelModel:
    """Estimates accuracies and correlations of voters from their votes alone.

    ``votes`` has a row for each text and a column for each voter. The rounds
    set out from the number of votes: the more say "toxic", the likelier it is.
    ``share`` is that of toxic texts, if known; few voters can't tell it.
    """
    fired = votes.sum(axis=1)
    posterior = np.clip(fired / (fired + 1), 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        model = _estimated(votes, posterior, weight, share)
        after = model.posterior(votes)
        if np.abs(after - posterior).max() < 1e-4:
            break
        posterior = after
    # What is left of a vote when its class is known; rests that go together are one piece of evidence.
    rest = votes - np.outer(posterior, model.toxic) - np.outer(1 - posterior, model.clean)
    spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
    correlation = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 1)
    return _estimated(votes, posterior, 1 / np.where(correlation < _TOGETHER, 0, correlation).sum(axis=0), share)


def _estimated(votes: np.ndarray, posterior: np.ndarray, weight: np.ndarray, share: float | None) -> LabelModel:
    """Rates of the voters, given how likely each text is toxic."""
    ones, zeros = posterior.sum(), (1 - posterior).sum()
    toxic, clean = (posterior @ votes + 0.5) / (ones + 1), ((1 - posterior) @ votes + 0.5) / (zeros + 1)
    share = float(np.clip(ones / len(votes) if share is None else share, 0.01, 0.99))
    # Toxic texts of one language share no words with those of another: without this bound, one language would become the class.
    most = np.minimum((share * toxic + (1 - share) * clean) / (share + (1 - share) / _TELLING), 0.99)
    weak = toxic < _TELLING * clean
    return LabelModel(np.where(weak, most, toxic), np.where(weak, most / _TELLING, clean), weight, share)


@dataclass
class ToxicityModel:
    """Weights of hashed features, and the bias of their sum."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        grams = word_beginnings(data, offsets)
        return sigmoid(grams.sums(self.weights) / (np.diff(grams.edges) + _ADDED) + self.bias)


def train(texts: list[bytes], toxic: np.ndarray, share: float) -> ToxicityModel:
    """A model from labelled texts; ``share`` is that of toxic texts in the corpus.

    Without labelled texts of both classes every text scores 0.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -60.0)
    own = unlike_texts(texts)
    texts, toxic = [texts[k] for k in own], toxic[own]
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -60.0)
    counts = Sparse.of(texts, word_beginnings)
    telling = counts.columns_telling(toxic, 1 << 14, 4)
    ones = np.bincount(counts.column, toxic[counts.row], BUCKETS) / toxic.sum()
    zeros = np.bincount(counts.column, 1 - toxic[counts.row], BUCKETS) / (1 - toxic).sum()
    telling = telling[ones[telling] > _TELLING * zeros[telling]][:FEATURES]
    votes = _voters(counts, telling)
    if not votes.shape[1]:
        return ToxicityModel(np.zeros(BUCKETS), -60.0)
    posterior = fit_label_model(votes, toxic.mean()).posterior(votes)
    x = counts.only(telling)
    scale = 1000.0
    weights, bias = fit_logistic(x, scale * x.count / (x.sizes + _ADDED)[x.row], posterior, steps=250)
    # Given labels only set the scale of the scores.
    margins = np.bincount(x.row, weights[x.column] * scale * x.count / (x.sizes + _ADDED)[x.row], len(texts)) + bias
    slope, shift = _calibrated(margins, toxic)
    drawn = toxic.mean()
    shift += np.log(max(share, 1e-3) / max(1 - share, 1e-3)) - np.log(drawn / (1 - drawn))  # the corpus holds fewer toxic texts than the sample
    return ToxicityModel(slope * scale * weights, slope * bias + shift)


def _calibrated(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of label 1, by Newton's method."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ w)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (labels - p) - 1e-3 * (w - [1, 0]))
        w = w + np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def _voters(counts: Sparse, cues: np.ndarray) -> np.ndarray:
    """The votes of up to VOTERS cues: a column for each, 1 where a text holds it.

    A cue that nearly always stands with a stronger one (a word and its own
    beginning) gets no vote.
    """
    voters = cues[: 4 * VOTERS]
    place = np.full(BUCKETS, -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(counts.sizes), len(voters)), np.float32)
    cast = place[counts.column] >= 0
    votes[counts.row[cast], place[counts.column[cast]]] = 1
    both, sizes = votes.T @ votes, votes.sum(axis=0)
    alike = both / np.maximum(sizes[:, None] + sizes[None, :] - both, 1) > 0.6
    chosen: list[int] = []
    for k in range(len(voters)):
        if len(chosen) < VOTERS and not alike[k, chosen].any():
            chosen.append(k)
    return votes[:, chosen]


def with_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, score, predicted): the probability that each text is toxic, and the verdict.

    A null text is empty; an empty text gets the score of one without any cue.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, _SLICE):
                found = shared.value.score(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(found), pa.array((found >= toxic_from).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def trained_on(docs: DataFrame, labels: DataFrame, where: Column | None = None, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model trained on at most ``most`` labelled texts of each class, among the ids that ``where`` allows."""
    return train(*labelled_sample(docs, labels, "toxic", most, where))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a corpus folder.

    A third of the ids, by checksum, is held out of training, so that scores
    can be judged there.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = trained_on(docs, read_table(spark, folder, "labels"), ~held_out)
    return with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
