"""Words, lines and hashed n-grams of many texts at once, and linear models over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from loglens.llm.spans import SpanHashes, mix, slices

#: Hashed features of one family fall into this many buckets.
BUCKETS = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of letters: a to z, and those of characters beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Grams:
    """Hashed features in text order; ``edges`` cuts them by text."""

    buckets: np.ndarray
    edges: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the features' weights in each text."""
        return np.diff(np.append(0.0, np.cumsum(weights[self.buckets], dtype=np.float64))[self.edges])


def _runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; none crosses from one text to the next."""
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(inside))]
    begin[cut] = inside[cut]
    end[cut - 1] = inside[cut - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but ASCII white space."""
    return _runs(~_SPACE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each line that holds a byte."""
    starts, ends = _runs(data != 0x0A, offsets)
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-cases the UTF-8 letters of ASCII and Latin-1."""
    data = data.copy()
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]
    data[second] += 0x20
    return data


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 18)).astype(np.int32)


def char_grams(data: np.ndarray, offsets: np.ndarray) -> Grams:
    """Runs of four bytes."""
    n = max(0, len(data) - 3)
    wide = data.astype(np.uint32)
    packed = wide[:n] | wide[1 : n + 1] << 8 | wide[2 : n + 2] << 16 | wide[3 : n + 3] << 24
    buckets = ((packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)).astype(np.int32)
    inside = np.ones(n, bool)
    for back in (1, 2, 3):  # starts from which a run leaves its text
        at = offsets[1:] - back
        inside[at[(at >= 0) & (at < n)]] = False
    kept = np.append(0, np.cumsum(inside))
    return Grams(buckets[inside], kept[np.minimum(offsets, n)])


def word_grams(data: np.ndarray, offsets: np.ndarray) -> Grams:
    """Words, and pairs of neighbouring words."""
    starts, ends = words(data, offsets)
    hashes = SpanHashes(data).of(starts, ends)
    pairs = hashes.copy()  # a text's last word stands for itself twice
    row = np.searchsorted(offsets, starts, "right")
    same = row[1:] == row[:-1]
    pairs[:-1][same] = mix(hashes[:-1][same] * np.uint64(3) + hashes[1:][same])
    edges = np.searchsorted(starts, offsets)
    return Grams(_bucket(np.column_stack([hashes, pairs]).ravel()), 2 * edges)


def word_beginnings(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8)) -> Grams:
    """Lower-cased runs of letters, whole and cut to their first bytes."""
    data = lower(data)
    starts, ends = _runs(_LETTER[data], offsets)
    hashes = SpanHashes(data)
    found = [hashes.of(starts, ends) + np.uint64(1)]
    found += [hashes.of(starts, np.minimum(starts + size, ends)) for size in sizes]
    edges = np.searchsorted(starts, offsets)
    return Grams(_bucket(mix(np.column_stack(found).ravel())), len(found) * edges)


@dataclass
class Sparse:
    """Counts of features in texts: entry k counts ``column[k]`` in ``row[k]``."""

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    #: Features of each text, repeats included.
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], family: Callable[[np.ndarray, np.ndarray], Grams]) -> Sparse:
        """Counts one family of features, some texts at a time."""
        offsets = np.cumsum([0, *map(len, texts)])
        parts = []
        for a, b in slices(offsets, 1 << 19):
            grams = family(np.frombuffer(b"".join(texts[a:b]), np.uint8), offsets[a : b + 1] - offsets[a])
            sizes = np.diff(grams.edges)
            key, count = np.unique(np.repeat(np.arange(b - a), sizes) * BUCKETS + grams.buckets, return_counts=True)
            parts.append(((key // BUCKETS + a).astype(np.int32), (key % BUCKETS).astype(np.int32), count.astype(np.float32), sizes))
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def only(self, columns: np.ndarray) -> Sparse:
        """The same texts with the given features alone."""
        kept = np.zeros(BUCKETS, bool)
        kept[columns] = True
        which = kept[self.column]
        return Sparse(self.row[which], self.column[which], self.count[which], self.sizes)

    def columns_telling(self, label: np.ndarray, most: int, least_rows: int) -> np.ndarray:
        """The features whose presence goes most clearly with a label, strongest first."""
        ones = np.bincount(self.column, label[self.row], BUCKETS)
        rows = np.bincount(self.column, minlength=BUCKETS)
        share = label.mean()
        clear = np.abs(ones - rows * share) / np.sqrt(np.maximum(rows, 1) * max(share * (1 - share), 1e-9))
        clear[rows < least_rows] = 0
        best = np.argsort(-clear, kind="stable")[:most]
        return best[clear[best] > 2]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.clip(x, -60, 60)))


def fit_logistic(x: Sparse, values: np.ndarray, target: np.ndarray, steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights (one for each bucket) and bias of a logistic regression on soft labels.

    Full gradients with Adam steps; both classes weigh the same.
    """
    weights, bias = np.zeros(BUCKETS), 0.0
    used, column = np.unique(x.column, return_inverse=True)
    w, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    each = np.where(target > 0.5, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    for step in range(1, steps + 1):
        error = (sigmoid(np.bincount(x.row, w[column] * values, len(x.sizes)) + w[-1]) - target) * each
        gradient = np.append(np.bincount(column, error[x.row] * values, len(used)), error.sum())
        gradient[:-1] += decay * w[:-1] / max(len(used), 1)
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        w -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8) / np.sqrt(step)
    weights[used] = w[:-1]
    return weights, float(w[-1] + bias)
