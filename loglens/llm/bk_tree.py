"""BK-trees over 64-bit fingerprints: children keyed by Hamming distance to their parent.

A forest of trees is built and searched level by level for all its members at
once, each level in a few NumPy steps.
"""

from __future__ import annotations

import numpy as np

from loglens.llm.spans import expand


class BKForest:
    """One BK-tree for each tree number, over the fingerprints that carry it."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        n = len(prints)
        self._root = np.full(int(tree.max()) + 1 if n else 0, -1, np.int64)
        key = np.zeros(n, np.int64)
        rest, below = np.arange(n), tree.astype(np.int64)
        top = True
        while len(rest):
            order = np.argsort(below, kind="stable")
            rest, below = rest[order], below[order]
            first = np.append(True, below[1:] != below[:-1])
            nodes = rest[first]
            if top:
                self._root[below[first]] = nodes
            else:
                key[nodes] = below[first]
            parent = np.repeat(nodes, np.diff(np.flatnonzero(first), append=len(rest)))
            rest, parent = rest[~first], parent[~first]
            below = parent * 65 + np.bitwise_count(prints[rest] ^ prints[parent])
            if top:
                key[nodes] = -1
            top = False
        # Children in order of (parent, distance), so that a range of distances is one slice.
        self._children = np.argsort(key, kind="stable")
        self._keys = key[self._children]

    def search(self, prints: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) within ``radius`` bits, each query in its own tree."""
        query, node = np.arange(len(prints)), self._root[tree]
        queries, members = [], []
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            queries.append(query[near])
            members.append(node[near])
            low = np.searchsorted(self._keys, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self._keys, node * 65 + np.minimum(distance + radius, 64), "right")
            node = self._children[expand(low, high - low)]
            query = np.repeat(query, high - low)
        return np.concatenate([np.zeros(0, np.int64), *queries]), np.concatenate([np.zeros(0, np.int64), *members])


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a[i] and b[i]; a label is its set's smallest member."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
