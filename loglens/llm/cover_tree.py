"""Cover trees for inner products.

A vector is *augmented* by one component that gives all of them the same norm. The
angle between a query and an augmented vector then orders candidates as the inner
product does, and distances bound it: within a ball of radius r around c, the inner
product with q differs from that of c by at most \\|q\\| r.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Nodes with at most this many vectors are leaves, and so are those whose balls would hold fewer than ``_FEW`` on average.
LEAF, _FEW = 256, 32
#: The radius of a level's balls, as a share of that of the level above.
_SHRINK = 0.85


class CoverTree:
    """Nested balls over the rows of ``vectors``: each level's balls are smaller than those of the one above."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        norms = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
        self.centers, self.radii, self._children, self._members = [], [], [], []
        if len(points):
            distances = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
            waiting = [self._node(0, np.arange(len(points)), distances)]
            while waiting:
                node = waiting.pop()
                members, balls = self._members[node], []
                if len(members) <= LEAF or self.radii[node] == 0:
                    continue
                while len(members) and len(balls) * _FEW <= len(self._members[node]) - len(members) + 8 * _FEW:
                    distances = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(axis=1))
                    inside = distances <= _SHRINK * self.radii[node]
                    inside[0] = True
                    balls.append((members[0], members[inside], distances[inside]))
                    members = members[~inside]  # whatever is left begins a ball of its own
                if not len(members):
                    children = [self._node(*ball) for ball in balls]
                    self._children[node], self._members[node] = np.array(children), None
                    waiting += children
        self.centers, self.radii = vectors[np.array(self.centers, np.int64)], np.array(self.radii)

    def _node(self, center: int, members: np.ndarray, distances: np.ndarray) -> int:
        self.centers.append(center)
        self.radii.append(float(distances.max()))
        self._children.append(None)
        self._members.append(members)
        return len(self.radii) - 1

    def best(self, query: np.ndarray, most: int, ties: np.ndarray, allowed: np.ndarray, low: float = -np.inf, high: float = np.inf) -> list[tuple[float, int]]:
        """The ``most`` largest inner products from ``low`` to ``high``: (score, row), best first.

        Ties go to the row with the smaller value of ``ties``; rows that aren't
        ``allowed`` are left out. Nodes are opened in order of what they can
        hold at best, until that is less than what has been found.
        """
        if not len(self.radii):
            return []
        length = float(np.sqrt((query**2).sum()))
        found: list[tuple[float, int]] = []
        # Room for rounding, so that no node is skipped for it.
        room = 1e-9 * length * (float(np.abs(self.centers).max(initial=0)) * len(query) + 1)
        waiting = [(-np.inf, 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(found) == most and -bound < found[-1][0]:
                break
            members = self._members[node]
            if members is not None:
                members = members[allowed[members]]
                scores = self._vectors[members] @ query
                fits = (scores >= low) & (scores <= high)
                if len(found) == most:
                    fits &= scores >= found[-1][0]
                if np.count_nonzero(fits) > most:  # only the best of a leaf, ties included
                    fits &= scores >= np.partition(scores[fits], -most)[-most]
                if fits.any():
                    found += zip(scores[fits].tolist(), members[fits].tolist(), strict=True)
                    found = sorted(found, key=lambda x: (-x[0], ties[x[1]]))[:most]
                continue
            children = self._children[node]
            scores, reach = self.centers[children] @ query, length * self.radii[children] + room
            upper = np.minimum(scores + reach, high)
            for child in np.flatnonzero((scores + reach >= low) & (scores - reach <= high)).tolist():
                heapq.heappush(waiting, (-float(upper[child]), int(children[child])))
        return found
