"""A minimal acyclic transducer: words in, token ids out, words' ends shared.

The automaton is built from sorted words (Daciuk and others, 2000). Each arc
knows how many words lie before it, so the arcs on a word's path add up to the
word's number, under which its ids are stored. All of it is one block of bytes
that processes can map into memory.
"""

from __future__ import annotations

import mmap
import os
import tempfile

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of the given words and ids, as bytes for :class:`Lexicon`."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]  # open states along the last word

    def close(depth: int, word: bytes) -> None:
        """Settles the states below ``depth``; equal ones become one."""
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in register:
                register[key] = len(nodes)
                nodes.append(key)
            path[-1][1].append((word[len(path) - 1], register[key]))

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    nodes.append((path[0][0], tuple(path[0][1])))

    size = np.zeros(len(nodes), np.int64)  # words below each state; targets come before their sources
    arcs, first = [], [0]
    for k, (final, out) in enumerate(nodes):
        before = int(final)
        for label, target in out:
            arcs.append((label, target, before))
            before += int(size[target])
        size[k] = before
        first.append(len(arcs))
    labels, targets, skipped = np.array(arcs, np.int64).reshape(-1, 3).T
    ids = [entries[w] for w in words]
    parts = [
        np.array(first, np.uint32), targets.astype(np.uint32), skipped.astype(np.uint32),
        np.cumsum([0, *map(len, ids)]).astype(np.uint32), np.array([x for w in ids for x in w], np.uint32),
        np.array([final for final, _ in nodes], np.uint8), labels.astype(np.uint8),
    ]
    return np.array([len(x) for x in parts], np.uint32).tobytes() + b"".join(x.tobytes() for x in parts)


class Lexicon:
    """Looks words up in a compiled transducer that is mapped into memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:  # goes with the process
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view, at = memoryview(self._map), 28
        sizes = view[:at].cast("I").tolist()
        parts = []
        for size, width in zip(sizes, (4, 4, 4, 4, 4, 1, 1), strict=True):
            parts.append(view[at : at + size * width].cast("I" if width == 4 else "B"))
            at += size * width
        self._first, self._targets, self._skipped, self._from, self._ids, self._final, _ = parts
        self._labels = at - sizes[-1]
        self._root = sizes[5] - 1

    def get(self, word: bytes) -> list[int] | None:
        """The ids of a word, or None if the lexicon lacks it."""
        node, number = self._root, 0
        first, base, find = self._first, self._labels, self._map.find
        for k in range(len(word)):
            arc = find(word[k : k + 1], base + first[node], base + first[node + 1]) - base
            if arc < 0:
                return None
            number += self._skipped[arc]
            node = self._targets[arc]
        if not self._final[node]:
            return None
        return self._ids[self._from[number] : self._from[number + 1]].tolist()
