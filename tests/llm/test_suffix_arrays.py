"""Suffix arrays, and passage removal against a brute-force search."""

from __future__ import annotations

import hashlib

import numpy as np

from loglens.llm.repeated_passages import remove_repeated_passages
from loglens.llm.suffix_array import common_prefixes, suffix_array


def test_order_and_common_prefixes_of_random_texts():
    rng = np.random.default_rng(1)
    for turn in range(1500):
        text = rng.integers(0, rng.integers(2, 7), rng.integers(0, 60))
        if turn % 3 == 0:
            text = np.tile(text[: len(text) // 5 + 1], 5)
        order = suffix_array(text)
        suffixes = [text[k:].tolist() for k in range(len(text))]
        assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        shared = common_prefixes(text, order)
        for before, here in zip(order[:-1], order[1:], strict=True):
            a, b = suffixes[before], suffixes[here]
            same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[here] == same


def expected_cuts(rows):
    rows = [(10**9 if d is None else d, (t or "").encode()) for d, t in rows]
    first = {}
    for doc, text in rows:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], doc), doc)
    for doc, text in rows:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(x for x, g in zip(text, gone, strict=True) if not g)
        yield doc, len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()


def test_passages_match_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for group_bytes in (2_000, 1 << 20):
        found = remove_repeated_passages(documents, group_bytes=group_bytes).collect()
        got = [(10**9 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found]
        assert sorted(got) == sorted(expected_cuts(rows))
    whole = remove_repeated_passages(documents, whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)


def test_no_documents(documents):
    assert remove_repeated_passages(documents.limit(0)).count() == 0
