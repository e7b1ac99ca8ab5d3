"""SimHash groups and shared lines against plain-Python versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
import xxhash

from loglens.llm import simhash
from loglens.llm.line_spread import remove_shared_lines


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree", [4096, 5])
def test_groups_match_brute_force(documents, monkeypatch, tree):
    monkeypatch.setattr(simhash, "_TREE", tree)
    rows = [(r.doc_id, fingerprint(r.text)) for r in documents.collect()]
    group = {p: p for _, p in rows}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    least = defaultdict(lambda: 10**9)
    for doc, p in rows:
        if doc is not None:
            least[root(p)] = min(least[root(p)], doc)
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(documents).collect()]
    assert sorted(got, key=str) == sorted(((d, f"{p:016x}", least[root(p)]) for d, p in rows), key=str)


def test_no_documents(documents):
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0
    assert remove_shared_lines(documents.limit(0)).count() == 0


def test_shared_lines_stay_in_their_first_document(spark):
    # Made-up documents: "all" is on 12 sites, "ten" on exactly 10, "nine" on 9.
    rows = [(k, "\n".join([f"own {k}", "all", "", *["ten"] * (k < 10), *["nine"] * (k < 9), "all"]), f"site{k}", "x") for k in range(12)]
    rows += [(20, None, "site1", "x"), (21, "all", None, "x"), (None, "nine", "site0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line_hash string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_shared_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert got[5] == ("own 5\n\nnine", 3)
    assert got[11] == ("own 11\n", 2)
    assert got[20] == (None, 0) and got[21] == ("", 1) and got[None] == ("nine", 0)
