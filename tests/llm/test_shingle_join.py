"""Links by shared shingles against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from loglens.llm import shingle_join
from loglens.llm.shingle_join import linked_documents


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = defaultdict(lambda: 10**9)
    for k, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(k)] = min(least[find(k)], doc)
    return sorted(((doc, len(s), least.get(find(k))) for k, ((doc, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


@pytest.fixture(scope="module")
def edited_copies():
    """Made-up texts: clusters of edited copies, chains of ever more edits, a passage in many texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \t", "one two", "One  TWO", "two one", "É é five words here", "é É five words here"]
    for size in (12, 40, 90, 200):
        words = [word() for _ in range(size)]
        for _ in range(22):
            texts.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(size)] = word()
    base = [word() for _ in range(150)]
    for _ in range(60):
        words = base.copy()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(150)] = word()
        texts.append(" ".join(words))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(1, 40))]) for _ in range(60)]
    rows = list(enumerate(texts))
    return rows + [rows[12], (None, texts[13]), (None, "no other text is like this"), (None, None), (3, texts[-1])]


@pytest.mark.parametrize(("pairs_each", "crowd"), [(4, 256), (0, 5)])
def test_links_match_all_pairs(spark, edited_copies, monkeypatch, pairs_each, crowd):
    monkeypatch.setattr(shingle_join, "_PAIRS_EACH", pairs_each)
    monkeypatch.setattr(shingle_join, "_CROWD", crowd)
    monkeypatch.setattr(shingle_join, "_BLOCK", 12)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in edited_copies], "doc_id long, text string, shingles string, `group` int")
    assert sorted(map(tuple, linked_documents(docs, group_bytes=4000).collect()), key=str) == expected(edited_copies)


def test_no_documents(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
