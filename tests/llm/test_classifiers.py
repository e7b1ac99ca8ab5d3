"""Quality counts against plain Python, and both classifiers on texts they weren't trained on."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import quality, toxicity


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_plain_python(documents, made_up_texts):
    texts = [*made_up_texts, "a b c\na b c\n\n \n a b c\na b c#\r\nx|y", "w " * 80]
    docs = documents.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.train([], quality.np.zeros(0))
    for r in quality.with_quality(docs, model).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id])
        assert r.kept != r.base_failed
    assert quality.with_quality(docs.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: bad ones are noisy, toxic ones hold words with two made-up beginnings."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices(["ba", "lo", "mi", "ter", "un", "so"], k=rng.randint(1, 4)))
    rows = []
    for k in range(900):
        words = [word() for _ in range(rng.randint(60, 160))]
        bad, toxic = k % 5 == 0, k % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["zork", "vrax"]) + word()
        rows.append((k, " ".join(w + rng.choice(["##", "%%"]) if bad else w for w in words), int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


def test_classifiers_on_held_out_texts(labelled):
    seen, held = labelled.where("doc_id % 3 != 1"), labelled.where("doc_id % 3 = 1").drop("quality", "toxic")
    truth = labelled.select("doc_id", F.col("quality").alias("good"), "toxic")
    scored = quality.with_quality(held, quality.trained_on(labelled, seen)).join(truth, "doc_id").collect()
    assert sum(r.kept == (r.good == 1) for r in scored) > 0.97 * len(scored)
    model = toxicity.trained_on(labelled, labelled, F.col("doc_id") % 3 != 1)
    scored = toxicity.with_toxicity(held, model).join(truth, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in scored) > 0.97 * len(scored)


def test_without_labels_nothing_is_toxic(labelled, spark):
    model = toxicity.trained_on(labelled, labelled.limit(0))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "zork")], "doc_id long, text string")
    assert {r.predicted for r in toxicity.with_toxicity(odd, model).collect()} == {0}


def test_votes_put_wrong_labels_right():
    """Invented texts, of which every tenth has the wrong label."""
    rng = np.random.default_rng(6)
    truth = np.arange(1500) % 4 == 0
    words = [[*rng.choice([f"plain{k}" for k in range(300)], 40), *(rng.choice([f"vile{k}" for k in range(30)], 8) if t else [])] for t in truth]
    texts = [" ".join(rng.permutation(w)).encode() for w in words]
    given = np.where(np.arange(1500) % 10 == 1, ~truth, truth).astype(float)
    model = toxicity.train(texts, given, 0.25)
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    assert ((model.score(data, offsets) >= 0.5) == truth).mean() > 0.99


def test_toxic_texts_of_every_language_rank_above_clean_ones():
    """Invented texts in four languages that share no word; half of each are toxic."""
    rng = np.random.default_rng(8)
    toxic, language = np.arange(1600) % 2 == 1, np.arange(1600) // 2 % 4
    name = lambda kind, of, k: f"{'qxyz'[of]}{kind}{'abcdefghij'[k // 10]}{'abcdefghij'[k % 10]}"
    words = [[*(name("p", of, k) for k in rng.integers(0, 100, 40)), *(name("v", of, k) for k in rng.integers(0, 12, 12 * t))] for t, of in zip(toxic, language, strict=True)]
    texts = [" ".join(rng.permutation(w)).encode() for w in words]
    model = toxicity.train(texts, toxic.astype(float), 0.1)
    scores = model.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert (scores[toxic][:, None] > scores[~toxic]).mean() > 0.99


def test_voters_that_agree_count_as_one():
    """Invented votes: ten good voters, and one poor voter in thirty copies."""
    rng = np.random.default_rng(7)
    truth = rng.random(4000) < 0.2
    fires = lambda on, off: rng.random(4000) < np.where(truth, on, off)
    votes = np.column_stack([*(fires(0.6, 0.02) for _ in range(10)), *[fires(0.3, 0.1)] * 30]).astype(np.float32)
    model = toxicity.fit_label_model(votes[:, :11])
    assert ((model.posterior(votes[:, :11]) > 0.5) == truth).mean() > 0.98
    assert toxicity.fit_label_model(votes).weight[10:].max() < 0.05
