"""Helpers for the tests of corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def made_up_texts():
    """Texts that share words, passages and whole copies; all invented for the tests."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéÉ漢", k=rng.randint(1, 7))) for _ in range(250)]
    passages = [" ".join(rng.choices(words, k=30)) for _ in range(8)]
    texts: list[str | None] = [None, "", " \n ", "a" * 300, "a" * 60, "x"]
    for k in range(110):
        text = " ".join(rng.choices(words, k=rng.randint(0, 60)))
        for _ in range(rng.randint(0, 2)):
            passage, at, cut = rng.choice(passages), rng.randint(0, len(text)), rng.randint(0, 60)
            text = text[:at] + passage[cut : cut + rng.randint(40, 130)] + text[at:]
        texts.append(texts[-2] if k % 11 == 0 else text)
    return texts


@pytest.fixture
def documents(spark, made_up_texts):
    """The texts as a table with a repeated row and two rows without an id."""
    rows = [(k, t, f"s{k % 3}", "kept") for k, t in enumerate(made_up_texts)]
    rows += [rows[9], (None, made_up_texts[12], None, None), (None, made_up_texts[12], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
