"""Aligned tokens against whole texts encoded one by one."""

from __future__ import annotations

import gc
import json
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from loglens.llm.byte_tokens import byte_characters, vocabulary_file
from loglens.llm.token_alignment import Aligner, align_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def expected(texts, vocabulary, model):
    a = tokenizers.Tokenizer.from_str(vocabulary)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte = byte_characters()
    bytes_a = {k: bytes(map(byte.get, t)) for t, k in json.loads(vocabulary)["model"]["vocab"].items() if "|" not in t or len(t) < 5}

    def bytes_b(k):
        piece = b.IdToPiece(k)
        return bytes([int(piece[3:5], 16)]) if b.IsByte(k) else piece.replace("▁", " ").encode()

    def ends(tokens):
        at, found = 0, {}
        for k, token in enumerate(tokens):
            at += len(token)
            found[at] = k + 1
        return found

    rows, links = [], []
    for text in texts:
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        y = b.Encode(text) if text else []
        tokens_x, tokens_y = [bytes_a[k] for k in x], [bytes_b(k) for k in y]
        if not text or b"".join(tokens_x) != (" " + text).encode() or b"".join(tokens_y) != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        end_x, end_y = ends(tokens_x), ends(tokens_y)
        i = j = 0
        groups, linked = [], []
        for end in sorted(end_x.keys() & end_y.keys()):
            groups.append(",".join(map(str, x[i : end_x[end]])) + "|" + ",".join(map(str, y[j : end_y[end]])))
            i, j = end_x[end], end_y[end]
            linked.append((x[i - 1], y[j - 1]))
        rows.append((len(x), len(y), len(groups), ";".join(groups)))
        links.append(linked)
    count = Counter(p for linked in links for p in linked)
    best = Counter()
    for (_, piece), n in count.items():
        best[piece] = max(best[piece], n)
    return [(*r, len(p), sum(count[x] == best[x[1]] for x in p), sum(map(count.get, p))) for r, p in zip(rows, links, strict=True)]


def test_alignment_matches_whole_texts(spark, made_up_texts, model):
    odd = [
        "Plain words, and more words.", " two  spaces   and a tab\tthen\n\nlines \r\n ", "   ", " ", "\n", "don't it's we'll", "naïve café 漢字かな 😀👩‍👩‍👧 é",
        "ends in a space ", "a▁b", "<|endoftext|> and <s> </s> <unk> are text", "\x00\x01 null \x1c \x85 x", " no break 　wide", "1234567 89 3.14", "​zero ﻿width",
        "word " * 3000, "ﬁ ligature ½ Ⅷ", "𝔘𝔫𝔦 \U0010ffff ",
    ]
    texts = odd + made_up_texts + odd[:2]
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, links string, block string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, vocabulary, model).collect()}
    want = expected(texts, vocabulary, model)
    assert len(got) == len(texts)
    for k, row in enumerate(want):
        assert got[k] == row, texts[k]


def test_no_documents(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, vocabulary_file("byte_bpe_50k.json"), model).collect() == []


def test_new_parts_start_few_searches_for_garbage(model):
    aligner = Aligner(vocabulary_file("byte_bpe_50k.json"), model)
    searches = []
    note = lambda phase, info: searches.append(phase)
    gc.callbacks.append(note)
    try:
        aligner.align([" ".join(f"w{k}" for k in range(30_000))])
    finally:
        gc.callbacks.remove(note)
    assert gc.isenabled()
    assert searches.count("start") < 10
