"""Tokens, lengths and packing against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import packing
from loglens.llm.byte_tokens import vocabulary_file
from loglens.llm.lexicon import Lexicon, compile_lexicon
from loglens.llm.packing import pack_documents
from loglens.llm.token_lengths import context_limits, length_histogram
from loglens.llm.word_tokens import encode_texts
from loglens.session import with_small_batches

# Made-up texts with what tokenizers treat in special ways.
ODD = [
    "Hello the THEN worlds' it's I'll 1234 $$$ a\x1cb 　 x\xa0y", "ΣΑΣ Σ ΑΣ. İstanbul ǅ ß ẞ", "<|endoftext|> a<|startoftext|>b <|x|>",
    "é é 나라 한", "a" * 500 + "b", "½ ² ⅷ ٣ ᛮ", "\U0001f600!! ‍", "\x85a b\x1fz\x00q ﻿ c", "  \n\n  tail  ",
]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture
def texts(spark, made_up_texts):
    rows = [*enumerate([*made_up_texts, *ODD]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_lexicon_finds_its_words_alone():
    entries = {w.encode(): [k, k + 1] for k, w in enumerate(["a", "an", "ant", "plant", "plants", "ants", "é"])}
    lexicon = Lexicon(compile_lexicon(entries))
    assert {w: lexicon.get(w) for w in entries} == entries
    assert [lexicon.get(w) for w in (b"", b"pl", b"antsy", b"x")] == [None] * 4
    assert Lexicon(compile_lexicon({})).get(b"a") is None


@pytest.mark.parametrize("words", [0, 50])
def test_words_encode_and_decode_like_the_library(texts, words):
    tokenizer = library("word_bpe_49k.json")
    given = {r.doc_id: r.text or "" for r in texts.collect()}
    for r in encode_texts(texts, vocabulary_file("word_bpe_49k.json"), words).collect():
        ids = tokenizer.encode(given[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))


def test_pieces_hold_every_token_once(texts):
    tokenizer = library("byte_bpe_50k.json")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack_documents(texts, vocabulary_file("byte_bpe_50k.json"), length=64, with_tokens=True).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in texts.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[doc], key=lambda r: r.start)
        assert sum((r.tokens for r in pieces), []) == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in pieces)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_similar_documents_are_packed_together_wherever_they_stand(spark):
    # Made-up texts on 25 topics; those of one topic stand 25 rows apart.
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(f"{chr(97 + k % 25) * 3}{n}" for n in rng.permutation(12))) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    by_sequence = defaultdict(list)
    for r in pack_documents(table, vocabulary_file("byte_bpe_50k.json"), length=128, shard_tokens=1500).collect():
        by_sequence[r.sequence_id].append(r.doc_id % 25)
    alike = sum(len(topics) - len(set(topics)) for topics in by_sequence.values())
    assert alike > 0.7 * sum(len(topics) - 1 for topics in by_sequence.values())


def test_readers_need_not_hold_many_encoded_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "new_work_dir", lambda *_: f"{tmp_path}/tokens")
    # Made-up texts, each long enough for a row of its own.
    docs = spark.createDataFrame([(k,) for k in range(3)], "doc_id long").coalesce(1).selectExpr("doc_id", "repeat('a ', 2000010) as text")
    pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))
    files = [pq.ParquetFile(path).metadata for path in (tmp_path / "tokens").glob("*.parquet")]
    assert sum(f.num_rows for f in files) == 3
    assert all(f.num_row_groups == f.num_rows for f in files)


def test_context_limits(texts):
    tokenizer = library("byte_bpe_50k.json")
    sizes = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in texts.collect()]
    rows = context_limits(length_histogram(texts, vocabulary_file("byte_bpe_50k.json"))).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(sizes)
    for r in rows:
        kept = sum(min(s, r.n_tokens) for s in sizes)
        assert (r.tokens_kept, r.tokens_cut, r.n_docs_longer) == (kept, sum(sizes) - kept, sum(s > r.n_tokens for s in sizes))


def test_no_documents(texts):
    empty = texts.limit(0)
    assert pack_documents(empty, vocabulary_file("byte_bpe_50k.json")).count() == 0
    assert encode_texts(empty, vocabulary_file("word_bpe_49k.json")).count() == 0


def test_python_gets_encoded_texts_a_few_at_a_time(spark):
    small = with_small_batches(spark)
    rows = small.range(0, 12, 1, 1).select(F.repeat(F.lit("a"), 4 << 20).cast("binary").alias("tokens"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    assert max(r["n"] for r in rows.mapInArrow(sizes, "n long").collect()) < 16 << 20
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    packed = pack_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), vocabulary_file("byte_bpe_50k.json"))
    assert packed.sparkSession.conf.get(setting) == small.conf.get(setting) != spark.conf.get(setting)
    assert small.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
