"""The stages one after the other, over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_keeps_the_columns_and_the_last_one_packs(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    kept = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_documents_without_an_id_of_their_own_stay(spark):
    # Made-up texts without an id, or with one that another text has too.
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("b")), (2, text("a")), (None, text("c")), (None, text("d")), (None, text("b")), (1, text("a"))]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    for stage in (kept, corpus_pipeline.cut_repeated_passages(spark, kept, "")):
        got = sorted(((r.doc_id or 0, r.text, r.lang, r.source, r.n_chars) for r in stage.collect()))
        assert got == [(k, text(t), "en", "s", len(text(t))) for k, t in ((0, "c"), (0, "d"), (1, "a"), (1, "b"))]
