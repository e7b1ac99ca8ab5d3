"""Exact histogram of token counts, and what every context limit would cut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import encoder, vocabulary_file
from loglens.llm.tables import read_table


def length_histogram(texts: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, n_docs): how many texts encode to each number of tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            sizes = [len(encode(x.as_py() or "", allowed_special="all")) for x in batch.column(0)]
            found, counts = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["n_tokens", "n_docs"])

    counts = texts.select("text").mapInArrow(lengths, "n_tokens long, n_docs long")
    return counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at every length that occurs.

    For limit L = n_tokens: n_docs texts have exactly L tokens, n_docs_longer
    have more. ``tokens_kept`` is what stays of all texts if each is cut to L,
    ``tokens_cut`` the rest, and ``quantile`` the share of texts with at most L
    tokens. Limits between two lengths follow from the next lower one: each
    further token is kept once for every longer text.

    One row for each distinct length, so the running sums are over a table no
    longer than the longest text. Null and empty texts have no tokens.
    """
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    docs, tokens = F.col("n_docs"), F.col("n_docs") * F.col("n_tokens")
    whole = Window.partitionBy()
    return histogram.select(
        "n_tokens", "n_docs",
        (F.sum(docs).over(whole) - F.sum(docs).over(upto)).alias("n_docs_longer"),
        F.sum(tokens).over(upto).alias("_below"), F.sum(tokens).over(whole).alias("_all"),
        (F.sum(docs).over(upto) / F.sum(docs).over(whole)).alias("quantile"),
    ).select(
        "n_tokens", "n_docs", "n_docs_longer",
        (F.col("_below") + F.col("n_docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
        (F.col("_all") - F.col("_below") - F.col("n_docs_longer") * F.col("n_tokens")).alias("tokens_cut"),
        "quantile",
    )


def length_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Context limits over all documents of a corpus folder."""
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizers)
    return context_limits(length_histogram(read_table(spark, folder, "documents"), vocabulary))
