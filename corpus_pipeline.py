"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
corpus folder, and returns the documents that it keeps; the last one returns
their places in the sequences. ``run`` writes each stage's result as Parquet to
the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import line_spread, packing, quality, repeated_passages, simhash
from loglens.llm.byte_tokens import vocabulary_file
from loglens.llm.tables import read_table
from loglens.session import new_work_dir

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of the documents table, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules or the trained classifier reject."""
    model = quality.trained_on(docs, read_table(spark, folder, "labels"))
    return _documents(quality.with_quality(docs, model).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that many sources share out of all but the first document that holds them."""
    return _documents(line_spread.remove_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group.

    A document without a doc_id stays if its group has no other. Different texts
    under one doc_id are documents of their own.
    """
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))  # the same for repeated rows alone
    groups = simhash.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(keyed.select("key", "doc_id").distinct(), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")).select("first.key")
    return _documents(keyed.join(first, "key", "left_semi").dropDuplicates(["key"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document holds out of the later ones."""
    left = repeated_passages.remove_repeated_passages(docs, whole_characters=True, carried=("lang", "source"))
    return _documents(left.withColumn("text", F.col("kept").cast("string")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens, beside similar ones."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), with_tokens=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    path = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
