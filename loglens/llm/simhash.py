"""Near-duplicate documents by SimHash fingerprints, linked through sharded BK-trees.

A fingerprint of 64 bits is cut into six blocks. Two fingerprints that differ
in at most four bits agree on two whole blocks, so each goes to the fifteen
shards named by a pair of its blocks, and a BK-tree in every shard finds its
neighbours. Equal fingerprints travel as one. A shard that outgrows one tree is
dealt over several: each fingerprint belongs to one tree and searches the later
ones too. Trees report which members hang together, not every pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bk_tree import BKForest, join_labels
from loglens.llm.components import connected_components
from loglens.llm.spans import slices
from loglens.llm.tables import read_table

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Most differing bits for which two of the six blocks are sure to agree.
MOST_BITS = 4
_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Fingerprints of one tree, and (query, member) pairs looked at together.
_TREE, _PAIRS = 4096, 1 << 21


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text: each bit as in most hashes of its word shingles."""
    found = _WORD.findall(text.lower())  # of bytes: lowers A to Z alone
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(found) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, print): the SimHash of each text as a signed 64-bit number."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            values = np.fromiter((fingerprint((x.as_py() or "").encode(), words) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, print long")


def _link(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, queries = ([np.asarray(x.values.to_numpy(zero_copy_only=False), np.int64) for x in batch.column(name)] if batch.num_rows else [] for name in ("members", "queries"))
            sizes = np.array([len(m) * (len(m) + len(q)) for m, q in zip(members, queries, strict=True)], np.int64)
            for a, b in slices(np.append(0, np.cumsum(sizes)), _PAIRS):
                yield _linked(members[a:b], queries[a:b], radius)

    return links


def _linked(members: list[np.ndarray], queries: list[np.ndarray], radius: int) -> pa.RecordBatch:
    """Links that hold together what lies within the radius in some trees."""
    n = sum(map(len, members))
    tree = lambda groups: np.repeat(np.arange(len(groups)), [len(x) for x in groups])
    prints = np.concatenate([*members, *queries]).view(np.uint64)
    trees = np.concatenate([tree(members), tree(queries)])
    forest = BKForest(prints[:n], trees[:n])
    labels = np.arange(len(prints))
    # Trees of up to _TREE members: their queries go in turns, so that the pairs found stay few.
    step = max(1, _PAIRS // max(map(len, members)))
    for at in range(0, len(prints), step):
        found, member = forest.search(prints[at : at + step], trees[at : at + step], radius)
        labels = join_labels(labels, found + at, member)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    signed = prints.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], ["a", "b"])


def fingerprint_links(prints: DataFrame, radius: int = MOST_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``print`` without repeats.
    """
    if not 0 <= radius <= MOST_BITS:
        raise ValueError(f"radius must be from 0 to {MOST_BITS}")
    block = [F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << size) - 1)) for at, size in _BLOCKS]
    keys = [
        F.lit(k) * F.lit(1 << 22) + block[i] * F.lit(1 << 11) + block[j]
        for k, (i, j) in enumerate(combinations(range(len(_BLOCKS)), 2))
    ]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    trees = keyed.groupBy("key").agg(F.ceil(F.count("*") / F.lit(_TREE)).cast("int").alias("trees")).where("trees > 1")
    own = F.pmod(F.xxhash64("print"), F.col("trees")).cast("int")
    dealt = keyed.join(trees, "key", "left").withColumn("trees", F.coalesce("trees", F.lit(1))).withColumn("own", own)
    sent = dealt.select("key", "print", "own", F.explode(F.sequence("own", F.col("trees") - 1)).alias("tree"))
    shards = sent.groupBy("key", "tree").agg(
        F.collect_list(F.when(F.col("own") == F.col("tree"), F.col("print"))).alias("members"),
        F.collect_list(F.when(F.col("own") != F.col("tree"), F.col("print"))).alias("queries"),
    ).where((F.size("members") > 0) & (F.size("members") + F.size("queries") > 1))
    return shards.select("members", "queries").mapInArrow(_link(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, words: int = 4, radius: int = MOST_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the SimHashes of their shingles of ``words``
    words differ in at most ``radius`` bits; groups are what links connect.
    Returns one row per input row: doc_id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group.

    A text without words, or null, has fingerprint zero and is linked like any
    other. A null doc_id is never a group's smallest, unless the group has no
    other. An empty table gives an empty result.
    """
    prints = with_fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = connected_components(fingerprint_links(distinct.select("print"), radius))
    named = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("print", "component_id")
    return prints.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a corpus folder."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
