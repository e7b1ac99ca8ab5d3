"""Packs documents into training sequences, each filled with lexically similar texts.

1. Texts are encoded where they are read, and written in rows that hold the
   tokens of some thousand documents each.
2. The number of documents that hold each token is summed over all rows.
3. Two weighted MinHashes draw two telling tokens of each document. Documents are
   sorted by them over the whole corpus and cut into shards of bounded size, so
   similar ones share a shard wherever they were read. A token that draws more
   documents than a shard holds is split by the second one.
4. Each shard builds a BM25 inverted index of its documents. A document first
   fills whole sequences of its own. Its rest is the seed of another: the index
   returns the unused neighbours that fill the window, best first. A neighbour
   that doesn't fit is cut, and its other part is the next seed.

So only the last sequence of a shard is padded.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import encoder, vocabulary_file
from loglens.llm.spans import expand
from loglens.llm.tables import read_table
from loglens.session import new_work_dir, with_small_batches

#: The token that ends every document, and the most tokens of one shard.
END, _SHARD_TOKENS = 0, 2_000_000
#: How full shards are on average: their bounds come from a sample.
_FILL = 0.75
#: Rows and documents of each that the shards' bounds are drawn from, at most.
_BOUND_ROWS, _BOUND_DOCS = 48, 2000
#: The seed's most telling tokens make up the query.
_QUERY_TOKENS = 24
#: BM25: how soon repeats of a token stop counting, and how far long documents are marked down.
_K1, _B = 1.2, 0.75


def _encode(vocabulary):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode_to_numpy
        end = np.array([END], "<u4").tobytes()
        ids, docs, sizes, total = [], [], [], 0
        # Numbers the documents of all rows: task, row and place, none of which changes when a task runs again.
        block = TaskContext.get().partitionId() << 42

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([block]),
                pa.array([docs], pa.list_(pa.int64())),
                pa.array([np.array(sizes, np.int64).tobytes()], pa.binary()),
                pa.array([b"".join(ids)], pa.binary()),
            ], ["block", "docs", "sizes", "tokens"])

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for name, text in zip(names, batch.column("text"), strict=True):
                found = encode(text.as_py() or "", allowed_special="all")
                ids += (found.astype("<u4").tobytes(), end)
                docs.append(name)
                sizes.append(len(found) + 1)
                total += len(found) + 1
                if total >= _SHARD_TOKENS:
                    yield shard()
                    ids, docs, sizes, total, block = [], [], [], 0, block + (1 << 22)
        if docs:
            yield shard()

    return shards


def _distinct(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of each token in each document."""
    each = int(tokens.max(initial=0)) + 1
    kind = np.uint32 if len(sizes) * each < 1 << 32 else np.int64  # short numbers are sorted faster
    key = np.sort(np.repeat(np.arange(len(sizes), dtype=kind) * kind(each), sizes) + tokens.astype(kind))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))[: len(key)]
    doc, token = np.divmod(key[first], kind(each))
    return doc.astype(np.int64), token.astype(np.int64), np.diff(first, append=len(key))


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sizes, tokens in zip(batch.column("sizes"), batch.column("tokens"), strict=True):
            _, token, _ = _distinct(np.frombuffer(tokens.as_buffer(), np.uint32), np.frombuffer(sizes.as_buffer(), np.int64))
            count = np.bincount(token)
            found = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], ["token", "n"])


def _weights(token: np.ndarray, count: np.ndarray, size: np.ndarray, rarity: np.ndarray, mean_size: float) -> np.ndarray:
    """BM25 weights of tokens that stand ``count`` times in documents of ``size`` tokens."""
    return rarity[token] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * size / mean_size))


def _drawn(tokens: np.ndarray, sizes: np.ndarray, rarity: np.ndarray, shared: np.ndarray, mean_size: float) -> list[np.ndarray]:
    """Two tokens of each document. The more of their weight two documents share, the likelier they draw the same."""
    doc, token, count = _distinct(tokens, sizes)
    weight = _weights(token, count, sizes[doc], rarity, mean_size)
    weight[~shared[token]] *= 1e-9  # a token of one document brings no others near
    first, drawn = np.searchsorted(doc, np.arange(len(sizes))), []
    for seed in (1, 2):
        lot = np.log(1 - np.random.default_rng(seed).random(len(rarity)))[token] / weight
        at = np.flatnonzero(lot == np.maximum.reduceat(lot, first)[doc])
        drawn.append(token[at[np.append(True, doc[at][1:] != doc[at][:-1])]])
    return drawn


class _Index:
    """BM25 over the documents of a shard."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, rarity: np.ndarray, mean_size: float):
        doc, token, count = _distinct(tokens, sizes)
        weight = _weights(token, count, sizes[doc], rarity, mean_size)
        # The query of each document: its tokens of the largest weight.
        order = np.lexsort((-weight, doc))
        begin = np.searchsorted(doc, np.arange(len(sizes) + 1))
        self._query = [token[order[a : min(b, a + _QUERY_TOKENS)]] for a, b in zip(begin[:-1], begin[1:], strict=True)]
        by = np.argsort(token, kind="stable")
        self._docs, self._weights = doc[by], weight[by]
        self._at = np.searchsorted(token[by], np.arange(len(rarity) + 1))

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a token of the query, the most similar first."""
        query = self._query[doc]
        posts = expand(self._at[query], self._at[query + 1] - self._at[query])
        found = self._docs[posts]
        score = np.bincount(found, self._weights[posts], len(unused)) * unused
        best = np.flatnonzero(score)
        return best[np.argsort(-score[best], kind="stable")]


def pack(sizes: np.ndarray, length: int, neighbours) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    ``neighbours(document, unused)`` names candidates, best first; where it names
    none, the next unused document goes on.
    """
    pieces, sequence = [], 0
    rest_from = np.zeros(len(sizes), np.int64)
    for doc, size in enumerate(sizes.tolist()):
        whole = size // length
        pieces += [(doc, k * length, length, sequence + k, 0) for k in range(whole)]
        sequence += whole
        rest_from[doc] = whole * length
    left = sizes - rest_from
    unused = left > 0
    upcoming, seed = iter(np.flatnonzero(unused).tolist()), None
    while True:
        if seed is None:
            seed = next((k for k in upcoming if unused[k]), None)
            if seed is None:
                return pieces
        room, doc, waiting = length, seed, None
        while doc is not None:
            unused[doc] = False
            part = min(room, int(left[doc]))
            pieces.append((doc, int(rest_from[doc]), part, sequence, length - room))
            rest_from[doc] += part
            left[doc] -= part
            room -= part
            if not room:
                break
            if waiting is None:
                waiting = iter(neighbours(seed, unused).tolist())
            doc = next(waiting, None)
            if doc is None:
                doc = next((k for k in upcoming if unused[k]), None)
        seed = doc if doc is not None and left[doc] else None
        sequence += 1


def pack_documents(docs: DataFrame, vocabulary: str, *, length: int = 1024, with_tokens: bool = False, shard_tokens: int = _SHARD_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence of up to ``length`` tokens.

    A document is its token ids and the id 0. Columns: doc_id, ``start`` (its
    tokens before the piece), ``length``, ``ids_crc32`` of the piece's ids as
    little-endian 32-bit numbers, doc_tokens, sequence_id, ``offset`` in the
    sequence, and ``tokens`` if asked for. Null and empty texts are the id 0
    alone. A null doc_id stays null; rows that repeat one are packed apart.
    Neighbours are searched among about ``shard_tokens`` tokens of documents.

    The encoded texts are written to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    path = new_work_dir(spark, "tokens")
    encoded = docs.select("doc_id", "text").mapInArrow(_encode(context.broadcast(vocabulary)), "block long, docs array<long>, sizes binary, tokens binary")
    # Spark holds a group of rows at once, and a row is up to 8 MB or one long text: each is a group of its own.
    encoded.write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(path)
    rows = with_small_batches(spark).read.schema(encoded.schema).parquet(path)
    # One number for each token of the vocabulary.
    held = rows.select("sizes", "tokens").mapInArrow(_holders, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    n_docs, n_tokens = rows.agg(F.sum(F.size("docs")), F.sum(F.octet_length("tokens") / 4)).first()
    holders = np.zeros(max([0, *(r["token"] for r in held)]) + 1)
    for r in held:
        holders[r["token"]] = r["n"]
    rarity = context.broadcast(np.log(1 + ((n_docs or 0) - holders + 0.5) / (holders + 0.5)))
    shared = context.broadcast(holders > 1)
    mean_size = (n_tokens or 0) / max(n_docs or 0, 1)

    def keys_of(sizes: pa.Scalar, tokens: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each document, and its two drawn ones as a number."""
        size, ids = np.frombuffer(sizes.as_buffer(), np.int64), np.frombuffer(tokens.as_buffer(), np.uint32)
        first, second = _drawn(ids, size, rarity.value, shared.value, mean_size)
        return size, first.astype(np.int64) << 32 | second.astype(np.int64)

    def some_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch.column("sizes"), batch.column("tokens"), strict=True):
                size, key = keys_of(*row)
                some = np.random.default_rng(3).permutation(len(size))[:_BOUND_DOCS]
                yield pa.RecordBatch.from_arrays([pa.array([key[some].tobytes()], pa.binary()), pa.array([size[some].tobytes()], pa.binary())], ["keys", "sizes"])

    # The documents are cut into tasks where a sample of rows has equal shares of its tokens.
    tasks = max(1, math.ceil((n_tokens or 0) / (_FILL * shard_tokens)))
    some = rows.orderBy(F.xxhash64("block"), "block").select("block").limit(_BOUND_ROWS)
    drawn = rows.join(F.broadcast(some), "block", "left_semi").select("sizes", "tokens").mapInArrow(some_keys, "keys binary, sizes binary").collect() if tasks > 1 else []
    keys, weights = (np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r[c], np.int64) for r in drawn)]) for c in ("keys", "sizes"))
    order = np.argsort(keys, kind="stable")
    total = np.cumsum(weights[order])
    bounds = context.broadcast(keys[order][np.searchsorted(total, total[-1] * np.arange(1, tasks) / tasks)] if len(keys) else keys)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, sizes, tokens in zip(*(batch.column(c) for c in ("block", "docs", "sizes", "tokens")), strict=True):
                size, key = keys_of(sizes, tokens)
                place = block.as_py() + np.arange(len(size))
                # Documents with one key, copies above all, are dealt over all tasks that it reaches into.
                low, high = (np.searchsorted(bounds.value, key, side) for side in ("left", "right"))
                task = low + place % (high - low + 1)
                offsets = pa.array(np.append(0, 4 * np.cumsum(size)), pa.int64()).buffers()[1]
                texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, offsets, tokens.as_buffer()]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(task.astype(np.int32)), names.values, pa.array(key), pa.array(place), texts], ["task", "doc_id", "key", "place", "tokens"])

    def packed_shard(task: int, packed_so_far: int, names: list, texts: list[bytes]) -> tuple[pa.RecordBatch, int]:
        size, ids = np.array([len(x) // 4 for x in texts], np.int64), np.frombuffer(b"".join(texts), np.uint32)
        index = _Index(ids, size, rarity.value, mean_size)
        doc, start, part, sequence, offset = np.array(pack(size, length, index.neighbours), np.int64).reshape(-1, 5).T
        at = (np.cumsum(size) - size)[doc] + start
        columns = [
            pa.array(names, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(part),
            pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), part.tolist(), strict=True)], pa.int64()),
            pa.array(size[doc]), pa.array((task << 40) + packed_so_far + sequence), pa.array(offset),
        ]
        if with_tokens:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(part)), pa.int32()), pa.array(ids[expand(at, part)].astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names_out), packed_so_far + int(sequence.max()) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, total, task, packed_so_far = [], [], 0, 0, 0
        for batch in batches:
            for task, name, tokens in zip(*(batch.column(c).to_pylist() for c in ("task", "doc_id", "tokens")), strict=True):
                if texts and total + len(tokens) // 4 > shard_tokens:
                    shard, packed_so_far = packed_shard(task, packed_so_far, names, texts)
                    yield shard
                    names, texts, total = [], [], 0
                names.append(name)
                texts.append(tokens)
                total += len(tokens) // 4
        if texts:
            yield packed_shard(task, packed_so_far, names, texts)[0]

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", tokens array<int>" if with_tokens else ""
    names_out = [x.split()[0] for x in schema.split(", ")]
    texts = rows.mapInArrow(keyed, "task int, doc_id long, key long, place long, tokens binary")
    return texts.repartitionById(tasks, "task").sortWithinPartitions("task", "key", "place").select("task", "doc_id", "tokens").mapInArrow(packed, schema)


def packing_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document of a corpus folder lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizers))
