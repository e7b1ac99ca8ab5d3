"""Aligns the tokens of two vocabularies: a byte-level BPE and a sentencepiece model.

1. Both libraries report where their tokens lie in the text. These character spans
   are coarse cuts: a token inside a character, or one that stands for a single byte,
   has no span of its own. There the decoded bytes of the tokens give the exact ends.
2. Offsets where tokens of both end cut them into groups. The last two tokens of a
   group are linked.
3. Links are counted over the whole corpus, which shows how a token of one vocabulary
   is mostly written in the other.

Neither vocabulary has tokens that reach over a single space into the next word. So a
text is cut there, and each distinct part is encoded and aligned once for many texts.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import byte_characters, vocabulary_file
from loglens.llm.spans import expand
from loglens.llm.tables import read_table
from loglens.session import new_work_dir

#: Single spaces between other characters: both vocabularies start a token there.
_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: Distinct parts that a process remembers, documents encoded at once, and links of one block of documents.
_REMEMBERED, _DOCS, _BLOCK_LINKS = 600_000, 250, 1 << 20
#: Parts encoded at once.
_NEW = 10_000


class _Tokens:
    """The tokens of many parts of text, one after the other, as one vocabulary cuts them."""

    def __init__(self, ids: list[list[int]], spans: list[list[tuple[int, int]]], table: np.ndarray, starts: np.ndarray, parts: _Parts, shift: int):
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.edges = np.append(0, np.cumsum(sizes))
        n = int(self.edges[-1])
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, n)
        part = np.repeat(np.arange(len(ids)), sizes)
        lengths = np.diff(starts)[self.ids]
        joined = table[expand(starts[self.ids], lengths)]
        total = np.append(0, np.cumsum(lengths))
        #: Whether the tokens of each part give its bytes.
        self.same = parts.equal(joined, total[self.edges])
        begin, end = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * n).reshape(-1, 2).T + shift
        begin[self.edges[:-1][sizes > 0]] = 0  # the first token holds the space
        last = np.zeros(n, bool)
        last[self.edges[1:][sizes > 0] - 1] = True
        # A span is a sure cut if the next token begins where it ends. In between, the decoded bytes count.
        sure = (begin < end) & (last | (np.append(begin[1:], 0) == end))
        cut = parts.byte_of(part, np.where(sure, end, 0))
        before = np.maximum.accumulate(np.where(sure, np.arange(n), -1))
        inside = before >= self.edges[:-1][part]
        ends = np.where(inside, cut[before] + total[1:] - total[1:][before], parts.edges[part] + total[1:] - total[self.edges[:-1]][part])
        self.ends = np.minimum(ends, parts.edges[-1])


class _Parts:
    """The bytes of many parts of text, each with a space before it."""

    def __init__(self, parts: list[str]):
        self._data = np.frombuffer("".join(f" {p}" for p in parts).encode(), np.uint8)
        self._characters = np.append(np.flatnonzero((self._data & 0xC0) != 0x80), len(self._data))
        self._first = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1))
        self.edges = self._characters[self._first]

    def byte_of(self, part: np.ndarray, character: np.ndarray) -> np.ndarray:
        return self._characters[self._first[part] + character]

    def equal(self, joined: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Whether each part has the bytes between two edges of ``joined``."""
        sizes = np.diff(self.edges)
        same = np.diff(edges) == sizes
        sizes = np.where(same, sizes, 0)
        differs = joined[expand(edges[:-1], sizes)] != self._data[expand(self.edges[:-1], sizes)]
        return same & (np.diff(np.append(0, np.cumsum(differs))[np.append(0, np.cumsum(sizes))]) == 0)


def _byte_table(tokens: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of their ids, and where each begins."""
    ordered = [tokens.get(k, b"") for k in range(max(tokens, default=-1) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum([0, *map(len, ordered)])


class Aligner:
    """Aligns texts by two vocabularies, given as the text of one file and the bytes of the other."""

    def __init__(self, vocabulary: str, model: bytes):
        self._a = tokenizers.Tokenizer.from_str(vocabulary)
        self._a.encode_special_tokens = True  # their strings in a text are plain text
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor()
        self._b.LoadFromSerializedProto(model)
        of = byte_characters()
        self._bytes_a = _byte_table({k: bytes(of[c] for c in token) for token, k in json.loads(vocabulary)["model"]["vocab"].items() if all(c in of for c in token)})
        pieces = [self._b.IdToPiece(k) for k in range(self._b.GetPieceSize())]
        self._bytes_b = _byte_table({k: bytes([int(m[1], 16)]) if self._b.IsByte(k) and (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)})
        #: Ids of A and B make one number; ``pieces`` is what separates them.
        self.pieces = len(pieces)
        self.width = np.uint32 if len(self._bytes_a[1]) * self.pieces < 1 << 32 else np.uint64
        # A piece with a space after another character would reach over the cuts.
        self._whole = any("▁" in p.lstrip("▁") for p in pieces)
        #: The ids of A and of B as text.
        self._written = [list(map(str, range(len(starts) - 1))) for _, starts in (self._bytes_a, self._bytes_b)]
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str] = []
        #: For each part: tokens of A and of B, groups, and whether the tokens' bytes are those of the part.
        self._counts = np.zeros((0, 4), np.int64)
        self._links, self._edges = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encodes and aligns distinct parts, and remembers them."""
        parts = _Parts(new)
        found = self._a.encode_batch([f" {p}" for p in new], add_special_tokens=False)
        a = _Tokens([x.ids for x in found], [x.offsets for x in found], *self._bytes_a, parts, 0)
        found = self._b.Encode(new, return_type="offset_mapping", num_threads=1)
        # Spans of B don't count the space, which is part of its first token.
        b = _Tokens([x["ids"] for x in found], [x["offsets"] for x in found], *self._bytes_b, parts, 1)
        same = a.same & b.same
        cut = np.zeros(parts.edges[-1] + 1, bool)
        cut[a.ends] = True
        ends = b.ends[cut[b.ends]]  # of tokens that end together
        ends = ends[same[np.searchsorted(parts.edges, ends, "left") - 1]]
        groups = np.searchsorted(ends, parts.edges, "right")  # where each part's groups begin
        last_a, last_b = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
        first = np.zeros(len(ends), bool)
        first[groups[:-1][np.diff(groups) > 0]] = True
        part = np.repeat(np.arange(len(new)), np.diff(groups))
        begin_a = np.where(first, a.edges[part], np.append(0, last_a[:-1] + 1)[: len(ends)])
        begin_b = np.where(first, b.edges[part], np.append(0, last_b[:-1] + 1)[: len(ends)])
        text_a, text_b = (list(map(written.__getitem__, x.ids.tolist())) for written, x in zip(self._written, (a, b), strict=True))
        texts = [
            f"{text_a[i]}|{text_b[j]}" if i == x and j == y else f"{','.join(text_a[i : x + 1])}|{','.join(text_b[j : y + 1])}"
            for i, x, j, y in zip(begin_a.tolist(), last_a.tolist(), begin_b.tolist(), last_b.tolist(), strict=True)
        ]
        self._number.update(zip(new, range(len(self._groups), len(self._groups) + len(new)), strict=True))
        self._groups += [";".join(texts[x:y]) for x, y in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True)]
        self._counts = np.concatenate([self._counts, np.column_stack([np.diff(a.edges), np.diff(b.edges), np.diff(groups), same])])
        self._links = np.concatenate([self._links, a.ids[last_a] * self.pieces + b.ids[last_b]])
        self._edges = np.append(self._edges, self._edges[-1] + groups[1:])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For some texts: counts of tokens of A, of B and of groups, the groups as text, all links, and how many each text has."""
        parts = [[] if not t else [t] if self._whole else _SPACE.split(t) for t in texts]
        if len(self._number) > _REMEMBERED:
            self._forget()
        new = list(set(chain.from_iterable(parts)).difference(self._number))
        collects = gc.isenabled()
        gc.disable()  # the many new lists hold no cycles, yet each few would start a search through all that is remembered
        try:
            for at in range(0, len(new), _NEW):
                self._learn(new[at : at + _NEW])
        finally:
            if collects:
                gc.enable()
        sizes = np.array(list(map(len, parts)), np.int64)
        number = np.fromiter(map(self._number.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        edges = np.append(0, np.cumsum(sizes))
        total = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self._counts[number], axis=0)])[edges], axis=0)
        kept = (total[:, 3] == sizes) & (sizes > 0)  # every part decodes to itself
        written = self._groups.__getitem__
        groups = [";".join(map(written, number[i:j].tolist())) if k else "" for i, j, k in zip(edges[:-1], edges[1:], kept, strict=True)]
        number = number[np.repeat(kept, sizes)]
        n_links = np.where(kept, total[:, 2], 0)
        return total[:, :3] * kept[:, None], groups, self._links[expand(self._edges[number], np.diff(self._edges)[number])], n_links


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a Python process."""
    return Aligner(vocabulary, model)


def _encode(shared):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        task, block = TaskContext.get().partitionId(), 0
        known, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
            names = pa.array(np.full(n, task << 32 | block))
            return pa.RecordBatch.from_arrays([names, *(columns.get(c, pa.nulls(n, t)) for c, t in _ENCODED.items())], ["block", *_ENCODED])

        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS):
                part = batch.slice(at, _DOCS)
                n, groups, links, sizes = aligner.align([x.as_py() or "" for x in part.column("text")])
                edges = np.append(0, np.cumsum(sizes))
                yield rows(
                    part.num_rows, doc_id=part.column("doc_id").cast(pa.int64()), n_a=pa.array(n[:, 0]), n_b=pa.array(n[:, 1]), n_groups=pa.array(n[:, 2]),
                    groups=pa.array(groups, pa.string()),
                    links=pa.array([links[a:b].astype(aligner.width).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                )
                found, times = np.unique(links, return_counts=True)
                merged, place = np.unique(np.concatenate([known, found]), return_inverse=True)
                known, counts = merged, np.bincount(place, np.concatenate([counts, times]), len(merged)).astype(np.int64)
                if counts.sum() >= _BLOCK_LINKS:
                    yield rows(1, pairs=pa.array([known]), times=pa.array([counts]))
                    block, known, counts = block + 1, known[:0], counts[:0]
        if len(known):
            yield rows(1, pairs=pa.array([known]), times=pa.array([counts]))

    return aligned


#: Columns of the encoded documents of a block; a last row has the block's distinct pairs and how often each is linked.
_ENCODED = {
    "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "links": pa.binary(),
    "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
}


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """How often a document's links are the most frequent of their B token, and the sum of the links' counts."""
    links = [np.zeros(0, np.int64)]
    sizes = docs.column("n_groups").to_numpy() if docs.num_rows else np.zeros(0, np.int64)
    if docs.num_rows:
        data = b"".join(docs.column("links").to_pylist())
        links = np.frombuffer(data, np.uint32 if len(data) == 4 * sizes.sum() else np.uint64).astype(np.int64)
    edges, total = np.append(0, np.cumsum(sizes)), np.zeros((len(sizes), 2), np.int64)
    if counts.num_rows and docs.num_rows:
        pair = counts.column("pair").to_numpy()
        order = np.argsort(pair)
        at = order[np.searchsorted(pair[order], links)]
        each = np.column_stack([counts.column("best").to_numpy()[at], counts.column("count").to_numpy()[at]])
        total = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(each, axis=0)])[edges], axis=0)
    columns = {c: docs.column(c) if docs.num_rows else pa.array([], t) for c, t in (*((c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups")), ("groups", pa.string()))}
    return pa.table(columns | {"n_links": sizes, "n_best": total[:, 0], "count_sum": total[:, 1]})


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, *, groups: Column | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document.

    A text is encoded after one space and without special tokens, whose strings
    are plain text. Returns one row per document: doc_id; ``n_a``, ``n_b`` and
    ``n_groups``; ``groups`` with the ids as ``a1,a2|b1;a3|b2,b3``, or what an
    expression over that column makes of it; ``n_links``; ``n_best``, the links
    whose pair is the most frequent one of its B token in all documents, ties
    included; and ``count_sum``, the sum of how often each link's pair is linked
    in all documents.

    Null and empty texts have no tokens. Nor have texts that one of the
    vocabularies doesn't give back byte for byte. Repeated rows count each. An
    empty table gives an empty result. The encoded texts are written to the
    shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "alignment")
    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, pairs array<long>, times array<long>"
    encoded = docs.select("doc_id", "text").mapInArrow(_encode(spark.sparkContext.broadcast((vocabulary, model))), schema)
    kept = F.coalesce(F.col("groups") if groups is None else groups.cast("string"), F.lit(""))
    encoded.withColumn("groups", F.when(F.col("links").isNotNull(), kept)).write.option("compression", "zstd").parquet(path)
    rows, blocks = (spark.read.schema(schema).parquet(path) for _ in range(2))

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).GetPieceSize()
    pairs = blocks.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("block", F.col("x.pairs").alias("pair"), "x.times")
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("piece", F.col("pair") % pieces)
    most = counts.groupBy("piece").agg(F.max("count").alias("most"))
    judged = counts.join(most, "piece").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    answers = pairs.select("block", "pair").join(judged, "pair")
    return rows.where("links is not null").select("block", "doc_id", "n_a", "n_b", "n_groups", "groups", "links").groupBy("block").cogroup(
        answers.groupBy("block")
    ).applyInArrow(_summed, "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")


def alignment_report(spark: SparkSession, folder: str, tokenizers_folder: str | None = None) -> DataFrame:
    """How byte-level and sentencepiece tokens correspond in every document of a corpus folder, with a digest of the groups."""
    with open(os.path.join(tokenizers_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json", tokenizers_folder), model, groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
