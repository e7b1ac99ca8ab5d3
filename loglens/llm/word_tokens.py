"""Encodes and decodes texts with a word-level BPE vocabulary through a lexicon of frequent words.

Words are counted over all texts, and the most frequent ones are compiled with
their ids into a minimal acyclic transducer. Every task maps it into memory and
looks its words up; a word that it lacks is merged by the vocabulary's rules,
which gives the same ids as the tokenizers library.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import byte_characters, vocabulary_file
from loglens.llm.lexicon import Lexicon, compile_lexicon
from loglens.llm.tables import read_table
from loglens.session import new_work_dir

#: Words of the lexicon, the most frequent first.
LEXICON_WORDS = 30_000
_WORD_END = "</w>"
#: How the vocabulary cuts words: letters, contractions, single digits, other signs.
_PIECE = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")
_NO_LETTERS = re.compile(r"[\W\d_]+")
#: Pieces of text that a Python process remembers with their ids.
_REMEMBERED = 500_000
#: Pieces up to this length are merged without a heap.
_SHORT = 100


class Merger:
    """Merges the bytes of a word into tokens, by the rules of a vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        byte = {b: c for c, b in byte_characters().items()}
        self.inner = [ids[byte[b]] for b in range(256)]
        self.last = [ids[byte[b] + _WORD_END] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # A pair of ids as one number, to its rank; a rank, to the id of the two merged.
        self.ranks, self.merged = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.ranks[ids[a] << 32 | ids[b]] = rank
            self.merged.append(ids[a + b])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {k: token for token, k in ids.items()} | {k: token for token, k in self.special.items()}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one piece of text; the lowest rule goes first, and of equal ones the leftmost."""
        ids = list(map(self.inner.__getitem__, word))
        ids[-1] = self.last[word[-1]]
        if len(ids) > _SHORT:
            return self._merge_long(ids)
        get, none = self.ranks.get, len(self.merged)
        ranks = [get(a << 32 | b, none) for a, b in pairwise(ids)]
        while ranks and (rank := min(ranks)) < none:
            k = ranks.index(rank)
            ids[k] = self.merged[rank]
            del ids[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = get(ids[k] << 32 | ids[k + 1], none)
            if k:
                ranks[k - 1] = get(ids[k - 1] << 32 | ids[k], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, whose time doesn't grow with the square of the length."""
        n, get = len(ids), self.ranks.get
        after, before, waiting = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def wait(k: int) -> None:
            if k >= 0 and after[k] < n and (rank := get(ids[k] << 32 | ids[after[k]])) is not None:
                heapq.heappush(waiting, (rank, k, ids[k], ids[after[k]]))

        for k in range(n):
            wait(k)
        while waiting:
            rank, k, a, b = heapq.heappop(waiting)
            right = after[k]
            if ids[k] != a or right >= n or ids[right] != b:
                continue  # one of the two has merged meanwhile
            ids[k], ids[right], after[k] = self.merged[rank], -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            wait(k)
            wait(before[k])
        return [x for x in ids if x >= 0]


class _Pieces(dict):
    """The ids of a piece of text and what they decode to, both as text; works a piece out when it first comes up."""

    def __init__(self, ids: Callable[[str], list[int]], tokens: dict[int, str]):
        self._ids, self._tokens = ids, tokens

    def __missing__(self, piece: str) -> tuple[str, str]:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self._ids(piece)
        if len(ids) == 1:
            found = str(ids[0]), self._tokens[ids[0]]
        else:
            found = " ".join(map(str, ids)), " ".join([self._tokens[k] for k in ids])
        self[piece] = found
        return found


class WordEncoder:
    """Encodes whole texts; looks words up in the lexicon, then merges."""

    def __init__(self, vocabulary: str, lexicon: bytes):
        self._merger, self._lexicon = Merger(vocabulary), Lexicon(lexicon)
        special = self._merger.special
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._pieces = _Pieces(self.ids, self._merger.tokens)

    def ids(self, piece: str) -> list[int]:
        """The ids of a special token, or of one of the pieces that the vocabulary cuts text into."""
        if piece in self._merger.special:
            return [self._merger.special[piece]]
        data = piece.encode()
        return self._lexicon.get(data) or self._merger.merge(data)

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids, and the text that they decode to, each joined by spaces."""
        pieces: list[str] = []
        for part in self._special.split(text) if self._special and "<|" in text else (text,):
            if part in self._merger.special:
                pieces.append(part)
            else:
                # Sigma has one lower-case form here, also at a word's end.
                pieces += _PIECE.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        if not pieces:
            return 0, "", ""
        ids, decoded = map(" ".join, zip(*map(self._pieces.__getitem__, pieces), strict=True))
        return ids.count(" ") + 1, ids, decoded


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: bytes) -> WordEncoder:
    """One encoder for all tasks of a Python process."""
    return WordEncoder(vocabulary, lexicon)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) for the runs of letters in some texts, in lower case."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for word, n in counts.items():  # signs are cut off once for each distinct word
            for piece in (word,) if word.isalpha() else _NO_LETTERS.split(word):
                found[piece] += n
        found.pop("", None)
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").lower().split())
            if len(counts) > _REMEMBERED:
                yield counted()
                counts.clear()
    yield counted()


def frequent_words(texts: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words in all texts, up to ``most``.

    A histogram of the words' counts, in steps of about four percent, gives the
    count from which they are taken. So the driver receives only the histogram
    and the words chosen. The counts are written to the shared checkpoint folder.
    """
    spark = texts.sparkSession
    path = new_work_dir(spark, "words")
    counts = texts.select("text").mapInArrow(_count_words, "word string, n long")
    counts.groupBy("word").agg(F.sum("n").alias("n")).withColumn("step", F.floor(16 * F.log2("n")).cast("int")).write.parquet(path)
    counted = spark.read.schema("word string, n long, step int").parquet(path)
    least, total = None, 0
    for row in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    return [] if least is None else sorted(r["word"] for r in counted.where(F.col("step") >= least).select("word").collect())


def encode_texts(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): each text's token ids and what they decode to, joined by spaces.

    Null and empty texts have no tokens and decode to nothing. Special tokens
    in a text become their ids; none are added.
    """
    merger = Merger(vocabulary)
    entries = {}
    for word in frequent_words(docs, lexicon_words):
        word = unicodedata.normalize("NFC", word)
        entries[word.encode()] = merger.merge(word.encode())
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, compile_lexicon(entries)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n, ids, decoded = zip(*(encoder.encode(x.as_py() or "") for x in part.column("text")), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")


def encoding_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of the tokens and of the decoded text, for every document of a corpus folder."""
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json", tokenizers))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
