"""Removes passages that an earlier document already holds, found with suffix arrays.

Two documents share a 50-byte string only if they share its *anchor*: the span
of ``ANCHOR`` bytes in it with the smallest hash. Text is therefore compared
only where an anchor occurs in two documents, in shards dealt by anchor:

1. Documents are dealt into groups of bounded size by doc_id; a group reports
   each of its anchors once, however many of its documents hold it.
2. Anchors of a single document drop out. For the others each group sends the
   text around them to the anchor's shard, each distinct piece once, with the
   smallest doc_id that holds it.
3. A shard builds the suffix array of its pieces by induced sorting. Suffixes
   whose common prefix is 50 bytes or more stand side by side, which gives the
   smallest doc_id of every 50-byte string. An anchor that always stands in the same
   piece needs no array.
4. Each group cuts the strings that a smaller doc_id holds out of its texts.

No step gathers the documents that share a passage, so a passage in a third of
all documents costs one row for each group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.spans import SpanHashes, expand, mix, packed, slices
from loglens.llm.suffix_array import common_prefixes, suffix_array
from loglens.llm.tables import group_count, read_table, total_bytes

#: Bytes of an anchor, and text of one group.
ANCHOR, GROUP_BYTES = 20, 8 << 20
#: Text hashed at once, and text of one suffix array.
_SLICE, _ARRAY = 1 << 20, 1 << 20
_NO_DOC = np.iinfo(np.int64).max


class _Pieces:
    """The runs of windows with one anchor each, over the texts of a group."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        self.start, self.windows, self.anchor, self.content, self.row = (np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
        found = [self._of(data, offsets, a, b, width) for a, b in slices(offsets, _SLICE)]
        if found := [x for x in found if x is not None]:
            self.start, self.windows, self.anchor, self.content, self.row = map(np.concatenate, zip(*found, strict=True))

    @staticmethod
    def _of(data: np.ndarray, offsets: np.ndarray, first: int, last: int, width: int):
        base = offsets[first]
        text, ends = data[base : offsets[last]], offsets[first + 1 : last + 1] - base
        n = len(text) - width + 1
        if n < 1:
            return None
        hashes = SpanHashes(text)
        spans = hashes.of_width(ANCHOR)
        least = (spans & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(spans), dtype=np.uint64)
        size, wide = 1, width - ANCHOR + 1
        while 2 * size <= wide:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if wide > size:
            least = np.minimum(least[: n], least[wide - size :])
        at = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        crossing = np.zeros(n + 1, np.int32)
        begins = np.append(0, ends[:-1])
        np.add.at(crossing, np.minimum(np.maximum(begins, ends - width + 1), n), 1)
        np.add.at(crossing, np.minimum(ends, n), -1)
        inside = np.cumsum(crossing[:n]) == 0
        change = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])))
        windows = np.diff(change, append=n)
        keep = inside[change]
        start, windows = change[keep], windows[keep]
        row = np.searchsorted(ends, start, "right") + first
        content = hashes.of(start, start + windows + width - 1)
        return start + base, windows, mix(spans[at[start]]), content, row

    def keep(self, which: np.ndarray) -> None:
        for name in ("start", "windows", "anchor", "content", "row"):
            setattr(self, name, getattr(self, name)[which])


def _doc_ids(table: pa.Table) -> np.ndarray:
    """doc_id of each row; null counts as greater than every other."""
    return np.asarray(table.column("doc_id").combine_chunks().cast(pa.int64()).fill_null(_NO_DOC).to_numpy(zero_copy_only=False), np.int64).ravel()


def _marks(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _by_shard(shard: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """The part of each shard in rows sorted by shard."""
    edges = np.searchsorted(shard, np.arange(shards + 1))
    return [(k, slice(int(edges[k]), int(edges[k + 1]))) for k in np.flatnonzero(np.diff(edges))]


def _bytes(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in parts], pa.binary())


def _anchors(width: int, shards: int):
    def report(table: pa.Table) -> pa.Table:
        pieces = _Pieces(*packed(table.column("text")), width)
        docs = _doc_ids(table)[pieces.row]
        shard = (pieces.anchor % np.uint64(shards)).astype(np.int64)
        mark = _marks(pieces.anchor)
        order = np.argsort((shard.astype(np.uint64) << np.uint64(32)) | mark, kind="stable")
        shard, mark, docs = shard[order], mark[order], docs[order]
        first = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (shard[1:] != shard[:-1]))) if len(mark) else np.zeros(0, np.int64)
        many = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first) if len(first) else np.zeros(0, bool)
        shard, mark = shard[first], mark[first]
        parts = _by_shard(shard, shards)
        group = table.column("group")[0].as_py()
        return pa.table({
            "shard": pa.array([k for k, _ in parts], pa.int64()),
            "group": pa.array([group] * len(parts), pa.int64()),
            "marks": _bytes([mark[x] for _, x in parts]),
            "many": _bytes([many[x] for _, x in parts]),
        })

    return report


def _shared(table: pa.Table) -> pa.Table:
    """Of a shard's anchors, those in two documents or more, for each group."""
    blocks = [np.frombuffer(x, np.uint32) for x in table.column("marks").to_pylist()]
    mark = np.concatenate(blocks)
    many = np.concatenate([np.frombuffer(x, bool) for x in table.column("many").to_pylist()])
    values, at, counts = np.unique(mark, return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[at[many]] = True
    keep = shared[at]
    edges = np.cumsum([0, *map(len, blocks)])
    out = [x[keep[a:b]] for x, a, b in zip(blocks, edges[:-1], edges[1:], strict=True)]
    return pa.table({"group": table.column("group"), "shard": table.column("shard"), "marks": _bytes(out)})


def _send(width: int, shards: int):
    def pieces_of(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if texts.num_rows:
            data, offsets = packed(texts.column("text"))
            pieces = _Pieces(data, offsets, width)
            docs = _doc_ids(texts)
        else:
            data, pieces, docs = np.zeros(0, np.uint8), _Pieces(np.zeros(0, np.uint8), np.zeros(1, np.int64), width), np.zeros(0, np.int64)
        known = [(np.uint64(k) << np.uint64(32)) | np.frombuffer(x, np.uint32) for k, x in zip(shared.column("shard").to_pylist(), shared.column("marks").to_pylist(), strict=True)]
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *known]))
        shard = pieces.anchor % np.uint64(shards)
        key = (shard << np.uint64(32)) | _marks(pieces.anchor)
        pieces.keep(_found(known, key)[0])
        # One of each distinct piece, with the smallest doc_id that holds it.
        docs = docs[pieces.row]
        order = np.lexsort((docs, pieces.content))
        content = pieces.content[order]
        order = order[np.append(True, content[1:] != content[:-1])] if len(order) else order
        shard = (pieces.anchor[order] % np.uint64(shards)).astype(np.int64)
        by = np.argsort(shard, kind="stable")
        order, parts = order[by], _by_shard(shard[by], shards)
        rows = [order[x] for _, x in parts]
        group = (texts if texts.num_rows else shared).column("group")[0].as_py()
        return pa.table({
            "shard": pa.array([k for k, _ in parts], pa.int64()),
            "group": pa.array([group] * len(parts), pa.int64()),
            "content": _bytes([pieces.content[x] for x in rows]),
            "anchor": _bytes([_marks(pieces.anchor[x]) for x in rows]),
            "windows": _bytes([pieces.windows[x].astype(np.uint8) for x in rows]),
            "doc": _bytes([docs[x] for x in rows]),
            "text": _bytes([data[expand(pieces.start[x], pieces.windows[x] + width - 1)] for x in rows]),
        })

    return pieces_of


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted array holds, and where."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, at


def _first_holders(data: np.ndarray, windows: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """For each window of the pieces, one after the other, the smallest doc_id that holds its string."""
    lengths = windows + width - 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int(lengths.sum()) + len(lengths), np.int32)  # a zero ends each piece
    text[expand(starts, lengths)] = data.astype(np.int32) + 1
    order = suffix_array(text)
    same = common_prefixes(text, order)[order] >= width
    first = np.flatnonzero(~same)
    least = np.minimum.reduceat(np.repeat(docs, lengths + 1)[order], first)
    holder = np.empty(len(text), np.int64)
    holder[order] = np.repeat(least, np.diff(first, append=len(text)))
    return holder[expand(starts, windows)]


def _compare(width: int):
    def shard_array(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        content, anchor, docs = column("content", np.uint64), column("anchor", np.uint32), column("doc", np.int64)
        windows, data = column("windows", np.uint8).astype(np.int64), column("text", np.uint8)
        begin = np.cumsum(windows + width - 1) - (windows + width - 1)
        # Each distinct piece once; those of one anchor stay in one array.
        order = np.lexsort((docs, content, anchor))
        new = np.append(True, content[order][1:] != content[order][:-1])
        one = order[new]
        at = np.cumsum(windows[one]) - windows[one]
        # The only piece of an anchor shares its strings with no other: its smallest doc_id holds them first.
        holder = np.repeat(docs[one], windows[one])
        begins_anchor = np.flatnonzero(np.append(True, anchor[one][1:] != anchor[one][:-1]))
        pieces = np.diff(begins_anchor, append=len(one))
        compared = np.flatnonzero(np.repeat(pieces > 1, pieces))
        ends = np.cumsum(windows[one[compared]] + width)
        begins_anchor = np.cumsum(pieces[pieces > 1]) - pieces[pieces > 1]
        first = 0
        while first < len(compared):  # whole anchors, up to the size of an array or one at least
            reached = np.searchsorted(ends, (ends[first - 1] if first else 0) + _ARRAY, "right")
            last = len(compared)
            if reached < last:
                k = np.searchsorted(begins_anchor, reached, "right") - 1
                if begins_anchor[k] <= first:
                    k += 1
                last = int(begins_anchor[k]) if k < len(begins_anchor) else last
            x = compared[first:last]
            p = one[x]
            holder[expand(at[x], windows[p])] = _first_holders(data[expand(begin[p], windows[p] + width - 1)], windows[p], docs[p], width)
            first = last
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        # A piece whose windows all have one first holder needs a single number.
        single = np.minimum.reduceat(holder, at) == np.maximum.reduceat(holder, at)
        sizes = [len(x) // 8 for x in table.column("content").to_pylist()]
        edges = np.cumsum([0, *sizes])
        rows = [place[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        count = np.where(single, 1, windows[one])
        return pa.table({
            "group": table.column("group"),
            "content": _bytes([content[one][x] for x in rows]),
            "counts": _bytes([count[x].astype(np.uint8) for x in rows]),
            "holders": _bytes([holder[expand(at[x], count[x])] for x in rows]),
        })

    return shard_array


def _cut(width: int, whole_characters: bool, carried: tuple[str, ...]):
    def texts_left(texts: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = packed(texts.column("text")) if texts.num_rows else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        docs = _doc_ids(texts) if texts.num_rows else np.zeros(0, np.int64)
        gone = np.zeros(len(data) + 1, np.int32)
        if answers.num_rows:
            column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in answers.column(name).to_pylist()])
            content, counts, holders = column("content", np.uint64), column("counts", np.uint8).astype(np.int64), column("holders", np.int64)
            at, order = np.cumsum(counts) - counts, np.argsort(content, kind="stable")
            pieces = _Pieces(data, offsets, width)
            hit, k = _found(content[order], pieces.content)
            pieces.keep(hit)
            k = order[k[hit]]
            steps = expand(np.zeros(len(k), np.int64), pieces.windows)
            piece = np.repeat(np.arange(len(k)), pieces.windows)
            first = holders[at[k][piece] + np.where(counts[k][piece] > 1, steps, 0)]
            windows = (pieces.start[piece] + steps)[first < docs[pieces.row][piece]]
            np.add.at(gone, windows, 1)
            np.add.at(gone, windows + width, -1)
        gone = np.cumsum(gone[:-1]) > 0
        if whole_characters and len(data):
            first = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
        total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.table({
            "doc_id": texts.column("doc_id"),
            "n_bytes": np.diff(offsets), "n_removed": total(gone), "n_spans": total(begins),
            "kept": pa.array(left, pa.binary()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
            **{name: texts.column(name) for name in carried},
        })

    return texts_left


def remove_repeated_passages(docs: DataFrame, *, width: int = 50, whole_characters: bool = False, group_bytes: int = GROUP_BYTES, carried: tuple[str, ...] = ()) -> DataFrame:
    """Cuts every byte that a ``width``-byte string of a smaller doc_id covers.

    ``docs`` needs ``doc_id`` and ``text``; of its other columns only those named
    in ``carried`` are kept, at the end of each row. Returns
    one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), ``kept`` (the bytes left) and their SHA-256. Strings are judged on the
    input, never on what is left. A cut may fall inside a character; with
    ``whole_characters`` it takes all of it.

    A null text is empty; texts shorter than ``width`` stay whole. A null
    doc_id counts as greater than every other. Rows with the same doc_id never
    cut each other. An empty table gives an empty result.
    """
    if not ANCHOR < width <= ANCHOR + 254:  # a piece has up to width - ANCHOR + 1 windows
        raise ValueError(f"width must be from {ANCHOR + 1} to {ANCHOR + 254}")
    groups = group_count(total_bytes(docs, "text"), docs.sparkSession, group_bytes)
    kinds = dict(docs.dtypes)
    # The same exchange of texts serves all three steps that read them.
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"), "doc_id", "text", *carried
    ).repartition(groups, "group")
    anchors = texts.groupBy("group").applyInArrow(_anchors(width, groups), "shard long, group long, marks binary, many binary")
    shared = anchors.groupBy("shard").applyInArrow(_shared, "group long, shard long, marks binary")
    pieces = texts.groupBy("group").cogroup(shared.groupBy("group")).applyInArrow(
        _send(width, groups),
        "shard long, group long, content binary, anchor binary, windows binary, doc binary, text binary",
    )
    answers = pieces.groupBy("shard").applyInArrow(_compare(width), "group long, content binary, counts binary, holders binary")
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _cut(width, whole_characters, carried),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string" + "".join(f", {name} {kinds[name]}" for name in carried),
    )


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of every document of a corpus folder."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")
