"""Documents linked by the Jaccard similarity of their word shingles, by a grouped prefix join.

1. Every shingle gets its number of holders, summed over all documents. Shingles
   are ordered by it, the rarest first. Two sets can only be similar enough if they
   share a shingle of their *prefixes*, the first fifth or so in that order. A
   document whose prefix is all its own has no partner, which settles most.
2. Equal sets are one member. Members with the same prefix and size form a group,
   and only groups are looked up by the shingles of their prefixes.
3. Pairs of groups whose sizes allow the similarity are expanded into pairs of
   members, and the whole sets of those are compared.

What is wanted are the classes that links connect, so members of one class need no
comparison. Rounds first compare every member with one other of each crowded
shingle. They join large clusters in linear time; the pairs of different classes
that are left are compared in full, so no link between classes is lost. Where a
shingle is still crowded, its members meet in blocks, so that no list of pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bk_tree import join_labels
from loglens.llm.components import connected_components
from loglens.llm.hashed_text import words
from loglens.llm.spans import SpanHashes, mix, packed, slices
from loglens.llm.tables import group_count, read_table, total_bytes
from loglens.session import new_work_dir

#: Text of one group of documents, and text hashed at once.
_GROUP_BYTES, _SLICE = 16 << 20, 1 << 20
#: Rounds go on while there are more pairs between classes than this for each entry of a prefix.
_PAIRS_EACH = 4
#: Members that each one is compared with in a round.
_TRIES = 4
#: Members from which a shingle is crowded, members of one block, and shingles that blocks compare at once.
_CROWD, _BLOCK, _COLUMNS = 256, 1000, 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles; A to Z count as lower case."""
    for first, last in slices(offsets, _SLICE):
        text = np.frombuffer(data[offsets[first] : offsets[last]].tobytes().lower(), np.uint8)
        starts, ends = words(text, offsets[first : last + 1] - offsets[first])
        edges = np.searchsorted(starts, offsets[first : last + 1] - offsets[first])
        hashes = SpanHashes(text).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        whole = _chain(hashes, size)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(whole[a : b - size + 1])
            else:  # too short for a shingle: the whole sequence is one
                yield _chain(hashes[a:b], b - a) if b > a else hashes[:0]


def _chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    runs = np.full(n, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + hashes[k : k + n])
    return runs


def _sets(table: pa.Table, size: int) -> list[np.ndarray]:
    return list(shingle_sets(*packed(table.column("text")), size)) if table.num_rows else []


def _report(size: int, shards: int):
    def held(table: pa.Table) -> pa.Table:
        """How many documents of the group hold each shingle, for the shingle's shard."""
        found, count = np.unique(np.concatenate(_sets(table, size)), return_counts=True)
        shard = (found % np.uint64(shards)).astype(np.int64)
        order = np.argsort((shard.astype(np.uint64) << np.uint64(32)) | found >> np.uint64(32), kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        mark, few = _marks(found)[order], np.minimum(count, 255).astype(np.uint8)[order]
        used = np.flatnonzero(np.diff(edges)).tolist()
        return pa.table({
            "shard": pa.array(used, pa.int64()),
            "part": pa.array([table.column("part")[0].as_py()] * len(used), pa.int64()),
            "marks": pa.array([mark[edges[k] : edges[k + 1]].tobytes() for k in used], pa.binary()),
            "counts": pa.array([few[edges[k] : edges[k + 1]].tobytes() for k in used], pa.binary()),
        })

    return held


def _marks(shingles: np.ndarray) -> np.ndarray:
    """What tells shingles of a shard apart. Two that share a mark count as one, which only changes their place in the order."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _shared(table: pa.Table) -> pa.Table:
    """Of a shard's shingles, those with two holders or more, for each group that reported them."""
    reported = [np.frombuffer(x, np.uint32) for x in table.column("marks").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint8) for x in table.column("counts").to_pylist()])
    _, at = np.unique(np.concatenate(reported), return_inverse=True)
    holders = np.bincount(at, counts)[at]
    edges = np.cumsum([0, *map(len, reported)])
    kept = [holders[a:b] > 1 for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({
        "part": table.column("part"), "shard": table.column("shard"),
        "marks": pa.array([x[k].tobytes() for x, k in zip(reported, kept, strict=True)], pa.binary()),
        "holders": pa.array([holders[a:b][k].astype(np.float32).tobytes() for a, b, k in zip(edges[:-1], edges[1:], kept, strict=True)], pa.binary()),
    })


def _members(size: int, shards: int, percent: int):
    def members(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """The set of each document, with the shingles of its prefix that others hold too."""
        sets = _sets(texts, size)
        known, holders = np.zeros(0, np.uint64), np.zeros(0, np.float32)
        if shared.num_rows:
            known = np.concatenate([np.uint64(k) << np.uint64(32) | np.frombuffer(x, np.uint32) for k, x in zip(shared.column("shard").to_pylist(), shared.column("marks").to_pylist(), strict=True)])
            holders = np.concatenate([np.frombuffer(x, np.float32) for x in shared.column("holders").to_pylist()])
            order = np.argsort(known)
            known, holders = known[order], holders[order]
        prefixes, names = [], []
        for found in sets:
            code = found % np.uint64(shards) << np.uint64(32) | _marks(found)
            at = np.searchsorted(known, code)
            shared = np.flatnonzero(np.append(known, 0)[at] == code) if len(known) else at[:0]
            first = len(found) + (-percent * len(found)) // 100 + 1 - (len(found) - len(shared))
            if first > 0 and len(shared):  # the shingles of this document alone come first and don't fill the prefix
                found_there = found[shared]
                prefixes.append(found_there[np.lexsort((found_there, holders[at[shared]]))[:first]].view(np.int64))
                names.append(xxhash.xxh3_128_digest(found.tobytes()))
            else:
                prefixes.append(None)
                names.append(None)
        return pa.table({
            "doc_id": texts.column("doc_id") if texts.num_rows else pa.array([], pa.int64()),
            "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
            "member": pa.array(names, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shingles": pa.array([x.tobytes() if n else None for x, n in zip(sets, names, strict=True)], pa.binary()),
        })

    return members


def _alike(percent: int):
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose sets are similar enough."""
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for k, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"), strict=True)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                linked[k] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return alike


def _compare(percent: int):
    def linked(table: pa.Table) -> pa.Table:
        """Links that connect the similar members of two blocks, or of one."""
        members, sizes = table.column("member").to_pylist(), np.asarray(table.column("size").to_numpy(), np.int64)
        shingles = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint64)
        _, column, holders = np.unique(shingles, return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sizes)), sizes), holders > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(shared.sum()), _COLUMNS):
            a, b = np.searchsorted(column, [first, first + _COLUMNS])
            held = np.zeros((len(sizes), _COLUMNS), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            common += held @ held.T
        x, y = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
        labels = join_labels(np.arange(len(sizes)), x, y)
        joined = np.flatnonzero(labels != np.arange(len(labels))).tolist()
        return pa.table({"a": pa.array([members[k] for k in joined], pa.binary()), "b": pa.array([members[labels[k]] for k in joined], pa.binary())})

    return linked


class _Join:
    """Links between members, found through the groups that share a prefix shingle."""

    def __init__(self, sets: DataFrame, percent: int, folder: str):
        self._percent, self._folder, self._written = percent, folder, 0
        self._sets = sets
        groups = sets.select("group", "size", "prefix").dropDuplicates(["group"])
        self._posts = self._stored(groups.select(F.explode("prefix").alias("shingle"), "group", "size"))
        self._members = sets.select("member", "group")

    def _stored(self, rows: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._folder}/{self._written}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _fits(self, a: str, b: str):
        """Whether two sizes allow the similarity."""
        return F.lit(100) * F.least(a, b) >= F.lit(self._percent) * F.greatest(a, b)

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Of pairs (a, b) of members, those that are similar enough."""
        whole = self._sets.select("member", "shingles")
        for side in ("a", "b"):
            pairs = pairs.join(whole.select(F.col("member").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        return self._stored(pairs.select("a", "b", "set_a", "set_b").mapInArrow(_alike(self._percent), "a binary, b binary"))

    def classes(self) -> DataFrame:
        """(member, class) for all members; a class is named by one of its members."""
        links, turn = None, 0
        entries, members = self._posts.count(), self._members.count()
        while True:
            named = self._members.withColumn("class", F.col("member"))
            if links is not None:
                found = connected_components(links)
                named = self._stored(self._members.join(found.withColumnRenamed("node", "member"), "member", "left").select(
                    "member", "group", F.coalesce("component", "member").alias("class")
                ))
            # Members of one group and class stand together. A shingle whose groups are all of one class is settled.
            units = named.groupBy("group", "class").agg(F.count("*").alias("n"), F.min_by("member", F.xxhash64("member", F.lit(turn))).alias("leader"))
            posts = self._posts.join(units, "group")
            open_ = posts.groupBy("shingle").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y").select("shingle")
            posts = self._stored(posts.join(open_, "shingle", "left_semi"))
            counts = posts.groupBy("shingle", "class").agg(F.sum("n").alias("n"))
            left = counts.groupBy("shingle").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
            if not left:
                return named.select("member", "class")
            last = left <= _PAIRS_EACH * entries or turn > 0 and new.count() <= members // 100
            if last:
                crowded = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > _CROWD).select("shingle")
                new = self._linked(self._all_pairs(posts.join(crowded, "shingle", "left_anti"), named)).union(self._crowds(posts.join(crowded, "shingle", "left_semi"), named))
            else:
                new = self._linked(self._some_each(posts, named, turn))
            links = new if links is None else links.union(new)
            turn += 1
            if last:
                found = connected_components(links)
                return self._stored(self._members.join(found.withColumnRenamed("node", "member"), "member", "left").select("member", F.coalesce("component", "member").alias("class")))

    def _some_each(self, posts: DataFrame, named: DataFrame, turn: int) -> DataFrame:
        """Each member with a few of the largest class that shares a prefix shingle, if it isn't in that class."""
        place = F.xxhash64("leader", "shingle", F.lit(turn))
        some = F.min(F.struct(place.alias("place"), "leader", F.col("size").alias("other_size")))
        largest = posts.groupBy("shingle", "class").agg(F.sum("n").alias("n"), some.alias("other")).groupBy("shingle").agg(
            F.max(F.struct("n", "other", F.col("class").alias("largest"))).alias("x")
        ).select("shingle", "x.other", "x.largest")
        near = posts.join(largest, "shingle").where((F.col("class") != F.col("largest")) & self._fits("size", "other.other_size"))
        # At most one for each shingle of a prefix.
        chosen = near.groupBy("group", "class").agg(F.slice(F.array_sort(F.collect_set("other.leader")), 1, _TRIES).alias("others"))
        return named.join(chosen, ["group", "class"]).select(F.col("member").alias("a"), F.explode("others").alias("b"))

    def _crowds(self, posts: DataFrame, named: DataFrame) -> DataFrame:
        """Links between the classes of crowded shingles.

        Groups that crowded shingles connect are one crowd. Members of its largest
        class needn't meet each other: their blocks only meet those of the others.
        """
        posts = self._stored(posts.select("shingle", "group"))
        first = posts.groupBy("shingle").agg(F.min("group").alias("first"))
        joined = posts.join(first, "shingle").select("group", "first").distinct()
        found = connected_components(joined, "group", "first").select(F.col("node").alias("group"), F.col("component").alias("crowd"))
        crowds = posts.select("group").distinct().join(found, "group", "left").select("group", F.coalesce("crowd", "group").alias("crowd"))
        members = self._stored(named.join(crowds, "group"))
        classes = members.groupBy("crowd", "class").agg(F.count("*").alias("n"))
        sizes = classes.groupBy("crowd").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("all"))
        blocks = lambda n: F.ceil(n / F.lit(_BLOCK)).cast("int")
        dealt = members.join(sizes, "crowd").select(
            "crowd", "member", blocks(F.col("all") - F.col("most")).alias("others"), blocks(F.col("most")).alias("large"), (F.col("class") == F.col("largest")).alias("in_largest")
        )
        # Blocks of the largest class have numbers below zero.
        own = F.when(F.col("in_largest"), -1 - F.pmod(F.xxhash64("member"), F.col("large"))).otherwise(F.pmod(F.xxhash64("member"), F.col("others"))).cast("int")
        met = F.when(F.col("in_largest"), F.sequence(F.lit(0), F.col("others") - 1)).otherwise(F.sequence(-F.col("large"), F.col("others") - 1))
        sent = dealt.where("others > 0").select("crowd", "member", own.alias("own"), F.explode(met).alias("met")).select(
            "crowd", "member", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high")
        )
        whole = self._sets.select("member", "size", "shingles")
        return self._stored(sent.join(whole, "member").groupBy("crowd", "low", "high").applyInArrow(_compare(self._percent), "a binary, b binary"))

    def _all_pairs(self, posts: DataFrame, named: DataFrame) -> DataFrame:
        """All pairs of members of different classes that share a prefix shingle."""
        counts = posts.select("shingle", "class").distinct()
        other = counts.select("shingle", F.col("class").alias("class_b"))
        classes = counts.withColumnRenamed("class", "class_a").join(other, "shingle").where("class_a < class_b")
        side = lambda s: posts.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("class", "group", "size")))
        groups = classes.join(side("a"), ["shingle", "class_a"]).join(side("b"), ["shingle", "class_b"]).where(
            self._fits("size_a", "size_b")
        ).select("group_a", "class_a", "group_b", "class_b").distinct()
        for s in ("a", "b"):
            groups = groups.join(named.select(*(F.col(c).alias(f"{c}_{s}") for c in ("group", "class")), F.col("member").alias(s)), [f"group_{s}", f"class_{s}"])
        return groups.select("a", "b")


def linked_documents(docs: DataFrame, *, words_each: int = 5, percent: int = 80, group_bytes: int = _GROUP_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked if the intersection of their shingle sets has at
    least ``percent`` percent of the size of the union. ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. A text with
    fewer words than a shingle has its whole sequence as one.

    A text without words, or null, has no shingles and no links. A null doc_id is
    greater than every other, and is only the component of documents that reach
    no other id. Rows that repeat a doc_id are documents of their own. Shingles
    are told apart by 64-bit hashes. An empty table gives an empty result.
    """
    if not 0 < percent <= 100 or words_each < 1:
        raise ValueError("percent must be from 1 to 100, and words_each 1 or more")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingles")
    groups = group_count(total_bytes(docs, "text"), spark, group_bytes)
    # The same exchange of texts serves both steps that read them.
    texts = docs.where("text is not null").select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    ).repartition(groups, "part")
    held = texts.groupBy("part").applyInArrow(_report(words_each, groups), "shard long, part long, marks binary, counts binary")
    shared = held.groupBy("shard").applyInArrow(_shared, "part long, shard long, marks binary, holders binary")
    texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        _members(words_each, groups, percent), "doc_id long, n_shingles long, member binary, prefix array<long>, shingles binary"
    ).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    members = found.where("member is not null").groupBy("member").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix"), F.first("shingles").alias("shingles")
    ).withColumn("group", F.xxhash64("prefix", "size"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    classes = _Join(members, percent, folder).classes().join(members.select("member", "least"), "member")
    least = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    names = classes.select("member", "class").join(least, "class").select("member", "component_id")
    linked = found.select("doc_id", "n_shingles", "member").join(names, "member", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    bare = docs.where("text is null").select(
        F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").cast("long").alias("component_id")
    )
    return linked.union(bare)


def linked_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder, and which of them are linked by their shingles."""
    return linked_documents(read_table(spark, folder, "documents"))
