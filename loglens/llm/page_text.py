"""The main text of web pages, without markup and what a site repeats around it.

1. Markup cuts a page into blocks of text. Menus, footers, adverts, forms and the
   like are left out by their elements and class names.
2. The words of all pages of a host are put one after the other. Their suffix
   array shows which runs of words stand on two pages or more. Pages with the
   same words are copies and count as one.
3. A large host is dealt over several groups of pages, each with its own array.
   If some of its pages need it, every group reports the hashes of its runs, each
   once, and learns which of them other groups hold too.
4. Text in an ``article`` or ``main`` element is the page's own, even where another
   page republishes it. A page without such an element keeps what is left of its
   blocks when the runs that it shares with other pages are cut out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashed_text import words
from loglens.llm.spans import SpanHashes, mix, packed, slices
from loglens.llm.suffix_array import common_prefixes, suffix_array
from loglens.llm.tables import group_count, read_table
from loglens.operators.joins import broadcast_if_small

#: Words of a run that counts as repeated.
RUN = 8
#: Page source of one group of pages, in bytes.
_GROUP_BYTES = 8 << 20
#: Pages parsed, and bytes of text hashed, at once.
_PAGES, _SLICE = 250, 1 << 20
#: The rest of a tag after its name. A quote only opens a value right after the equals sign.
_ATTRIBUTES = re.compile(r"""((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>""")
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
#: Elements whose content is no text of the page, and where each ends.
_HIDDEN = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in "script style title textarea noscript template svg iframe select".split()}
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_LEFT_OUT = frozenset("aside button dialog footer form head menu nav".split())
_OWN_TEXT = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_VALUE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names of classes, ids and roles that mark what isn't main text, and words that may stand beside one in such a name.
_COMMENTS = frozenset("comment comments disqus".split())
_FURNITURE = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies menu nav navbar navigation newsletter notice notices "
    "popup promo related share sidebar social sponsored subscribe widget".split()
)
_BESIDE = frozenset("area bar block bottom box buttons container global left links list main page right section site slot top unit wrapper".split())


def _marked(attributes: str) -> frozenset[str]:
    """The words that mark an element as other than main text, each from a name that says nothing else."""
    found: set[str] = set()
    for value in _VALUE.finditer(attributes):
        for name in (value[1] or value[2] or value[3] or "").lower().split():
            parts = set(re.split(r"[-_]+", name))
            if parts <= _FURNITURE | _BESIDE:
                found |= parts & _FURNITURE
    return frozenset(found)


def _tags(source: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of all markup, in time linear in the page.

    Comments, declarations and hidden elements have no name.
    """
    at, last, quotes = 0, source.rfind(">"), True
    while (at := source.find("<", at)) >= 0:
        closing, name, attributes = False, "", ""
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            end = len(source) if end < 0 else end + 3
        elif at > last:
            return
        elif tag := _TAG.match(source, at):
            closing, name = bool(tag[1]), tag[2].lower()
            rest = _ATTRIBUTES.match(source, tag.end()) if quotes else None
            if rest:
                attributes, end = rest[1], rest.end()
            else:  # a quote that never ends: from here on a tag ends at the next sign
                quotes, end = False, source.find(">", tag.end()) + 1
                attributes = source[tag.end() : end - 1]
            if name in _HIDDEN and not closing:
                over = _HIDDEN[name].search(source, end)
                name, end = "", over.end() if over else len(source)
        elif source[at + 1 : at + 2] in ("!", "?", "/"):
            end = source.find(">", at) + 1
        else:
            at += 1
            continue
        yield at, end, closing, name, attributes
        at = end


def blocks(source: str) -> tuple[list[str], list[bool]]:
    """The text blocks of a page in order, and whether each is in an article.

    Character references are decoded, and white space in a block is one space.
    An element is left out by its name or its classes. One that is left out by a
    class, comments aside, goes on where the page's first article begins in it.
    """
    found, own, parts = [], [], []
    left_out, depth, article, at, may_hold = "", 0, 0, 0, False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(text)
            own.append(article > 0)

    for start, end, closing, name, attributes in _tags(source):
        if not left_out and start > at:
            parts.append(source[at:start])
        at = end
        if left_out:  # until the element that began it ends; a paragraph ends where the next block begins
            if may_hold and name in _OWN_TEXT and not closing and not any(own) and not _marked(attributes):
                left_out = ""
            else:
                if name == left_out:
                    depth += -1 if closing else 1
                if depth == 0 or left_out == "p" and name in _BLOCKS:
                    left_out = ""
                continue
        if name == "br":
            parts.append(" ")
        marked = _marked(attributes) if attributes and name and not closing and name not in _VOID and name not in ("body", "html") else frozenset()
        if name in _BLOCKS or name in _LEFT_OUT:
            end_block()
        if closing:
            article -= name in _OWN_TEXT and article > 0
        elif marked or name in _LEFT_OUT or name == "header" and not article:
            left_out, depth, may_hold = name, 1, name not in _LEFT_OUT and name != "header" and not marked & _COMMENTS
        elif name in _OWN_TEXT:
            article += 1
    if not left_out:
        parts.append(source[at:])
    end_block()
    return found, own


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, _PAGES) for whole in batches for at in range(0, whole.num_rows, _PAGES)):
        parsed = [blocks(x.as_py() or "") for x in batch.column("html")]
        texts = ["\n".join(b) for b, _ in parsed]
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c) for c in ("page_id", "url", "host", "parts", "part")),
            pa.array(texts, pa.string()), pa.array([bytes(own) for _, own in parsed], pa.binary()),
            pa.array(np.fromiter((xxhash.xxh64_intdigest(t.replace("\n", " ")) for t in texts), np.uint64, len(texts)).view(np.int64)),
        ], ["page_id", "url", "host", "parts", "part", "blocks", "own", "content"])


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return np.asarray(table.column(name).to_numpy(), np.int64).astype(np.uint64)


def _without_own_text(table: pa.Table) -> np.ndarray:
    return np.array([1 not in own for own in table.column("own").to_pylist()], bool)


def _hashed_words(data: np.ndarray, offsets: np.ndarray, host: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, page and hash of every word; the hash of a word differs from host to host."""
    starts, ends = words(data, offsets)
    page = np.searchsorted(offsets, starts, "right") - 1
    edges, hashes = np.searchsorted(starts, offsets), np.empty(len(starts), np.uint64)
    for a, b in slices(offsets, _SLICE):
        base, part = offsets[a], slice(edges[a], edges[b])
        hashes[part] = SpanHashes(data[base : offsets[b]]).of(starts[part] - base, ends[part] - base)
    return starts, ends, page, mix(hashes + host[page])


def _runs(page: np.ndarray, hashes: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``run`` words on one page, and the run's hash."""
    n = max(0, len(page) - run + 1)
    total = np.zeros(n, np.uint64)
    for k in range(run):
        total = mix(total * np.uint64(3) + hashes[k : k + n])
    at = np.flatnonzero(page[:n] == page[run - 1 : run - 1 + n])
    return at, total[at]


def _repeated_here(page: np.ndarray, content: np.ndarray, hashes: np.ndarray, run: int = RUN) -> np.ndarray:
    """The first words of the runs of ``run`` words that two pages of a host have, by suffix array.

    Pages with the same ``content`` are copies and count as one.
    """
    if len(page) < run:
        return np.zeros(0, np.int64)
    # No repeated run crosses a pair of words that stands only once, so the array needs the stretches between those.
    _, pair, times = np.unique(mix(hashes[:-1] * np.uint64(3) + hashes[1:]), return_inverse=True, return_counts=True)
    new = np.append(True, (times[pair] == 1) | (page[1:] != page[:-1]))
    stretch = np.cumsum(new) - 1
    kept = np.flatnonzero(np.bincount(stretch)[stretch] >= run)
    if not len(kept):
        return kept
    _, token = np.unique(hashes[kept], return_inverse=True)
    stretch = np.cumsum(new[kept]) - 1
    slot = np.arange(len(kept)) + stretch
    text = np.zeros(len(kept) + int(stretch[-1]) + 1, np.int64)  # a zero ends each stretch
    text[slot] = token + 1
    pages = np.zeros(len(text), np.uint64)
    pages[slot] = content[page[kept]]
    order = suffix_array(text)
    first = np.flatnonzero(common_prefixes(text, order)[order] < run)
    shared = np.minimum.reduceat(pages[order], first) != np.maximum.reduceat(pages[order], first)
    begins = np.zeros(len(text), bool)
    begins[order] = np.repeat(shared, np.diff(first, append=len(text)))
    inside = np.arange(len(kept)) + run <= np.searchsorted(stretch, stretch, "right")
    return kept[begins[slot] & inside]


def _asking(table: pa.Table) -> pa.Table:
    """Hosts of several groups with a page here whose text depends on the other pages."""
    return table.filter(pa.array(_without_own_text(table))).filter(pc.field("parts") > 1).select(["host", "parts"]).group_by(["host", "parts"]).aggregate([])


def _report(shards: int):
    def runs_held(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """The runs of the asked hosts' pages, for the shard of each."""
        if texts.num_rows and asked.num_rows:
            texts = texts.filter(pc.is_in(texts.column("host"), asked.column("host").combine_chunks()))
        rows: dict[str, list] = {"shard": [], "part": [], "runs": [], "contents": []}
        if texts.num_rows and asked.num_rows:
            data, offsets = packed(texts.column("blocks"))
            _, _, page, hashes = _hashed_words(data, offsets, _numbers(texts, "host"))
            at, runs = _runs(page, hashes)
            contents = _numbers(texts, "content")[page[at]]
            order = np.lexsort((contents, runs))
            runs, contents = runs[order], contents[order]
            # Two different pages are enough to show that a run is repeated: the first and the last speak for all.
            new = np.append(True, runs[1:] != runs[:-1])[: len(runs)]
            ends = np.append(new[1:], True)[: len(runs)]
            other = ends & (contents != contents[np.flatnonzero(new)][np.cumsum(new) - 1])
            runs, contents = runs[new | other], contents[new | other]
            shard = (runs % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            runs, contents, edges = runs[order], contents[order], np.searchsorted(shard[order], np.arange(shards + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                here = slice(edges[k], edges[k + 1])
                for name, value in zip(rows, (k, texts.column("part")[0].as_py(), runs[here].tobytes(), contents[here].tobytes()), strict=True):
                    rows[name].append(value)
        return pa.table(rows, pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("runs", pa.binary()), ("contents", pa.binary())]))

    return runs_held


def _on_two_pages(table: pa.Table) -> pa.Table:
    """Of a shard's runs, those that different pages hold, for each group that reported them."""
    reported = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
    contents = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("contents").to_pylist()])
    _, first, run = np.unique(np.concatenate(reported), return_index=True, return_inverse=True)
    repeated = np.zeros(len(first), bool)
    repeated[run[contents != contents[first][run]]] = True
    edges = np.cumsum([0, *map(len, reported)])
    held = [x[repeated[run[a:b]]].tobytes() for x, a, b in zip(reported, edges[:-1], edges[1:], strict=True)]
    return pa.table({"part": table.column("part"), "runs": pa.array(held, pa.binary())})


def _texts_left(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
    data, offsets = packed(table.column("blocks"))
    starts, ends, page, hashes = _hashed_words(data, offsets, _numbers(table, "host"))
    begins = _repeated_here(page, _numbers(table, "content"), hashes)
    if elsewhere.num_rows:
        at, runs = _runs(page, hashes)
        known = np.concatenate([np.frombuffer(x, np.uint64) for x in elsewhere.column("runs").to_pylist()])
        begins = np.union1d(begins, at[np.isin(runs, known)])
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, begins, 1)
    np.add.at(covered, begins + RUN, -1)
    repeated = np.cumsum(covered)[:-1] > 0
    edges = np.searchsorted(starts, offsets)
    block = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    texts = ["\n".join(t for t, o in zip((b or "").split("\n"), own) if o) for b, own in zip(table.column("blocks").to_pylist(), table.column("own").to_pylist(), strict=True)]
    for k in np.flatnonzero(_without_own_text(table)):
        kept = np.flatnonzero(~repeated[edges[k] : edges[k + 1]]) + edges[k]
        new = np.diff(block[kept], prepend=-1) > 0
        text = [(b"\n" if n else b" ") + data[a:b].tobytes() for a, b, n in zip(starts[kept], ends[kept], new, strict=True)]
        texts[k] = b"".join(text)[1:].decode()
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame, *, group_bytes: int = _GROUP_BYTES) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each page, a line for each block.

    ``pages`` needs page_id, url and html. A null or empty page has an empty
    text. Pages without a host in their url count as one host. Pages of a large
    host are dealt into several groups of about ``group_bytes`` of source, which
    doesn't change any text. Repeated rows and other copies of a page stay, and
    none loses what only its copies share.
    """
    host = F.xxhash64(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = named.groupBy("host").agg(F.sum(F.octet_length("html")).alias("bytes")).checkpoint()
    groups = group_count(sizes.agg(F.sum("bytes")).first()[0], pages.sparkSession, group_bytes)
    large = sizes.select("host", F.ceil(F.col("bytes") / F.lit(group_bytes)).alias("parts")).where("parts > 1")

    def group(number):
        return F.pmod(F.xxhash64("host", number), F.lit(groups).cast("long"))

    dealt = named.join(broadcast_if_small(large), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    # The same exchange of texts serves all three steps that read them.
    texts = dealt.select("page_id", "url", "host", "parts", group(F.pmod(F.xxhash64("page_id"), "parts")).alias("part"), "html").mapInArrow(
        _parse, "page_id long, url string, host long, parts long, part long, blocks string, own binary, content long"
    ).repartition(groups, "part")
    asking = texts.groupBy("part").applyInArrow(_asking, "host long, parts long").distinct()
    asked = asking.select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("k")).select(group(F.col("k")).alias("part"), "host").distinct()
    held = texts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(_report(groups), "shard long, part long, runs binary, contents binary")
    elsewhere = held.groupBy("shard").applyInArrow(_on_two_pages, "part long, runs binary")
    left = texts.groupBy("part").cogroup(elsewhere.groupBy("part")).applyInArrow(_texts_left, "page_id long, url string, text string")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a corpus folder."""
    return main_text(read_table(spark, folder, "pages"))
