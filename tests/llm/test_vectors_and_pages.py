"""Nearest neighbours against brute force, and the text of small pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from loglens.llm.page_text import blocks, main_text
from loglens.llm.permutation_index import nearest_neighbours


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        score = (units * units[query]).sum(axis=1)
        score[query] = -2
        hits += len(set(got[query]) & set(np.lexsort((np.arange(1500), -score))[:5].tolist()))
    assert sorted(got) == list(range(0, 1500, 50))
    assert got[100] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * len(got)
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_scaled_copies_are_all_compared(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:1300] = vectors[700] * 2.0 ** np.arange(-300, 300)[:, None]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for query in (700, 1000, 1299):
        got = nearest_neighbours(table, table.where(f"vec_id = {query}")).orderBy("rank").collect()
        assert [r.vec_id for r in got] == [k for k in range(700, 706) if k != query][:5]


def test_main_text_of_pages(spark):
    # Made-up pages.
    shared = "Welcome to our site where you find news and more every day of the week."
    own = " ".join(f"w{k}" for k in range(12))
    article = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy <div>now</div></div>"
        "<article><h1>Fish &amp; chips</h1><p>One\n two&nbsp;three <b>four<br><p>five<!-- no --><div class=comments>Nice!</div></article><footer>&copy;</footer>"
    )
    pages = [
        (1, "http://a.example/1", article), (2, "http://a.example/2", article), (3, None, None), (4, "http://b.example", ""),
        *((10 + k, f"http://c.example/{k}", f"<div>{shared}</div><div>{own} {k}a{k} </div>") for k in range(1)),
        (20, "http://d.example/1", f"<div>{shared}</div><p>first page"), (21, "http://d.example/2", f"<div>{shared}</div><p>second page"),
    ]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "Fish & chips\nOne two three four\nfive"
    assert got == {
        1: (text, len(text)), 2: (text, len(text)), 3: ("", 0), 4: ("", 0), 10: (f"{shared}\n{own} 0a0", len(shared) + len(own) + 5),
        20: ("first page", 10), 21: ("second page", 11),
    }


def test_a_passage_of_two_pages_is_found_across_the_groups_of_a_large_host(spark):
    # Made-up pages without an article element; the passage stands on two of them.
    own = {k: " ".join(f"w{k}x{j}" for j in range(12)) for k in range(40)}
    passage = " ".join(f"again{j}" for j in range(9))
    pages = [(k, f"http://e.example/{k}", f"<p>{text}</p>" + (f"<p>{passage}</p>" if k in (3, 31) else "")) for k, text in own.items()]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for group_bytes in (300, 8 << 20):
        assert {r.page_id: r.text for r in main_text(table, group_bytes=group_bytes).collect()} == own


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages without an article element: a repeated row, other urls and other markup for one text.
    text = " ".join(f"w{k}" for k in range(20))
    menu = " ".join(f"menu{k}" for k in range(10))
    copies = [(1, "http://f.example/1", f"<p>{menu}</p><p>{text}</p>")] * 2 + [(k, f"http://f.example/{k}", f"<p>{menu} {text}</p>") for k in range(2, 9)]
    table = spark.createDataFrame([*copies, (9, "http://f.example/9", f"<p>{menu}</p><p>other")], "page_id long, url string, html string")
    for group_bytes in (300, 8 << 20):
        got = sorted((r.page_id, r.text) for r in main_text(table, group_bytes=group_bytes).collect())
        assert got == [*((k, text) for k, _, _ in copies), (9, "other")]


@pytest.mark.parametrize(("source", "text"), [
    # Made-up pages whose markup is easily misread.
    ("<div class='content has-sidebar'><article><p>one</p></article></div>", ["one"]),
    ("<article><p>one</p><div class='share-price'>two</div><div class='share-buttons'>x</div></article>", ["one", "two"]),
    ("<article>one</article><article class='comment'>x</article><section id=comments><article>x</article></section>", ["one"]),
    ("<p title=it's>one</p><p title=\"a>b\">two</p><p title='>three</p><p>four", ["one", "two", "three", "four"]),
    ("<div class='widget'>x<main>one</main>two</div><div class=nav-bar>x</div>three", ["one", "two", "three"]),
    ("<nav><article>x</article></nav>1 < 2 <3 <!-- x --> <![CDATA[x]]>&lt;p&gt;<title>x</title><p", ["1 < 2 <3 <p><p"]),
    ("one<script>x</p>", ["one"]), ("", []), ("<", ["<"]), ("<p>", []),
])
def test_blocks_of_awkward_markup(source, text):
    assert blocks(source)[0] == text


@pytest.mark.parametrize("piece", ["<a ", "<a b=\"", "<a b='\"", "<script ", "<!-- ", "<div class=ad>", "<", "</p", "<a b=\">\" "])
def test_broken_pages_take_linear_time(piece):
    began = time.process_time()
    blocks(piece * (1_000_000 // len(piece)))
    blocks(piece * (1_000_000 // len(piece)) + "\">")
    assert time.process_time() - began < 4
