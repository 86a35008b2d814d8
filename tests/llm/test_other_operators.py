"""Search, page text and personal data on small built rows. Pages and personal data are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from relata.llm.page_text import Page, extract_pages
from relata.llm.top_k import top_k

PAGE = """<html><head><title>{0}</title><script>var t = "</p>";</script></head><body><nav><a href="/x">Menu</a></nav>
<div class="ad">Buy this</div><article><h1>{0}</h1>{1}</article><footer>&copy; us</footer></body></html>"""


def test_search_matches_ranking_every_vector(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).tolist() for i in range(90)}
    vectors |= {i: vectors[0] for i in range(90, 130)}
    odd = [(200, None), (220, [None] * 8), (240, [float("nan")] * 8), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for query in range(0, 130, 20):
        ranked = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert [tuple(row) for row in found] == expected


def test_pages_lose_their_template_and_keep_the_article(spark):
    bodies = ["<p>One &amp; <b>two</b>\n three<p>four", "<p>Only</p>", "<p>a</p><ul><li>b<li>c</ul>",
              "<p>text</p><section class='comments'><p>First!</p></section>"]
    expected = ["T0\nOne & two three\nfour", "T1\nOnly", "T2\na\nb\nc", "T3\ntext"]
    rows = [(i, f"http://host.example/{i}", PAGE.format(f"T{i}", body), 0) for i, body in enumerate(bodies)]
    rows += [(4, None, None, 0), (5, "http://other.example/", "", 0), (6, "http://third.example/", "no markup", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {row.page_id: row.text for row in extract_pages(pages).collect()}
    assert [found[i] for i in range(7)] == [*expected, "", "", "no markup"]


def page_texts(spark, pages):
    rows = [(i, f"http://host.example/{i}", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_pages(table).collect()}
    return [found[i] for i in range(len(pages))]


def test_text_before_the_first_tag_is_kept(spark):
    assert page_texts(spark, ["Intro text <b>word</b> more"]) == ["Intro text word more"]


def test_one_odd_page_leaves_the_template_as_it_is(spark):
    page = "<html><body><div class='top'>Home News</div><div class='text'><p>Story {0} is long enough</p></div></body></html>"
    odd = "<html><body><div class='top'>x</div><div class='top'>y</div><div class='text'>a</div><div class='text'>b</div></body></html>"
    assert page_texts(spark, [*map(page.format, range(6)), odd])[:6] == [f"Story {i} is long enough" for i in range(6)]


def test_every_slot_of_an_article_is_extracted(spark):
    byline = "<body><article><div class='byline'>By X</div><p>First {0}</p><p>Second {0}</p></article></body>"
    assert page_texts(spark, [byline.format(i) for i in range(4)]) == [f"By X\nFirst {i}\nSecond {i}" for i in range(4)]
    parts = "<h1>Title {0}</h1><div class='lead'>Lead {0}</div><div class='body'><p>The long body of page {0}</p></div>"
    expected = [f"Title {i}\nLead {i}\nThe long body of page {i}" for i in range(4)]
    for around in ("<body><article>{}</article></body>", "<body><div class='top'>Home</div><div class='page'>{}</div></body>"):
        assert page_texts(spark, [around.format(parts.format(i)) for i in range(4)]) == expected


def test_parts_that_repeat_on_a_page_are_its_template_too(spark):
    card = "<div class='card'><h4>Read next</h4><div class='to'><a href='/{0}'>Other story {0}</a></div></div>"
    page = "<body><div class='text'><p>The long story of page {0}</p><p>goes on</p></div>{1}</body>"
    pages = [page.format(i, "".join(card.format(10 * i + k) for k in range(2 + i % 3))) for i in range(6)]
    assert page_texts(spark, pages) == [f"The long story of page {i}\ngoes on" for i in range(6)]
    assert Page(pages[1]).leaders() == {"<body>": "", "<div text>": "", "<div card>": "<div card>", "<h4>": "<div card>",
                                        "<div to>": "<div card>"}


def test_wrappers_named_like_asides_keep_their_article(spark):
    inner = "<nav><a href='/'>Home</a></nav><div class='sidebar'>More</div><article><p>The long text of page {0}</p></article>"
    for wrapper in ("<div class='content-sidebar-wrap'>{}</div>", "<div class='no-header'>{}</div>", "<form id='f'>{}</form>"):
        pages = [f"<html><body>{wrapper.format(inner.format(i))}</body></html>" for i in range(3)]
        assert page_texts(spark, pages) == [f"The long text of page {i}" for i in range(3)]
