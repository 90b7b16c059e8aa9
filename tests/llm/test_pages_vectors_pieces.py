"""Page text, vector search and piece encoding on rows made up for the tests."""

import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from agroweather.llm import pieces, segment_search
from agroweather.llm.columns import small_parts
from agroweather.llm.page_text import main_text, main_text_column

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site <b>name</b></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie notice">We use cookies on this site, as sites do.</div>
<article><header><h1>A &amp; B</h1><span>By someone</span></header><p>First   paragraph,<br>long <i>enough</i> to count as
content here.<p>Ok.</p><aside>Related</aside><form>Sign up <input></form><p>Last &eacute; one, with some more words.</p>
<div class="comments"><p>A reader's comment that is rather long and could pass for content.</p></div></article>
<footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == ("A & B\nFirst paragraph, long enough to count as content here.\nOk.\n"
                               "Last é one, with some more words.")


LONG = "The council decided on Monday to rebuild the bridge, which had been closed since the flood. " * 4


@pytest.mark.parametrize("parts", [
    ["<h1>Bridge</h1>", "<p>Work starts in May.</p>", f"<p>{LONG}</p><p>Ok.</p>"], [LONG, LONG[:130]],
    ["<p>First.</p>", f"<p>{LONG}</p>", "<p>Second.</p>", "<p>Third.</p>"]])
def test_text_spread_over_divs_is_kept_whole(parts):
    menu = '<div><a href="/">Home</a> <a href="/news">All the news.</a></div>'
    page = menu + menu.join(f"<div>{part}</div>" for part in parts) + menu
    assert main_text(page).split() == re.sub("<[^>]*>", " ", " ".join(parts)).split()


WRAPPERS = ['<div class="layout has-sidebar">', '<div class="content no-sidebar">', '<form id="page">',
            '<div class="widget">', '<form><div class="page header">']


@pytest.mark.parametrize("wrapper, element", [
    *((wrapper, element) for wrapper in WRAPPERS for element in ("article", "main", "div")),
    ('<div id="newsletter">', "article"), ('<div id="newsletter">', "main")])
def test_wrappers_do_not_hide_the_text(wrapper, element):
    around = '<div class="sidebar">About this paper.</div><div class="comments">' + LONG * 3 + "</div>"
    page = f"<body>{wrapper}<{element}><p>{LONG}</p><form>Your name</form></{element}>{around}</div></form></body>"
    assert main_text(page) == LONG.strip()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>cut &am", "cut &am"), ("<nav>menu</nav>", ""), ("</p></div>x<", "x<"),
    ("<div>" * 5000 + "deep", "deep"), ("<p>a</p>\n<p> \xa0 </p><p>b c</p>", "a\nb c")])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("mark", ["<![foo[bar]]>", "<![ if x]>", "<![if !IE]>", "<![endif]-->", "<![CDATA[x]]>", "<![", "<!x y"])
def test_marked_sections_are_comments(mark):
    assert main_text(f"<article><p>{LONG}</p></article>{mark}") == LONG.strip()
    assert LONG.strip() in main_text(f"<article>{mark}<p></p><p>{LONG}</p></article>") or ">" not in mark


def test_many_unmatched_tags_take_linear_time():
    began = time.process_time()
    assert main_text("<b>" * 20_000 + "</i>" * 20_000 + "text") == "text"
    assert time.process_time() - began < 5


@pytest.mark.parametrize("header", ['<div class="article-header"><h1>Bridge</h1><span>By someone</span></div>',
                                    '<div class="post-header"><div><h1>Bridge</h1></div></div>',
                                    '<header><div><h1>Bridge</h1></div></header>', "<h1>Bridge</h1>"])
def test_headline_in_any_wrapper(header):
    assert main_text(f"<article>{header}<p>{LONG}</p></article>") == "Bridge\n" + LONG.strip()


def test_articles_of_similar_length_are_all_kept():
    one, two = LONG.strip(), LONG.strip().replace("bridge", "old bridge")
    for a, b in ((one, two), (two, one)):
        assert main_text(f"<main><article><p>{a}</p></article><article><p>{b}</p></article></main>") == f"{a}\n{b}"


@pytest.mark.parametrize("name", ["share-price", "search-results", "side-effects"])
def test_everyday_words_in_class_names_hide_nothing(name):
    assert main_text(f'<article><p>{LONG}</p><p class="{name}">{LONG}</p></article>') == "\n".join([LONG.strip()] * 2)


def test_page_column_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id long, html string")
    assert [tuple(r) for r in rows.select("page_id", main_text_column(F.col("html"))).orderBy("page_id").collect()] == [
        (1, ""), (2, "x")]


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-3, 4, (300, 6)).astype(float)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [1.0, float("nan")] * 3), (402, [None] * 6), (403, []), (None, [1.0] * 6)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, v array<double>").select(
        "vec_id", segment_search.scaled(F.col("v"), 1).alias("vector"), F.lit(1).alias("id"))
    got = segment_search.top_products(df.filter("vec_id % 7 = 0"), df, 5).collect()
    want = []
    for q in range(0, 300, 7):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert segment_search.top_products(df.limit(0), df).count() == 0


def test_pieces_do_not_depend_on_what_is_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["one two", "two▁three", "▁ three one", "one two"]:
        assert model.encode(text).tolist() == model.model.encode(text)


def test_large_batches_are_taken_in_small_parts():
    texts = ["a", None, "é" * 600_000, "b" * 600_000, ""] + ["c"] * 1200
    parts = list(small_parts([pa.array(texts), pa.array([], pa.string()), pa.array(["d"])]))
    assert [t for part in parts for t in part] == [*texts, "d"]
    assert [len(part) for part in parts] == [4, 500, 500, 201, 1]


def test_pieces_match_the_public_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", "a  b ", "    deep\n\n  x", "Straße ﬁ é 日本 😀", "aaaaaaaaaaaaaaaa", "x" * 3000, "the end.\tThe end", None,
             "\n\n a\r\n", "a\x00b <s> <0x0A>"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", pieces.encode(F.col("text"), path))
    for r in df.withColumn("back", pieces.decode(F.col("ids"), path)).collect():
        assert r.ids == library.encode(r.text or "") and r.back == (r.text or "")
