"""Main text of pages: exact texts of made-up sites, and articles of the given pages."""

from __future__ import annotations

import html
import os
import re

from revlens.llm.pages import PageBlocks, extract_main_text

PAGES = "page_id long, url string, html string, text string"


def texts(spark, rows):
    found = extract_main_text(spark.createDataFrame([(*r, "clashing name") for r in rows], PAGES)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_markup_tells_the_article():
    page = """<!DOCTYPE html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar"><header>Site name</header>
        <nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
        <article class="post"><header><h1>A &amp; B</h1></header><p>First&nbsp; line<br>goes <b>o</b>n <p class="ad">Buy<p>Second &lt;p&gt; &#8364;<!-- no -->5
        <form><input> Sign up</form><div id="comments"><article>Nice!</article></div><footer>Tags</footer><ul><li>one<li>two</ul></article>
        <aside>More</aside><footer>Imprint</footer>"""
    blocks = PageBlocks(page).blocks
    assert [text for text, zone in blocks if zone == "article"] == ["A & B", "First line goes on", "Second <p> €5", "one", "two"]
    assert not [text for text, zone in blocks if zone == "open"]


def test_repeated_blocks_go_where_nothing_is_marked(spark):
    # Two made-up sites without any telling markup; one has the other's menu as its text.
    menu, legal = "Start News Sports Weather Contact", "All rights reserved by the example company"
    page = lambda i, text: f"<div>{menu}</div><div><p>{text}</p><p>Only page {i} says this about subject {i * 7}.</p></div><div>{legal}</div>"
    rows = [(i, "http://one.example.com/%d" % i, page(i, f"Text number{i} differs from{i} every{i} other.")) for i in range(5)]
    rows += [(10 + i, f"http://two.example.com/{i}", f"<p>{menu}</p><p>unlike{i} others{i}</p>") for i in range(2)]
    found = texts(spark, rows)
    for i in range(5):
        assert found[i] == f"Text number{i} differs from{i} every{i} other.\nOnly page {i} says this about subject {i * 7}."
    assert found[10] == f"{menu}\nunlike0 others0"


def test_copies_articles_and_odd_pages(spark):
    same = "<p>A page without an article that was copied many times over</p>"
    rows = [(i, "http://a.example.com/x", same) for i in range(6)]
    rows += [(10 + i, "http://a.example.com/y", f"<article><p>The same words stand in every article here</p><p>{i}</p></article>") for i in range(4)]
    rows += [(20, None, None), (21, None, ""), (22, "nowhere", "plain < text & more"), (None, "", "<p>x"), (23, "", "<b>" * 50_000 + "deep" + "</i>" * 50_000),
             (24, "", "<p>" + "long words " * 200_000), (20, None, None)]
    found = texts(spark, rows)
    assert all(found[i] == "A page without an article that was copied many times over" for i in range(6))
    assert found[12] == "The same words stand in every article here\n2"
    assert (found[20], found[21], found[22], found[None], found[23]) == ("", "", "plain < text & more", "x", "deep")
    assert len(found[24]) == 2_199_999
    assert texts(spark, rows[:0]) == {}


def test_given_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        article = re.sub(r"(?s)<footer>.*?</footer>", "", article)
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", re.sub("<br>", " ", b))).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert found[page.page_id] == "\n".join(b for b in blocks if b)
