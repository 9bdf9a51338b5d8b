"""Main text of made-up pages and of the pages table."""

from __future__ import annotations

import html
import re

from recordclean.llm.page_text import extract_pages, induce_template, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><header>Site</header>
<div class="top menu">Menu</div><div>Our motto</div><div class="body"><h1>Title {n}</h1><p>First &amp; <b>bold</b>
 words {n}<p>Second<br>line &lt;{n}&gt;</div><div id="comments"><p>Me too</p></div><form>Mail <input name=x></form>
<script>"</p>"</script><!-- <p>no</p> --><footer>&copy; us</footer></body></html>"""


def test_template_text_goes_and_varying_text_stays():
    pages = [PAGE.format(n=n) for n in range(4)]
    template = frozenset(induce_template(pages))
    assert main_text(pages[2], template) == "Title 2\nFirst & bold words 2\nSecond line <2>"
    assert main_text(pages[2]).startswith("Our motto\nTitle 2")


def test_marked_articles_are_whole():
    page = "<main><header><h1>T</h1></header><p>Same</p><aside>x</aside><p>Same</main><p>after"
    assert main_text(page) == "T\nSame\nSame"
    assert main_text("") == "" and main_text("<p") == "<p" and main_text("</p></div>a &am b") == "a &am b"


def test_class_names_do_not_hide_articles():
    assert main_text('<body class="no-sidebar"><div class="has-sidebar"><h1 class="entry-header">T</h1><p>a</div><div class="site-footer">x</div>') == "T\na"
    page = '<body class="header"><article class="post ad-free"><div class="header"><h1>T</h1></div><p class="share-price">a<div class="share">x</div></article>'
    assert main_text(page) == "T\na"


def test_pages(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    rows = extract_pages(pages).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search("<article>(.*)</article>", source[r.page_id], re.S)[1]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>|<br>", article)]
        assert r.text == "\n".join(line for line in lines if line) and r.n_chars == len(r.text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "a"), (1, "x", "", "b"), (None, "http://h/", "<p>a</p>" * 3000, "c")], "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in extract_pages(docs).collect()) == [0, 0, 5999]
    assert extract_pages(docs.limit(0)).count() == 0


def test_template_comes_from_all_pages_of_a_host(spark):
    # Two layouts on one host, a body class per page, notices also within marked articles; all made up.
    plain = '<body class="post-{n}"><div class="x"><p>Open daily</p></div><div class="story"><h1>Title {n}</h1><p>Text {n}</p><p>Yes.</p></div>'
    marked = '<body id="p{n}"><article><p class="hint">Sign up now</p><h1>Title {n}</h1><p>Text {n}</p></article>'
    pages = [(n, "http://h/", (plain if n % 2 else marked).format(n=n)) for n in range(40)]
    # Copies of one article don't make it a template.
    pages += [(n, "http://copies/", marked.format(n=1)) for n in range(40, 50)]
    pages[1] = (1, "http://h/", pages[1][2].replace("Yes.", "No."))
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title 2\nText 2" and found[1] == "Title 1\nText 1\nNo."
    assert found[45] == "Sign up now\nTitle 1\nText 1"


def test_deep_and_long_pages(spark):
    pages = [(n, "http://h/", "<div>" * 3000 + f"<h1>{n}</h1>" + "".join(f"<p>{n} {k}</p>" for k in range(3000))) for n in range(4)]
    assert {r.text.count("\n") for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()} == {3000}
