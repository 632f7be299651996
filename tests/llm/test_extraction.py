import os
import time

import pytest
from tollgate.llm import extraction, jobs

# A made-up page with everything around its article that a reader doesn't want.
PAGE = """<!DOCTYPE html><html class="has-sidebar"><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><p>Site name, motto, and more</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, many cookies, all day long, and for ever.</p></div>
<div id="content"><h1>The  title</h1><p>First, a paragraph with &amp; and &eacute;,<br>two <b>lines and <a href="/x">a link</a>.<p>Second\n one, without an end tag, but long enough to count.
<ul><li>one<li>two</ul><blockquote>Quoted, at some length, by the author.</blockquote><form><p>Your name</p><input name="a"></form>
<aside>See also</aside><pre>x   = 1</pre><div class="ad">Buy, buy, buy</div>tail &copy text</div>
<section class="comments"><p>I, a reader, disagree, strongly, with all of it, from start to end.</p></section>
<div><p><a href="/1">More news, more links</a></p></div><footer><p>All rights, wrongs, and so on, reserved.</p></footer></body></html>"""


def test_the_article_stays_and_the_rest_goes():
    assert extraction.main_text(PAGE).split("\n\n") == [
        "The title",
        "First, a paragraph with & and é, two lines and a link.",
        "Second one, without an end tag, but long enough to count.",
        "one",
        "two",
        "Quoted, at some length, by the author.",
        "x = 1",
        "tail © text",
    ]


def test_an_article_in_several_parts_stays_whole():
    body = "".join(f"<p>Paragraph {i}, of the body, with commas, and more.</p>" for i in range(20))
    parts = f"<h1>The title</h1><div>{body}</div><section><h2>Note</h2><p>A short one.</p></section><pre>x = 1</pre><blockquote>Quoted</blockquote><div>Plain text</div>"
    extra = '<ul><li><a href="/1">Another page</a></li></ul><article><p>A reply</p></article>'
    whole = ["The title", *(f"Paragraph {i}, of the body, with commas, and more." for i in range(20)), "Note", "A short one.", "x = 1", "Quoted", "Plain text"]
    for tag in ("article", "main"):
        assert extraction.main_text(f"<body><{tag}>{parts}{extra}</{tag}><div><p>Elsewhere</p></div></body>").split("\n\n") == whole
    assert extraction.main_text(f"<body><div>{parts}</div></body>").split("\n\n") == [t for t in whole if t not in ("Note", "A short one.")]


@pytest.mark.parametrize("wrapper", ['div class="content sidebar-right"', 'article class="post comments-open"', 'form action="/"', 'div class="layout-sidebar-left"', 'div id="menu-page"'])
def test_an_article_in_a_marked_wrapper_stays(wrapper):
    text = [f"Paragraph {i}, of the article, with commas, and some more text to read." for i in range(20)]
    inner = f'<h1>Title</h1>{"".join(f"<p>{t}</p>" for t in text)}<div class="ad box"><p>Buy, buy, buy, and buy</p></div><input value="x"><button>Send</button>'
    comments = '<div class="comments"><div>' + "<p>I, a reader, disagree, with this, and that.</p>" * (15 if "menu" in wrapper else 60) + "</div></div>"
    page = f'<html><body><nav><a href="/">Home</a></nav><{wrapper}>{inner}</{wrapper.split()[0]}>{comments}<form><p>Write to us, today, or tomorrow.</p></form><footer>Imprint</footer></body></html>'
    assert extraction.main_text(page).split("\n\n") == ["Title", *text]


def test_deep_nesting_and_stray_tags_take_time_in_proportion():
    for page, blocks in (("<div>x" * 100_000, 100_000), ("<div>x" * 20_000 + "</p></i>" * 100_000, 20_000), ("<li>x<div>" * 30_000, 30_000)):
        began = time.process_time()
        assert extraction.main_text(page).count("x") == blocks
        assert time.process_time() - began < 30


def test_odd_pages(spark):
    pages = {None: "", "": "", "plain text, no tags": "plain text, no tags", "<p>cut &am": "cut &am", "<script>x": "", "<a href='x'>": "", "<div>" * 3000 + "deep": "deep", "<p>a</p>" * 2 + "<p>a": "a\n\na\n\na", "<b>1 < 2</b> & 3": "1 < 2 & 3"}
    table = spark.createDataFrame([(i, h, "x") for i, h in enumerate(pages)], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extraction.extract(table).collect()} == dict(enumerate(pages.values()))
    assert extraction.extract(table.limit(0)).count() == 0


def test_long_pages_are_read_whole():
    page = "<article>" + "".join(f"<p>paragraph {i}, of many</p>" for i in range(20_000)) + "</article>"
    assert extraction.main_text(page).count("\n\n") == 19_999


def test_whole_tables(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet"))
    found = jobs.main_texts(spark, tables)
    assert found.count() == pages.count()
    assert found.where("n_chars != length(text) or text like '%<p>%' or text like '%track(%'").count() == 0
