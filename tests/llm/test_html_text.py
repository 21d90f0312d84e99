"""Main text of small pages made up for the tests, and properties on any input."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm.html_text import main_text, with_main_text

PARAGRAPHS = [f"Paragraph {i} tells at some length how the tide rose over the rocks, and fell again." for i in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
CHROME = '<nav><a href="/">Home</a></nav><header><h2>Site name</h2></header><div class="cookie-notice"><p>We use cookies on this site, as every site does.</p></div>'
TAIL = ('<section id="comments"><p>A reader found this article a very good one, and wrote so at length.</p></section>'
        '<aside>More</aside><form><label>Name</label></form><footer>All rights reserved</footer>')


@pytest.mark.parametrize(("page", "want"), [
    ("", ""),
    ("plain text &amp; no tags", "plain text & no tags"),
    (f"<html><head><title>T</title></head><body>{CHROME}<article><h1>Title</h1>{BODY}</article>{TAIL}</body></html>", " ".join(["Title", *PARAGRAPHS])),
    (f"<body>{CHROME}<div><div><h1>Title</h1>{BODY}</div></div>{TAIL}", " ".join(["Title", *PARAGRAPHS])),
    ("<article><h1>One</h1><p><b>Bold</b>er\n  words<br>next<p>unclosed &lt;p&gt;</article><script>var a='</p>';</script>", "One Bolder words next unclosed <p>"),
    (f"<article><h1>Title</h1><section>{BODY}</section><section>{BODY}</section><ul><li><a href=x>Other</a><li><a href=y>links</a><li><a href=z>here</a></ul></article>",
     " ".join(["Title", *PARAGRAPHS, *PARAGRAPHS])),
    ("<article><p>Only.</p></article><footer>x", "Only."),
])
def test_pages(page, want):
    assert main_text(page) == want


ALL = " ".join(["Title", *PARAGRAPHS])
LONG = " ".join(PARAGRAPHS * 7)
ITEMS = [f"item {i}" for i in range(60)]


@pytest.mark.parametrize(("page", "want"), [
    # names that only contain a word for something beside the article, or stand within it
    (f'<body>{CHROME}<div class="content has-sidebar"><h1>Title</h1>{BODY}</div>{TAIL}', ALL),
    (f'<body>{CHROME}<div class="no-sidebar"><h1>Title</h1>{BODY}</div>{TAIL}', ALL),
    (f'<article><h1>Title</h1>{BODY}<section id="discussion"><h2 id="related-work">Work</h2>{BODY}</section></article>', " ".join([ALL, "Work", *PARAGRAPHS])),
    (f'<form id="page">{CHROME}<div><h1>Title</h1>{BODY}</div>{TAIL}</form>', ALL),
    (f'<article><h1>Title</h1>{BODY}<p><a href=x>First</a> <a href=y>second</a> <a href=z>third</a></p><ul><li>Lee: <a href=x>On tides</a><li>Roe: <a href=y>On rocks</a><li>Poe: <a href=z>On kelp</a></ul></article>',
     f"{ALL} First second third Lee: On tides Roe: On rocks Poe: On kelp"),
    # unwanted elements without an end tag
    (f'<body><div><h1>Title</h1><p class="notice">Note{BODY}</div>', ALL.replace("Title", "Title Note")),
    (f'<body><div><nav><a href="/">Home</a></div><div><h1>Title</h1>{BODY}</div>', ALL),
    (f'<body><table><tr><td class="menu">Menu<td><h1>Title</h1>{BODY}</table>', ALL),
    # sections of different density
    (f"<body><article><h1>Title</h1><section>{f'<p>{LONG}</p>' * 20}</section><section><ul>{''.join(f'<li>{i}' for i in ITEMS)}</ul></section></article>",
     " ".join(["Title", *[LONG] * 20, *ITEMS])),
    (f"<body>{CHROME}<div><h1>Title</h1><div>{f'<p>{LONG}</p>' * 20}</div><div><ul>{''.join(f'<li>{i}' for i in ITEMS)}</ul></div></div>{TAIL}",
     " ".join(["Title", *[LONG] * 20, *ITEMS])),
])
def test_whole_article(page, want):
    assert main_text(page) == want


@pytest.mark.parametrize("beside", [
    '<div class="ad">Buy now and save</div>', '<div id="comments"><p>First! What a post, thank you for it</p></div>',
    '<div class="cookie-notice">We use cookies on this site</div>', '<section class="comments"><p>I disagree with all of it</p></section>',
])
def test_no_adverts_notices_or_comments_within_an_article(beside):
    # These blocks are made up for the test.
    assert main_text(f"<body><article><h1>Title</h1>{beside}{BODY}{beside}</article>") == ALL


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<b>", "</div>", "<div>", "<article>", "</article>", "<li>", "<a href=q>", "</a>", "<!--", "-->", "<", "&amp", "é w ", "text "])))
def test_any_markup(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_deep_nesting_and_table(spark):
    deep = "<div>" * 20_000 + "far down"
    rows = [(1, None, "a"), (2, "", "b"), (3, deep, "c"), (3, deep, "c"), (None, "<p>x</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = sorted((str(r.page_id), r.main_text) for r in with_main_text(pages).collect())
    assert got == [("1", ""), ("2", ""), ("3", "far down"), ("3", "far down"), ("None", "x")]
    assert with_main_text(pages.limit(0)).count() == 0
