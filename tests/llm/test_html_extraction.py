"""Main texts of pages written for the test, and of the pages table against its articles."""

from __future__ import annotations

import html
import re
import time

import pytest
from pyspark.sql import functions as F

from churnlake.llm.html_extraction import extract_text, main_text, page_texts

LONG = "This sentence, like the next one, belongs to the story. It has commas, and it ends here."


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain &lt;text&gt; &amp;amp;", "plain <text> &amp;"),
        ("<article><h1>Title</h1><p>One<b>two</b>\n three<br>four<p>&eacute;&nbsp;end</article><footer>x</footer>", "Title Onetwo three four é end"),
        (f"<body><div class='menu'><a>Home</a></div><div id=c><h2>Head</h2><p>{LONG}</p><p>Short.</p></div><ul><li>a<li>b</ul></body>", f"Head {LONG} Short."),
        (f"<main><script>var a='</p>';</script><p>{LONG}</p><div class=\"user comments\"><article>me too</article></div></main>", LONG),
        (f"<div class='cookie-notice'>{LONG}</div><article>a<!-- b --> c</article><aside>{LONG}</aside>", "a c"),
        ("<article><p title='a > b'>x</p><p>cut off <i", "x cut off"),
        ("</div></p><nav>menu", ""),
        (
            f"<article><header><h1>Title</h1></header><div class=story><p>{LONG}</p><div>Buy now</div><p>{LONG}</p><ul><li>one</ul></div>"
            "<div class='responses'><h2>Two replies</h2><p>Nice!</p><p>So true.</p></div></article>",
            f"Title {LONG} {LONG} one",
        ),
        (f"<article><div><h3>More</h3><p>Read this.</p></div><div><h3>News</h3><p>And this.</p></div></article><div><h1>Title</h1><p>{LONG}</p></div>", f"Title {LONG}"),
        (f"<body class='has-sidebar'><div class='content no-sidebar'><p>{LONG}</p></div><div class=sidebar>{LONG}</div></body>", LONG),
        (f"<article class='post comments-open'><p>{LONG}</p></article><article class='related'><p>Next.</p></article>", LONG),
        (f"<div class='social story'><h1>Title</h1><p>{LONG}</p><div class=share>Share</div></div><p>Short note.</p>", f"Title {LONG}"),
        (f"<div><p>{LONG}</p></div><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
        ("<div class=menu>Home</div>", ""),
        (f"<article data-title='my hidden life'><p title='a hidden gem'>{LONG}</p><p hidden>no</p><p aria-hidden=true>no</p><p style='display: none'>no</p></article>", LONG),
        (f"<article><p>{LONG}</p><section><h2>Two</h2><p>Short end.</p></section><p>{LONG}</p></article>", f"{LONG} Two Short end. {LONG}"),
        (f"<article><div>A short lead.</div><p>{LONG}</p><div><pre>x = 1</pre></div></article>", f"A short lead. {LONG} x = 1"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<div>" * 80_000 + "</p></b></section>" * 80_000, "<a " * 300_000, "<a '" * 300_001, "<p x=\"" * 200_001, "<!-- " * 200_000, "<b><i " * 200_000])
def test_damaged_pages_take_seconds(page):
    """Invented pages of about 1 MB with unfinished or stray tags."""
    begun = time.monotonic()
    main_text(page)
    assert time.monotonic() - begun < 20


def test_pages_table(spark, sf001):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    result = page_texts(spark, sf001).collect()
    assert len(result) == len(pages)
    for r in result:
        inner = re.search("<article>(.*?)(</article>|$)", pages[r.page_id], re.S)
        want = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", " ", re.sub("</?b>", "", inner[1]))).split()) if inner else r.text
        assert r.text == want and r.n_chars == len(r.text)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>a</p>" * 50_000, "y")], "page_id long, url string, html string, text string")
    assert [(r.url, r.n_chars) for r in extract_text(rows).orderBy("page_id").collect()] == [(None, 0), ("u", 99_999)]
    assert extract_text(rows.where(F.lit(False))).collect() == []
