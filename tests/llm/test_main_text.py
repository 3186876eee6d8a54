import re
from html import unescape

import pytest

from rosterloom.llm import queries
from rosterloom.llm.main_text import (
    extract_main_text,
    extract_page_text,
    find_content_range,
)
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents_df
from tests.llm.samples import read_table_rows

# All pages in this file are synthetic test data.
LONG_PARAGRAPH = (
    "A sentence that goes on for a while, as those of an article do. " * 4 + "The end."
)
ARTICLE_HTML = f"<h1>Title</h1>\n<p>{LONG_PARAGRAPH}</p><p>Yes.</p><div class='ad'>Buy!</div><p>{LONG_PARAGRAPH}</p><p>Bye."
EXPECTED_TEXT = f"Title\n{LONG_PARAGRAPH}\nYes.\n{LONG_PARAGRAPH}\nBye."
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a?x>y'>About us</a></ul>"


def test_content_range_spans_text_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 4, 0, 300, 2, 0, 0, 200, 5, 0, 0, 0, 40]
    assert find_content_range(lengths, 3, 0.5) == slice(4, 12)
    assert find_content_range([3], 3, 0.5) == slice(0, 1)
    assert (
        find_content_range([0, 0], 3, 0.5) == find_content_range([], 3, 0.5) == slice(0)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{NAV_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{LONG_PARAGRAPH * 9}",
        f"<div><p>Tagline</p>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div><p>All rights reserved</p></div>",
        f"<div>{ARTICLE_HTML}</div><div id='comments'><article><p>{LONG_PARAGRAPH * 9}</p></article></div>",
        f"<p class=cookie-notice>{LONG_PARAGRAPH}<div class='has-sidebar'>{ARTICLE_HTML}</div><aside>{LONG_PARAGRAPH}</aside>",
        f"<form><label>Name</label><main>{ARTICLE_HTML}{NAV_HTML}</main></form><div>{LONG_PARAGRAPH}</div>",
        f"<script>let a = '<p>{LONG_PARAGRAPH}</p>'</script><!-- <p>{LONG_PARAGRAPH} --><STYLE>p {{}}</STYLE>{ARTICLE_HTML}",
        f"<main><article>{ARTICLE_HTML}<p hidden>x</article><article><p>A teaser</p></article></main>",
        f"<table><tr><td>{NAV_HTML}{NAV_HTML}<td>{ARTICLE_HTML}</table>",
        f"<div class=a>{LONG_PARAGRAPH}</div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{LONG_PARAGRAPH * 3}</div>",
        f"<div>{ARTICLE_HTML}</p>"
        + f"<div class=x><b>A reader</b><p>{LONG_PARAGRAPH[:200]}</p></div>" * 9,
        f"<div><h1>Title</h1></div><div><p>{LONG_PARAGRAPH}<div><p>Yes.</div><p>{LONG_PARAGRAPH}<section><p>Bye.",
    ],
    ids=range(11),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_page_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &lt;i&gt; &amp;amp; &#233;&#x41;</p>",
            "a bc <i> &amp; éA",
        ),
        ("<article><header><h1><a>Title</a></h1></header><li>x</article>", "Title\nx"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a</div></span><br>b", "a\nb"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep", "deep"),
        (f"<nav>{NAV_HTML}</nav>", ""),
    ],
    ids=range(8),
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


def test_page_texts_query_returns_article_element_text(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
        assert extract_page_text(html.replace("article>", "div>")) == text
    assert_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, "u", None), (None, None, ""), (2, "v", "x"), (2, "v", "x")]
    rows.append((3, "w", "<p>y" * 50_000))
    result = extract_main_text(
        make_documents_df(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [
        (1, "u", 0),
        (None, None, 0),
        (2, "v", 1),
        (2, "v", 1),
        (3, "w", 99_999),
    ]
    assert_rows(result.drop("text"), expected)
