"""Tests for HTML text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from sendworth.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    STOP_WORDS,
    Block,
    Element,
    classify_block,
    extract_text,
    extract_main_text,
)
from sendworth.llm.queries import page_texts, read_corpus
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_colliding_columns

PROSE = " ".join(
    [
        "The ferry leaves the harbour at dawn, and it is back with the mail by the end of the day."
    ]
    * 3
)
OTHER_PROSE = PROSE.replace("ferry", "barge")
KEYWORDS = "cheap ferries, harbour tours, boat rental, island hotels, tickets, timetables, weather"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "Contact")
)

PAGES = {
    "short blocks follow their neighbours": (
        f"<div><ul>{LINKS}</ul><div>Log in</div></div><div><h2>Ferries</h2><p>{PROSE}<p>Really."
        f"<p>{OTHER_PROSE}<p>The end.</div><div><ul>{LINKS}</ul><p>All rights reserved<p>{KEYWORDS}</div>",
        f"Ferries {PROSE} Really. {OTHER_PROSE} The end.",
    ),
    "declared furniture goes even if it is prose": (
        f'<header><h1>Site</h1></header><div class="cookie-notice">{OTHER_PROSE}</div>'
        f'<div class="has-sidebar"><p>{PROSE}</p></div><aside>{OTHER_PROSE}</aside>'
        f'<section id="readerComments"><article><p>{OTHER_PROSE}</article></section>'
        f"<form><label>Your name</label><button>Send</button></form><footer>{OTHER_PROSE}",
        PROSE,
    ),
    "an article keeps its lists and loses its adverts": (
        f"<p>{OTHER_PROSE}</p><article><header><h1><a href='/'>Title</a></h1><p>By somebody</header><p>Yes.</p>"
        f'<div class="ad">Buy now</div><ul><li>{KEYWORDS}<li>1 | 2</ul>'
        f'<p>See <a href="/">this</a> page.<ul>{LINKS}</ul></article>',
        f"Title Yes. {KEYWORDS} 1 | 2 See this page.",
    ),
    "markup, references and white space": (
        '<head><title>No</title><style>p{}</style><body><script>var t="</p><p>no";</script><!-- <p>no --><main>'
        "<p><b>Fi</b>sh &amp;\n\t chips&#33; &lt;p&gt; &amp;amp;<br>caf&eacute;<span hidden>no</span>"
        "</p></b></div><![x]><p>1 < 2",
        "Fish & chips! <p> &amp; café 1 < 2",
    ),
    "a wrapper is not furniture": (
        f'<div class="sidebar-layout"><article><h1>Title</h1><p>{PROSE}<aside>Also</aside></article><p>Weather</div>',
        f"Title {PROSE}",
    ),
    "nor is a form around everything": (
        f"<form><nav>Menu</nav><h1>Title</h1><p>{PROSE}</form>",
        f"Title {PROSE}",
    ),
    "plain text": ("just words", "just words"),
    "nothing but links": (f"<ul>{LINKS}</ul>", ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    page, expected = PAGES[case]
    assert extract_main_text(page) == expected


def test_classifies_blocks_by_length_stop_words_and_link_density():
    blocks = [(PROSE, 0), (PROSE, 0.5), (PROSE[:100], 0), (KEYWORDS, 0), ("Yes.", 0)]
    assert [
        classify_block(Block(*block, Element()), STOP_WORDS) for block in blocks
    ] == [GOOD, BAD, NEAR_GOOD, BAD, SHORT]


def test_handles_edge_case_rows(spark):
    nested_page = "<div>" * 50_000 + "😀 deep"
    long_page = f"<p>{PROSE}" * 10_000
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, nested_page),
        (4, long_page),
        (5, "<p>cut <a href='"),
    ]
    result = extract_text(
        with_colliding_columns(
            create_local_dataframe(spark, rows, "page_id bigint, html string")
        )
    ).collect()
    expected_texts = [
        "",
        "",
        "twice",
        "twice",
        "😀 deep",
        " ".join([PROSE] * 10_000),
        "cut",
    ]
    assert sorted_rows(
        [(row.page_id, row.text, row.n_chars) for row in result]
    ) == sorted_rows(
        [(page_id, text, len(text)) for (page_id, _), text in zip(rows, expected_texts)]
    )
    assert_extra_columns_preserved(result, [])


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_corpus(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        extract_text(create_local_dataframe(spark, [], "html string")).collect() == []
    )
