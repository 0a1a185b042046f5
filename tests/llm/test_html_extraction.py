"""Tests for main content extraction on synthetic pages, with and without semantic markup."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_extraction import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    SHORT,
    extract_main_text,
    resolve_ambiguous_labels,
    extract_page_text,
)
from tests.llm.corpus import assert_same_rows, stored

PROSE = (
    "The river rose in the night, and by morning it was over the road to the mill. " * 3
).strip()
KEYWORDS = ("cheap flights hotels deals holidays cruises insurance " * 3).strip()
MENU = "<div><a href='/'>Home</a> | <a href='/news'>News</a></div>"
HTML_FRAGMENTS = [
    *"<>/\"'= &#;!-a1",
    "<p",
    "<article>",
    "</p>",
    "<script",
    "<br>",
    "<nav>",
]
LABELS = {"G": GOOD, "B": BAD, "n": NEARLY_GOOD, "s": SHORT}


@pytest.mark.parametrize(
    ("labels", "on_a_page", "in_an_article"),
    [
        ("GsnG", "GGGG", "GGGG"),
        ("BsnB", "BBBB", "BBBB"),
        ("BsnsG", "BBGGG", "BGGGG"),
        ("sGsnsB", "BGGGBB", "GGGGGB"),
    ],
)
def test_ambiguous_blocks_inherit_from_their_neighbours(
    labels, on_a_page, in_an_article
):
    for is_marked, expected in ((False, on_a_page), (True, in_an_article)):
        assert resolve_ambiguous_labels(
            [LABELS[label] for label in labels], is_marked
        ) == [LABELS[label] for label in expected]


def test_classifies_plain_divs_by_text_and_link_density():
    blocks = [
        "Weather 12°",
        "<h1>Flood</h1>",
        PROSE,
        "It fell.",
        PROSE,
        "Print",
        KEYWORDS,
        "Legal",
    ]
    page = MENU + "".join(f"<div>{block}</div>" for block in blocks) + MENU
    assert extract_page_text(page) == f"Flood {PROSE} It fell. {PROSE}"


def test_keeps_paragraphs_in_same_container_as_prose():
    page = f"{MENU}<div><p>Well.<p>{PROSE}<ul><li>{KEYWORDS}</ul><p>The end.</p>Print</div><div><p>Legal</div>"
    assert extract_page_text(page) == f"Well. {PROSE} {KEYWORDS} The end."


@pytest.mark.parametrize("tag", ["main", "article"])
def test_extracts_main_content_from_page_wrapped_in_form(tag):
    assert (
        extract_page_text(
            f"<form><header><h2>Site</h2></header>Search<{tag}>{PROSE}</{tag}></form>"
        )
        == PROSE
    )


def test_matches_camel_case_classes_and_ids():
    boilerplate = "".join(
        f'<div CLASS="{name}">{PROSE}</div>'
        for name in ("cookieBanner", "sideBar", "CommentList")
    )
    assert (
        extract_page_text(
            f'<div class="hasSidebar"><div id="articleBody">Brief.</div>{boilerplate}</div>'
        )
        == "Brief."
    )
    assert extract_page_text(boilerplate) == ""


@pytest.mark.parametrize(
    "heading", ["Comments", "3 Kommentare", "Commentaires (12)", "Leave a reply"]
)
@pytest.mark.parametrize("tag", ["div", "article"])
def test_detects_unmarked_comment_section_by_heading(tag, heading):
    page = f"<{tag}><h1>Flood</h1><p>{PROSE}<h2>Comments on the dam</h2><p>{PROSE}<h3>{heading}</h3><p>Me too. {PROSE}"
    assert extract_page_text(page) == f"Flood {PROSE} Comments on the dam {PROSE}"


def test_teasers_are_not_mistaken_for_main_content():
    teaser = "<article><h2><a href='/dam'>The dam</a></h2><p>It held.</article>"
    assert (
        extract_page_text(f"<div><h1>Flood</h1><p>{PROSE}</div>{teaser * 2}")
        == f"Flood {PROSE}"
    )
    assert extract_page_text(f"<div><p>{PROSE}</div>{teaser}") == "The dam It held."


def test_keeps_title_above_main_content_and_drops_copyright_notice():
    assert (
        extract_page_text(
            f"{MENU}<h1>Flood</h1><div class='post-body'><p>{PROSE}</div>"
        )
        == f"Flood {PROSE}"
    )
    assert (
        extract_page_text(f"<h1>Site</h1><article><h2>Flood</h2><p>{PROSE}</article>")
        == f"Flood {PROSE}"
    )
    assert (
        extract_page_text(f"<div><p>{PROSE}</div><div><p>&copy; {PROSE}</div>") == PROSE
    )


def test_removes_boilerplate_that_contains_prose():
    page = f"""<title>Site</title><body class="sidebar"><header>{PROSE}</header><div id="cookie-notice">{PROSE}</div>
        <div class="has-sidebar"><article><header><h1>Flood</h1><span>Share</span></header><p>{PROSE}
        <div class="ad slot">{PROSE}</div><p>{KEYWORDS}<p hidden>Draft</p>{MENU}<form><p>{PROSE}</form><p>End.</article>
        </div><aside>{PROSE}</aside><section id="comments"><article>{PROSE}</article></section><footer>{PROSE}"""
    assert extract_page_text(page) == f"Flood {PROSE} {KEYWORDS} End."


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        (
            "a&amp;lt; &#233;&#x1F600; &copy &unknown; 1 < 2",
            "a&lt; é😀 © &unknown; 1 < 2",
        ),
        ("un<b>bro</b>ken<br>next\n\t line<p>block", "unbroken next line block"),
        ("a<script>x='</p><p>'</SCRIPT >b<!-- <p>c --><style>p{}</style>d", "abd"),
        (
            '<p title="1 > 0" class=x>a</i></div><svg><text>b</text></svg><svg/>c<p title="',
            "ac",
        ),
        ("a &#" + "9" * 5_000 + "; <!-- never closed", "a �"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, "deep"),
    ],
    ids=["references", "spaces", "scripts", "broken tags", "unfinished", "deep"],
)
def test_parses_markup_edge_cases(inner, expected):
    assert extract_page_text(f"<article>{inner}") == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    assert (text := extract_page_text(page)) == " ".join(text.split())


def test_handles_edge_case_rows(make):
    page = "<article>😀 a</article>"
    long_page = f"<p>{PROSE}" * 5_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "v", page),
        (3, "w", page),
        (3, "w", page),
        (4, "x", long_page),
    ]
    pages = make.frame(
        rows,
        page_id="bigint",
        url="string",
        html="string",
        text="int",
        n_chars="string",
    )
    texts = ["", "", "😀 a", "😀 a", "😀 a", " ".join([PROSE] * 5_000)]
    assert_same_rows(
        extract_main_text(pages),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_query_returns_full_articles(spark, medium_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.split("</?article>", page)[1])
            ).split()
        )

    pages = stored(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)
