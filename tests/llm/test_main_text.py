"""Tests for main text extraction using synthetic HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import text_of
from tests.support import collect_sorted_rows
from weirstone.llm.main_text import (
    WORD_KINDS,
    Weights,
    find_best_region,
    extract_main_text,
    learn_weights,
)
from weirstone.workspace import literal_frame

FIRST = text_of(1, 60)
SECOND = text_of(2, 45)
NOISE = text_of(3, 18)
LINKS_HTML = "".join(f'<li><a href="/{n}">{text_of(n, 2)}</a></li>' for n in range(8))
ARTICLE_HTML = f"<h1>A title of five words</h1><p>{FIRST}</p><p>{SECOND}<p>End."
EXPECTED_TEXT = f"A title of five words {FIRST} {SECOND} End."
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    "named": f'<div id="menu">{LINKS_HTML}</div><div class="has-sidebar comments-open">{ARTICLE_HTML}</div>'
    f'<div class="userComments"><p>{FIRST * 3}',
    "opaque": f"<div><div>{NOISE}</div></div><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div>"
    f"<div><div><b>Al</b><p>{NOISE}</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</td></tr><tr><td>{NOISE}</table>",
    "in a form": f"<form><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><input><button>Send</button></form>",
    "commented": f'<main><article>{ARTICLE_HTML}<section id="comments"><article><p>{FIRST * 9}</article></section></article>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>", f'<div class="ad-slot">{LINKS_HTML}</div><aside>{NOISE}</aside><p>'
    ),
    "divs": f"<div>{LINKS_HTML}</div><div><div>A title of five words {FIRST}</div><div>{SECOND} End.</div></div>"
    "<div>© Us</div>",
}
HTML_FRAGMENTS = [
    *"<>/=\"' x&",
    *"<p> </p> <div> </div> <a> </a> <nav> <main> <td> <article>".split(),
]
UNTRAINED_WEIGHTS = Weights.from_counts({})


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(
        literal_frame(spark, [(LAYOUTS["semantic"],)] * 200 + [(None,)], "html string")
    )


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5)))
def test_find_best_region_returns_maximum_subarray(scores):
    best_region = find_best_region(scores)
    region_sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[best_region.start : best_region.stop]) == max(region_sums)


def test_find_best_region_returns_first_region_on_tie():
    assert find_best_region([2, -5, 1, 1]) == range(1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert (
        weights.main_text(LAYOUTS[layout])
        == UNTRAINED_WEIGHTS.main_text(LAYOUTS[layout])
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x20AC; &copy</p>", "a &amp; <b> é€ ©"),
        (
            "<p> un<b>bro</b>ken\n\t <a href='x>y'>link</a><br>line </p><P>next",
            "unbroken link line next",
        ),
        (
            '<script>var t = "</p></article>";</script><p>1 < 2<!-- <p>no --><style>p {}</style>',
            "1 < 2",
        ),
        (
            "<header><h1>Title</h1></header><p hidden>no</p><p>yes<span style='display: none'>no</span>",
            "Title yes",
        ),
        (
            "<p class=notice>no<p><b>bold<p>still</b> here<ul><li>one<li>two</ul>",
            "bold still here one two",
        ),
        (f"<p>a &#{'9' * 5000}; b", "a � b"),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behaviour(weights, inner, expected):
    assert (
        weights.main_text(
            f"<!DOCTYPE html><title>Tab</title><article>{inner}</article>"
        )
        == expected
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = UNTRAINED_WEIGHTS.main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x", "<i><p><b></i>", '<a b="', "<", "<script></script>", "<!--"],
)
def test_pathological_html_parses_in_linear_time(unit):
    start = time.process_time()
    UNTRAINED_WEIGHTS.main_text("<i><p>" + unit * 30_000 + "</i>" * 30_000)
    assert time.process_time() - start < 10


def test_labels_change_weights_but_preserve_signs(spark):
    page = (
        f"<div><p>{FIRST}</p></div><section><section><p>{NOISE}</p></section></section>"
    )
    labelled_pages = literal_frame(
        spark,
        [(page, f"{FIRST}\n{NOISE}")] * 500 + [(page, None)],
        "html string, main string",
    )
    trained_weights = learn_weights(labelled_pages, label="main")
    assert (UNTRAINED_WEIGHTS.main_text(page), trained_weights.main_text(page)) == (
        FIRST,
        f"{FIRST} {NOISE}",
    )
    assert all(
        (score > 0) == (kind in WORD_KINDS)
        for (kind, _), score in trained_weights.scores.items()
    )


def test_preserves_rows_for_edge_case_pages(spark, weights):
    long_text = text_of(4, 100_000)
    htmls = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "bare text",
        "bare text",
        f"<p>{long_text}",
    ]
    pages = literal_frame(
        spark,
        [(n, html, "mine") for n, html in enumerate(htmls)],
        "n int, html string, text string",
    )
    assert collect_sorted_rows(extract_main_text(pages, weights), "n", "text") == [
        *enumerate(["", "", "", *htmls[3:5], long_text])
    ]
    assert extract_main_text(pages.limit(0), learn_weights(pages.limit(0))).isEmpty()
