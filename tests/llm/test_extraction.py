"""Tests for min-cut optimality and boilerplate removal, using synthetic HTML pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depotcast.llm.extraction import (
    TEXT_WEIGHTS_PRIOR,
    extract_main_text,
    fit_text_weights,
    extract_page_text,
)
from depotcast.llm.min_cut import min_cut_labels
from tests.llm.corpora import TextGenerator, table, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
TEXT_GENERATOR = TextGenerator(16)
FIRST = TEXT_GENERATOR.prose(5)
SECOND = TEXT_GENERATOR.prose(4)
OTHER = TEXT_GENERATOR.prose(3)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part two</h2><p>Yes</p><p>{SECOND}</p>"
EXPECTED_TEXT = "\n\n".join(["Title", FIRST, "Part two", "Yes", SECOND])
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
COMMENT_HTML = f"<div><b>reader</b><p>{OTHER}</p></div>"
HTML_FRAGMENTS = [
    *"< > </ /> <!-- --> =\" ' p a div li td tr h1 main article script svg br x &#0; &#x".split(),
    *[
        " ",
        "<p>",
        "</p>",
        "<h1>",
        "<nav>",
        "<a href>",
        "<main>",
        "</div>",
        "&#" + "9" * 5000,
    ],
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "classes": f'<div id="topMenu">{NAV_LINKS_HTML}</div><div class="cookie-bar">{OTHER}</div>'
    f'<div class="post-body">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML * 9}</div>',
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 2}</div><div>© Site</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>© Site · Imprint</table>",
    "bare": f"{NAV_LINKS_HTML}{ARTICLE_HTML}",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{OTHER}</div></div></form>',
    "state classes": '<article class="post sponsored">'
    + ARTICLE_HTML.replace("</h1>", '</h1><div class="text share-enabled tag-ads">')
    + f'</div></article><div id="comments">{COMMENT_HTML * 9}</div>',
    "site name as heading": f"<title>Title - Us</title><h1>Us</h1>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>"
    f"<div><p>{OTHER}</p></div>",
    "headline above the story": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div>")
    + f"</div><div>{COMMENT_HTML * 6}</div></div>",
    "sections": ARTICLE_HTML.replace("</h1>", "</h1><section>").replace(
        "<h2>", "</section><section><h2>"
    )
    + f"</section><div><p>{OTHER}</p></div>",
    "furniture inside": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="ad">{OTHER}</div><form><p>{OTHER}</form><h2>'
    )
    + f'{NAV_LINKS_HTML}<section class="comments"><article>{OTHER * 9}</article></section></article>',
    "header inside": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Title</h1>", '<header><h1>Title</h1><p class="byline">By me</header>'
    )
    + f"</article><div>{OTHER}</div>",
    "split story": '<div><div class="text">'
    + ARTICLE_HTML.replace(
        "<h2>", '</div><div class="x1">Buy now</div><div class="text"><h2>'
    )
    + "</div></div>",
    "unseen": f"<title>Tab</title><script>var p = '<p>{OTHER}</p>';</script><style>p {{}}</style>"
    f"<article>{ARTICLE_HTML}<!-- <p>{OTHER} --><p hidden>{OTHER}<p style='display: none'>{OTHER}</p>"
    "<button>Print</button><svg><text>Logo</text></svg></article>",
}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-9, 9), min_size=2, max_size=8), st.data())
def test_min_cut_has_lowest_cost_and_fewest_true_labels(gains, data):
    nodes = st.integers(0, len(gains) - 1)
    candidate_edges = data.draw(
        st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=16)
    )
    edges = [edge for edge in candidate_edges if edge[0] != edge[1]]

    def compute_cost(labels):
        unary_cost = sum(
            max(-gain if label else gain, 0) for gain, label in zip(gains, labels)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    expected = min(product([False, True], repeat=len(gains)), key=compute_cost)
    assert tuple(min_cut_labels(gains, edges)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_link_block_is_dropped_alone_but_kept_between_paragraphs():
    link = '<p><a href="/source">The full report</a></p>'
    assert extract_page_text(f"<article>{link}</article>") == ""
    actual = extract_page_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    )
    assert actual == f"{FIRST}\n\nThe full report\n\n{SECOND}"


def test_handles_html_entities_whitespace_and_unclosed_tags():
    html = "<ARTICLE><p><b>A &amp;amp; b&#233;<i>t</i>a<br>1 < 2\n\t&lt;p&gt;<p title='a>b'> On &am"
    assert extract_page_text(html) == "A &amp; béta 1 < 2 <p>\n\nOn &am"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<article>" + "<p>Line." * 20_000) == "\n\n".join(
        ["Line."] * 20_000
    )
    assert extract_page_text("<div><span>" * 20_000 + ARTICLE_HTML) == EXPECTED_TEXT


def test_extracts_main_text_with_fitted_weights(spark):
    rows = [
        (page_id, name, html) for page_id, (name, html) in enumerate(LAYOUTS.items())
    ]
    rows += [rows[0], (None, None, None), (99, "empty", "")]
    pages_df = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit(1)}
    )
    text_weights = fit_text_weights(pages_df)
    assert text_weights != TEXT_WEIGHTS_PRIOR
    expected = [(*row[:2], EXPECTED_TEXT if row[2] else "") for row in rows]
    actual = extract_main_text(pages_df, text_weights).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, len(row[2])) for row in expected
    )


def test_empty_table(spark):
    pages_df = table(spark, [], PAGES_SCHEMA)
    assert fit_text_weights(pages_df) == TEXT_WEIGHTS_PRIOR
    assert extract_main_text(pages_df).count() == 0
