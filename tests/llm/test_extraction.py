"""Tests for main text extraction. All pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termjury.llm.decision_tree import grow_tree, predict
from termjury.llm.extraction import extract_main_text, train_block_tree
from termjury.llm.html_blocks import FEATURES, extract_block_features
from termjury.llm.html_examples import generate_example_pages
from tests.llm.corpus import table

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

LONG_PARAGRAPH = f"The river rose through the night and by morning the lower fields were {'quite ' * 25}wet."
COMMENT_TEXT = (
    "I read this twice and I still think that the council "
    + "really " * 30
    + "should resign."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}<p>No.</p><h2>Later</h2><p>See <a href=/m>the map</a> today.</p>"
MAIN_TEXT = f"Flood\n{LONG_PARAGRAPH}\nNo.\nLater\nSee the map today."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> </h1> <a href> </a> <nav> <li> <br> < > x".split()
)

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>All of this is ours.</footer>",
    "named": f"<div id=topBar>{MENU_HTML}</div><div class='cookie-box'>{COMMENT_TEXT}</div><div class='wrap "
    f"has-sidebar'><div class=entry-content>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_TEXT}</div></div>",
    "unmarked": f"<div>{MENU_HTML}</div><div>Buy two and get a third for nothing.</div>"
    f"<div>{ARTICLE_HTML}</div>"
    f"<div><div><p>Ann</p><p>{COMMENT_TEXT}</p></div></div><div>Imprint and terms of use</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Advertise here</tr></table><p>Since 1999</p>",
    "inside a form": f"<form><div class=menu>{MENU_HTML}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"<div class=ad>{COMMENT_TEXT}</div><form>Join <button>Go</button></form><h2>",
    )
    + f"<div class=share>{MENU_HTML}</div><div class=comments><p>{COMMENT_TEXT}</p></div></article>",
    "byline": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Flood</h1>", "<header><h1>Flood</h1><p>By A. Writer</p></header>"
    )
    + "</article>",
    "only the title named": f"<div>{MENU_HTML}</div><div>"
    + ARTICLE_HTML.replace("<h1>", "<h1 class=post-title>")
    + "</div><div>Imprint and terms of use</div>",
    "lead before the body": "<main>"
    + ARTICLE_HTML.replace("<p>No.", "<div class=article-body><p>No.")
    + "</div></main>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<article><p>{COMMENT_TEXT}</article></article>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>"
    f"<article><h2><a href=/t>Also today</a></h2><p>{COMMENT_TEXT}</p></article></main>",
    "adverts in many guises": f"<article>{ARTICLE_HTML}<div class=adslot>{COMMENT_TEXT}</div>"
    f"<div aria-label=Advertisement>{COMMENT_TEXT}</div><div id=sharebar>Tell a friend</div></article>",
    "body as an inner article": "<article>"
    + ARTICLE_HTML.replace("</h1>", "</h1><article>"),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def extract_main_blocks(tree, page):
    texts, features = extract_block_features(page)
    return [
        text
        for text, is_main in zip(texts, predict(tree, np.array(features)))
        if is_main
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert (
        "\n".join(extract_main_blocks(tree, f"<html><body>{LAYOUTS[layout]}"))
        == MAIN_TEXT
    )


def test_block_classifier_accuracy_on_held_out_pages(spark, tree):
    is_correct = [
        (text in main_blocks) == (text in page.text.split("\n"))
        for page in generate_example_pages(spark, 200, seed=1).collect()
        for main_blocks in [extract_main_blocks(tree, page.html)]
        for text in extract_block_features(page.html)[0]
    ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t c&#x1F600;</p>", ["a &lt; b é c\U0001f600"]),
        (
            "<p>un<b>bro</b><span>ken</span><br>line<br> <br>next",
            ["unbroken line", "next"],
        ),
        (
            '<script>var p = "</p><p>";</script><style>p{}</style><!-- <p>x --><P>y',
            ["y"],
        ),
        ('<p title="a > b">1 < 2 > 0</p></div></b>', ["1 < 2 > 0"]),
        ("<p>a<span hidden>b</span><svg><text>c</text></svg>d", ["ad"]),
        ("<p>d<p style='display:none'>e<p>f", ["d", "f"]),
        ("<title>t</title><p>cut off <a href='/x", ["cut off"]),
        ("<p>kept</p><script>never closed <p>x</p>", ["kept"]),
        ("<p>&#" + "9" * 5_000 + ";</p>", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_markup_into_text_blocks(page, blocks):
    assert extract_block_features(page)[0] == blocks


def test_block_features_include_adjacent_blocks():
    _, features = extract_block_features(
        "<p><a href=/>a</a> b<p>c d e<p><a href=/>f</a>"
    )
    assert features[1][:6] == (3, 0, 2, 0.5, 1, 1)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    texts, features = extract_block_features(" ".join(fragments))
    assert all(texts) and [len(row) for row in features] == [len(FEATURES)] * len(texts)


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).random((600, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 2] < 0.3)
    tree = grow_tree(features[:400], labels[:400], 4, 2)
    assert (predict(tree, features[400:]) == labels[400:]).mean() > 0.97


def test_returns_one_row_per_edge_case_page(spark, tree):
    large_html = "<article>" + f"<p>{LONG_PARAGRAPH}</p>" * 5_000
    nested_html = "<div>" * 20_000 + f"<article><p>{LONG_PARAGRAPH}"
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>"), (3, "u", large_html)]
    rows += [(4, "u", nested_html)] * 2
    result = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA), tree)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "\n".join([LONG_PARAGRAPH] * 5_000),
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ]


def test_handles_empty_input(spark, tree):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), tree).collect() == []
    assert train_block_tree(generate_example_pages(spark, 1).limit(0)) is True
