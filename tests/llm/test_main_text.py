"""Tests that main text extraction generalises to layouts not seen in training. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopreach.llm import queries
from shopreach.llm.main_text import MainTextExtractor, decode, general_extractor
from shopreach.llm.page_layouts import generate_pages
from tests.llm.corpora import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ARTICLE_LINES = [
    "Tides & times",
    generate_text(1, 70),
    "A short one.",
    generate_text(2, 45),
    generate_text(3, 90),
]
ARTICLE_HTML = "<h1>Tides &amp; times</h1>" + "".join(
    f"<p>{line}" for line in ARTICLE_LINES[1:]
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Contact us")
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(seed, 120)}</p></div>"
    for seed in range(10, 14)
)
LAYOUTS = {
    "tags": f"""<header><h1>The Daily</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
        <aside>{generate_text(4, 30)}</aside><footer>Filed under sea</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><footer>{generate_text(5, 20)}</footer>""",
    "names": f"""<div class="cookie-notice">We use cookies. {generate_text(6, 25)}</div><ul id="mainMenu">{MENU_HTML}</ul>
        <div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{generate_text(7, 15)}</div>
        <form><p>Get our letter<input></form></div><div class="sidebar"><p>{generate_text(8, 80)}</div>
        <div class="comment-list">{COMMENTS_HTML}</div></div>""",
    "nothing": f"""<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul>{MENU_HTML}</ul></div></div>
        <div>&copy; 2024 The Daily. <a href="/terms">Terms</a></div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>&copy; 1999 <a>The Daily</a></table>",
    "form": f'<form><div class="nav"><ul>{MENU_HTML}</ul></div><div id="content">{ARTICLE_HTML}</div></form>',
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f'<html><head><title>T</title><script>x = "</p>"</script><style>p {{}}</style><body>{LAYOUTS[layout]}'
    assert general_extractor().main_texts([page])[0].split("\n") == ARTICLE_LINES


def test_decode_returns_highest_scoring_consistent_mask():
    parents = np.array([0, 0, 1, 1, 3, 3, 0, 6, 0])
    is_text = np.array([0, 0, 1, 0, 1, 1, 0, 1, 0], bool)

    def is_consistent(mask):
        has_selected_child = np.bincount(parents[1:], mask[1:], len(mask)) > 0
        return (mask <= mask[parents] & (is_text | has_selected_child)).all()

    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=9))
        if is_consistent(mask)
    ]
    for log_odds in np.random.default_rng(1).normal(size=(200, 9)):
        assert (
            decode(parents, is_text, log_odds).tolist()
            == max(valid_masks, key=lambda mask: log_odds @ mask).tolist()
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;x",
                "<p>",
                "</p>",
                "<a>",
                "<td>",
                "<svg>",
                "<!--",
                "<script>",
                "</b>",
            ]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    [text] = general_extractor().main_texts(["".join(fragments)])
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 40) for seed in range(5_000)]
    inline_html = '<h1>T</h1><p> a\n <i>b</i>c <a href="x>y">d</a> <a>e</a> &amp;lt; &#233;<span hidden>no</span><br>f < g'
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav><ul>{MENU_HTML}</ul></nav>", ""),
        *[
            (
                4,
                f"<article>{inline_html}<!-- no --></article>",
                "T\na bc d e &lt; é\nf < g",
            )
        ]
        * 2,
        (None, "<div>" * 5_000 + f"<article>{ARTICLE_HTML}", "\n".join(ARTICLE_LINES)),
        (5, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = table(
        spark,
        "page_id long, url string, html string",
        [(case[0], None, case[1]) for case in cases],
    )
    assert_rows_equal(
        general_extractor().extract(with_conflicting_columns(pages)),
        [(case[0], None, case[2]) for case in cases],
    )
    assert_rows_equal(general_extractor().extract(pages.limit(0)), [])


def test_held_out_accuracy_after_fitting_on_labelled_pages(spark):
    training_pages = table(
        spark,
        "html string, main_text string",
        [*generate_pages(400, seed=1), (None, None)],
    )
    held_out_pages, expected_texts = zip(*generate_pages(200, seed=2))
    extracted_texts = MainTextExtractor.fit(training_pages, max_pages=300).main_texts(
        list(held_out_pages)
    )
    actual_counts, expected_counts = (
        Counter(" ".join(texts).split()) for texts in (extracted_texts, expected_texts)
    )
    assert (actual_counts & expected_counts).total() > 0.98 * max(
        actual_counts.total(), expected_counts.total()
    )
    assert MainTextExtractor.fit(training_pages.limit(0)).main_texts(
        [ARTICLE_HTML]
    ) == [""]


def test_query_on_sample_data(spark, sample_shop):
    def expected_row(page_id, url, page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page_id, url, text, len(text)

    rows = read_sample_rows(sample_shop, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.page_texts(spark, sample_shop), [expected_row(*row) for row in rows]
    )
