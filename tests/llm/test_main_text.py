"""Minimum cuts against all labellings, and main text of made-up pages."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fantasy_spark.llm import main_text
from fantasy_spark.llm.min_cut import min_cut_labels
from tests.llm.helpers import frame

SCHEMA = "page_id long, url string, html string, text string, role int"
NO_SHAPE = np.zeros(8)

PAGE = """<!DOCTYPE html><html><head><title>Site - Story</title><style>p{margin:0}</style></head><body>
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>old</p> -->
<article><header><h1>The  Story</h1></header><p>First <b>bold</b> words &amp; more.<br>Same block.
<p>Second.</p><script>var t="</p>";</script><aside>Read also this.</aside><p>3 &lt; 4</p>
<form><input name="q"><button>Send</button></form><section id="comments"><p>Nice post!</p></section></article>
<div class="ad">Buy this now, it is a good thing to have.</div><footer>&copy; The Site</footer></body></html>"""


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=1, max_size=8),
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7), st.integers(0, 4)), max_size=12),
)
def test_cuts_cost_as_little_as_the_best_labelling(odds, edges):
    edges = [(a, b, float(w)) for a, b, w in edges if a != b and max(a, b) < len(odds)]

    def cost(labels) -> float:
        own = sum(max(o, 0) if not y else max(-o, 0) for o, y in zip(odds, labels, strict=True))
        return own + sum(w for a, b, w in edges if labels[a] != labels[b])

    found = min_cut_labels(np.array(odds), edges)
    assert np.isclose(cost(found.tolist()), min(cost(y) for y in product((False, True), repeat=len(odds))))


def test_the_article_without_page_furniture():
    assert main_text.extract(PAGE, NO_SHAPE) == "The Story\n\nFirst bold words & more. Same block.\n\nSecond.\n\n3 < 4"


def test_shape_and_content_elements_outweigh_a_word_on_a_wrapper():
    by_shape = np.array([0, -12, 0, 12, 0, 0, 0, -1.0])
    story = "One more word of the story and its end. " * 6
    page = f'<body class="has-sidebar"><div class="search-results"><p>{story}</p></div><footer>The Site</footer></body>'
    assert main_text.extract(page, by_shape) == story.strip()
    page = '<body class="has-sidebar"><p>Start</p><div class="search"><article>Story</article></div><aside><article>Other</article></aside>'
    assert "Story" in main_text.extract(page, NO_SHAPE) and "Other" not in main_text.extract(page, NO_SHAPE)
    page = f"<article><p>{story}</p><div><a href=x>Buy this now</a></div><p>{story}</p></article>"
    assert main_text.extract(page, by_shape) == "\n\n".join([story.strip()] * 2)


FURNITURE = ["<nav>{}</nav>", "<aside>{}</aside>", "<footer>{}</footer>", '<section class="comments">{}</section>', '<div class="ad">{}</div>', "<form>{}</form>"]


def test_long_texts_in_page_furniture_are_dropped(spark):
    """Made-up pages: sentences like those of the article stand in menus, notes, adverts and comments."""
    sentence = "One more word of the story, and then its end. "
    labelled = [(k, None, f"<nav><a href=x>Link {k}</a></nav><article><p>{sentence * 4}<p>{sentence * 3}</article><footer>(c) {k}</footer>") for k in range(40)]
    weights = main_text.fit(frame(spark, labelled, SCHEMA))
    story = [f"<p>{sentence * n}</p>" for n in (1, 5, 2)]
    kept = "\n\n".join((sentence * n).strip() for n in (1, 5, 2))
    for n in (1, 2, 5, 13):
        for kind in FURNITURE:
            extra = kind.format(f"<p>{sentence * n}</p>")
            for page in (f"<article>{''.join(story)}</article>{extra}", f"<article>{story[0]}{extra}{''.join(story[1:])}</article>", f"<div>{''.join(story)}</div>{extra}"):
                assert main_text.extract(page, weights) == kept, page
    wrapped = f'<div class="search-share"><div>{"".join(story)}</div><div class="share">{sentence}</div></div><nav>x</nav>'
    assert main_text.extract(wrapped, weights) == kept


def test_unclosed_tags_take_time_in_proportion():
    for part in ("<a ", "<!", "<div>", "<a '\"", "<p </x>", '<a "<b" ', "<div class=ad>x"):
        start = time.perf_counter()
        main_text.extract(part * (1_000_000 // len(part)), NO_SHAPE)
        assert time.perf_counter() - start < 20, part


def test_pages_without_an_article_element_go_by_shape(spark):
    text = "This is a sentence of the story, with a comma and an end. " * 4
    labelled = [
        (k, None, f"<nav><a href=x>Link {k}</a><p><a href=y>Other</a></nav><main><p>{text}<p>{text}</main><footer>(c) {k} | x</footer>")
        for k in range(40)
    ]
    weights = main_text.fit(frame(spark, labelled, SCHEMA))
    page = f"<div><div><a href=x>Start</a></div><div><a href=y>Shop</a></div></div><div><p>{text}</p><p>{text}</p></div>"
    assert main_text.extract(page, weights) == "\n\n".join([text.strip()] * 2)


def test_odd_pages_and_empty_tables(spark):
    rows = [
        (1, "u", None), (2, None, ""), (None, "v", PAGE), (3, "w", "<article>cut &am"), (3, "w", "<article>cut &am"),
        (4, "x", "<article><p>" + "many words " * 50_000), (5, "y", "<!-- never closed <article>x</article>"), (6, "z", "<nav>only</nav>"),
        (7, "s", "<main>a <span class='ad'>buy</span> b</main>"),
    ]
    found = main_text.extract_pages(frame(spark, rows, SCHEMA), main_text.fit(frame(spark, rows, SCHEMA))).collect()
    by_id = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert (by_id[1], by_id[2], by_id[3], by_id[5], by_id[6]) == ("", "", "cut &am", "", "")
    assert len(by_id[4]) == 549_999 and by_id[None].startswith("The Story") and by_id[7] == "a\n\nb"
    assert main_text.extract_pages(frame(spark, [], SCHEMA), main_text.fit(frame(spark, [], SCHEMA))).count() == 0
