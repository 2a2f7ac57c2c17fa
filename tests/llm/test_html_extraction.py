"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

from __future__ import annotations

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.html_blocks import Page
from tallyline.llm.html_examples import generate_labelled_pages
from tallyline.llm.html_extraction import (
    default_model,
    extract_main_text,
    extract_page_text,
    train_extraction_model,
)
from tallyline.llm.html_model import (
    BlockModel,
    compute_block_distances,
    extract_block_features,
)
from tallyline.llm.jobs import page_texts
from tests.llm.support import collect_by_doc_id, add_extra_columns

HEADLINE = "Rivers rise after the storm"
FIRST_PARAGRAPH = "The river rose two metres overnight and closed the old bridge. Crews worked until dawn to clear the road."
SECOND_PARAGRAPH = "Officials expect the water to fall by Friday. Until then, buses take the long way round through the hills."
ARTICLE = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>Not yet.</p><p>{SECOND_PARAGRAPH}</p>"
READER_COMMENT = "I have lived here for thirty years and never saw anything like it. Somebody should do something about it."
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "Weather")
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Ripple</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{ARTICLE}
        </article><section id=comments><h2>Comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 9}</section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div class=cookie-bar><p>We use cookies to improve this site.</p></div><ul id=menu>{NAV_LINKS}</ul>
        <div class="page with-sidebar"><div class=post-content>{ARTICLE}<div class=ad-slot>Buy our boots.</div></div>
        <div class=commentList>{f"<p>{READER_COMMENT}</p>" * 9}</div><div id=sidebar><p>{READER_COMMENT}</p></div></div>""",
    "unnamed": f"""<div class=a1><ul>{NAV_LINKS}</ul></div><div class=b2><div class=c3>{ARTICLE}</div>
        <div class=d4><h3>More</h3><ul>{NAV_LINKS}</ul></div></div><div class=e5>&copy; 2024 The Daily Ripple</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE}<tr><td>&copy; The Daily Ripple</table>",
    "flat": f"<nav><ul>{NAV_LINKS}</ul></nav>{ARTICLE}<footer>Write to us any time.</footer>",
    "cluttered": f"""<article><header><h1>{HEADLINE}</h1></header><p>{FIRST_PARAGRAPH}</p><aside><p>{READER_COMMENT}</p></aside>
        <p>Not yet.</p><div class=advert><p>Buy our boots today.</p></div><p>{SECOND_PARAGRAPH}</p>
        <form><p>Sign up for our letter.</p><input></form><div class=comments><p>{READER_COMMENT}</p></div></article>""",
    "wordy": f"""<div><p>This site uses cookies. By staying you agree to that.</p></div><div>{ARTICLE}</div>
        <div><h2>12 Comments</h2>{f"<p>{READER_COMMENT}</p>" * 12}</div><div><p>All rights reserved.</p></div>""",
    "sectioned": f"""<div id=top><a href="/">Ripple</a></div><div role=main><h1>{HEADLINE}</h1><section><p>{FIRST_PARAGRAPH}
        </section><div class=sponsored>{READER_COMMENT}</div><section><p>Not yet.<p>{SECOND_PARAGRAPH}</section></div>
        <div role=complementary>{f"<p>{READER_COMMENT}</p>" * 5}</div>""",
    "divided": f"""<div><ul>{NAV_LINKS}</ul></div><div><h1>{HEADLINE}</h1><div>{FIRST_PARAGRAPH}</div><div>Not yet.</div>
        <div>{SECOND_PARAGRAPH}</div></div><div>{f"<div><a href=/u>sam</a><p>{READER_COMMENT}</p></div>" * 6}</div>""",
    "alone": ARTICLE,
}


def extract_block_texts(markup: str) -> list[str]:
    return [block.text for block in Page(markup).blocks]


def test_extracts_blocks_from_malformed_html():
    markup = """<title>T</title><script>if (a<b) x = "</p>";</SCRIPT><!-- <p>no --><p title="a>b">One &amp;amp; <b>two
        <br>three&nbsp;<p>1 < 2&#33;</i></div><ul><li>a<li>b<button>no</button>c</ul>d<br> <br>e
        <p hidden>no<p>f<style>g"""
    assert extract_block_texts(markup) == [
        "One &amp; two three",
        "1 < 2!",
        "a",
        "bc",
        "d",
        "e",
        "f",
    ]
    assert extract_block_texts(f"&#{'0' * 5000}65;&#{'9' * 5000};") == ["A�"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&#; x",
                "<p>",
                "</p>",
                "<li",
                "<svg>",
                "</div>",
                "<div>",
                "<!--",
                "<h1>",
            ]
        )
    )
)
def test_extracted_text_is_subset_of_page_blocks(fragments):
    markup = "".join(fragments)
    assert set(extract_page_text(default_model(), markup).splitlines()) <= set(
        extract_block_texts(markup)
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_score_matches_brute_force(seed):
    page = Page(LAYOUTS["table"])
    rng = np.random.default_rng(seed)
    weights = {
        feature: rng.normal(0, 0.3)
        for features in extract_block_features(page)
        for feature in features
    }
    model = BlockModel(weights, rng.normal(size=(5, 2, 2)).tolist())
    scores = model.scores(page)
    distances = compute_block_distances(page)

    def score_labels(labels: tuple[bool, ...]) -> float:
        transitions = zip(distances, pairwise(labels))
        return np.dot(scores, labels) + sum(
            model.transitions[distance][a][b] for distance, (a, b) in transitions
        )

    # Menu entries have identical features, so several label sequences can tie for the best score.
    assert score_labels(model.labels(page)) == pytest.approx(
        max(map(score_labels, product([False, True], repeat=len(scores))))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    assert extract_page_text(default_model(), LAYOUTS[layout]).splitlines() == [
        HEADLINE,
        FIRST_PARAGRAPH,
        "Not yet.",
        SECOND_PARAGRAPH,
    ]


def test_accuracy_on_held_out_pages():
    assert (
        np.mean(
            [
                extract_page_text(default_model(), page) == text
                for page, text in generate_labelled_pages(300, seed=7)
            ]
        )
        > 0.9
    )


def test_extraction_handles_edge_case_pages(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    nested_page = "<div>" * 30_000 + ARTICLE + "</span>" * 30_000
    markups = [
        None,
        "",
        "<script>x",
        f"<nav><ul>{NAV_LINKS}</ul></nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    pages = add_extra_columns(
        spark.createDataFrame(list(enumerate(markups)), "doc_id int, html string"),
        "text",
    )
    assert [
        len(text.splitlines())
        for text in collect_by_doc_id(extract_main_text(pages), "text")
    ] == [0, 0, 0, 0, 20_000, 4, 4]
    assert extract_main_text(pages.filter("false")).collect() == []


def test_model_learns_from_labelled_pages(spark):
    rows = [(LAYOUTS["flat"], "Write to us any time.")] * 9 + [(None, None)]
    labelled = spark.createDataFrame(rows, "html string, text string")
    assert (
        extract_page_text(
            train_extraction_model(labelled), f"{ARTICLE}<footer>Bye now, all.</footer>"
        )
        == "Bye now, all."
    )
    assert (
        extract_page_text(train_extraction_model(labelled.filter("false")), ARTICLE)
        == ""
    )


def test_extracts_article_element_from_sample_pages(spark, medium_tables):
    expected = {}
    for row in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected[row["page_id"]] = "\n".join(filter(None, blocks))
    assert {
        row.page_id: row.text for row in page_texts(spark, medium_tables).collect()
    } == expected
