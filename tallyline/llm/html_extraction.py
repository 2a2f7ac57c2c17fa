"""Extract the main text of web pages by classifying blocks with the conditional random field in `html_model`."""

from __future__ import annotations

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.fitting import bounded_sample
from tallyline.llm.html_blocks import Page
from tallyline.llm.html_examples import generate_labelled_pages
from tallyline.llm.html_model import BlockModel
from tallyline.llm.tasks import sanitize_text, with_computed_columns

_DEFAULT_NUM_EXAMPLES = 1200


@cache
def default_model() -> BlockModel:
    """Return a corpus-independent model trained on synthetic pages with varied layouts."""
    return _fit_block_model(generate_labelled_pages(_DEFAULT_NUM_EXAMPLES))


def train_extraction_model(
    labelled_pages: DataFrame, *, max_examples: int = 2000
) -> BlockModel:
    """Train a model on at most `max_examples` pages, given as `html` and its main `text` (one block per line)."""
    pages = labelled_pages.select(
        *(sanitize_text(name).alias(name) for name in ("html", "text"))
    )
    return _fit_block_model(bounded_sample(pages, max_examples).collect())


def extract_main_text(
    pages: DataFrame, model: BlockModel | None = None, *, html: str = "html"
) -> DataFrame:
    """Add or replace a `text` column containing the article's blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space. One
    `<br>` becomes a space, while two in a row end the block. Null pages, empty pages and pages without
    an article yield an empty string. Each page is parsed in full and independently, including
    duplicates. Empty input returns an empty DataFrame.
    """
    model = model or default_model()

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(model, markup) for markup in html_batch.to_pylist()]]

    return with_computed_columns(
        pages, [sanitize_text(html)], extract_batch, "text string"
    )


def extract_page_text(model: BlockModel, markup: str) -> str:
    page = Page(markup)
    return "\n".join(
        block.text for block, is_main in zip(page.blocks, model.labels(page)) if is_main
    )


def _fit_block_model(labelled_pages: Iterable[tuple[str, str]]) -> BlockModel:
    pages = ((Page(markup), text) for markup, text in labelled_pages)
    return BlockModel.fit([(page, _align_labels(page, text)) for page, text in pages])


def _align_labels(page: Page, text: str) -> list[bool]:
    """Label the blocks that align with the lines of `text`.

    Sequence alignment distinguishes a headline from identical text in a menu.
    """
    labels = [False] * len(page.blocks)
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], text.split("\n"), autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
