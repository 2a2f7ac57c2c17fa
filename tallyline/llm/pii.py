"""Detect and redact personally identifiable information (PII).

Patterns match entity types with a fixed format. A semi-Markov model detects those that depend on word
shape and context; the default model covers names, street addresses, birth dates, identity numbers, bank
accounts, local phone numbers and secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import unique_column_name
from tallyline.llm.fitting import bounded_sample
from tallyline.llm.pii_examples import (
    generate_labelled_sentences,
    generate_uncased_sentences,
)
from tallyline.llm.pii_model import SegmentModel
from tallyline.llm.pii_patterns import Span, pattern_spans
from tallyline.llm.tasks import sanitize_text, with_computed_columns

_DEFAULT_NUM_EXAMPLES = 5000
_NUM_UNCASED_EXAMPLES = 2000


@cache
def default_model() -> SegmentModel:
    """Return the default model, trained on synthetic sentences. It does not depend on the corpus."""
    return SegmentModel.fit(
        generate_labelled_sentences(_DEFAULT_NUM_EXAMPLES)
        + generate_uncased_sentences(_NUM_UNCASED_EXAMPLES)
    )


def train_pii_model(
    labelled_df: DataFrame, *, max_examples: int = 20_000
) -> SegmentModel:
    """Train a model on at most `max_examples` sentences, given as `text` and `spans` in the `find_pii` format.

    Null span lists count as empty, and spans with a null field are ignored. With no spans, the model detects nothing.
    """
    sample = bounded_sample(
        labelled_df.select(sanitize_text("text").alias("text"), "spans"), max_examples
    ).collect()
    examples = (
        (text, [Span(s.kind, s.start, s.end) for s in spans or () if s])
        for text, spans in sample
    )
    return SegmentModel.fit(
        [
            (text, [span for span in spans if None not in span])
            for text, spans in examples
        ]
    )


def find_pii(
    docs: DataFrame, model: SegmentModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Add or replace a `spans` column with each entity's `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start, then in `PATTERN_KINDS` order. Pattern matches of different kinds may overlap;
    model spans never overlap another span. Null or empty texts have no spans. Each text is scanned in full
    and independently, so duplicate rows get the same spans. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or default_model())
    schema = "spans array<struct<kind string, start bigint, end bigint>>"
    return with_computed_columns(
        docs,
        [sanitize_text(text)],
        lambda texts: [_detect_spans(broadcast_model.value, texts)],
        schema,
    )


def redact_pii(
    docs: DataFrame,
    model: SegmentModel | None = None,
    *,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as `[EMAIL]`. Overlapping spans share the first placeholder.

    `length` optionally names a column of text lengths in code points, which is updated after redaction.
    Rows without PII, including those with null text, are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or default_model())

    def redact_texts(texts: pa.Array) -> list[list[str | None]]:
        detections = zip(texts, _detect_spans(broadcast_model.value, texts))
        return [
            [
                _redact(original.as_py(), spans) if spans else None
                for original, spans in detections
            ]
        ]

    redacted_col = unique_column_name(docs, "redacted")
    redacted_df = with_computed_columns(
        docs, [sanitize_text(text)], redact_texts, f"{redacted_col} string"
    )
    if length:
        redacted_df = redacted_df.withColumn(
            length, F.coalesce(F.length(redacted_col), length)
        )
    return redacted_df.withColumn(text, F.coalesce(redacted_col, text)).drop(
        redacted_col
    )


def _detect_spans(model: SegmentModel, texts: pa.Array) -> list[list[Span]]:
    pattern_matches = list(map(pattern_spans, texts.to_pylist()))
    return [
        sorted(matched + predicted, key=lambda span: span.start)
        for matched, predicted in zip(
            pattern_matches, model.decode(texts, pattern_matches)
        )
    ]


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
