"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.fitting import lookup_feature_indices
from tallyline.llm.jobs import personal_data
from tallyline.llm.pii import default_model, find_pii, redact_pii, train_pii_model
from tallyline.llm.pii_examples import (
    generate_labelled_sentences,
    generate_uncased_sentences,
)
from tallyline.llm.pii_model import SegmentModel
from tallyline.llm.pii_patterns import pattern_spans
from tallyline.llm.pii_segments import Segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sha256,
    add_extra_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- _é٣",
    "a",
    "b.c",
    "0",
    "1.2",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "+1 (555) 010-9999",
]
SPANS_SCHEMA = "text string, spans array<struct<kind string, start bigint, end bigint>>"


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.findall("[0-9]", match)
        luhn = sum(
            map(
                int,
                "".join(
                    str(int(digit) << i % 2) for i, digit in enumerate(reversed(digits))
                ),
            )
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_pattern_matching_is_linear_on_long_repetitive_input():
    for text in (
        "1" * 10**6,
        "a" * 10**6 + "@b",
        "é@a.b " * 10**5,
        "9" * 10**5 + ".1.1.1",
        "+1" + " " * 10**6,
    ):
        assert pattern_spans(text) == []


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_highest_scoring_labelling(seed):
    texts = pa.array(["Aa Bb 12 cc Dd, Ee 7"])
    rng = np.random.default_rng(seed)
    segments = Segments(texts)
    features = np.unique(segments.features())
    weights = rng.normal(-0.03, 0.4, (len(features), 2))
    transitions = rng.normal(size=(2, 2))
    scores = weights[lookup_feature_indices(segments.features(), features)].sum(axis=1)
    starts, ends = segments.spans(np.arange(len(segments)))

    def enumerate_labellings(min_start: int, prev_kind: int | None):
        yield 0, []
        for row, kind in np.ndindex(scores.shape):
            if segments.first[row] >= min_start:
                is_adjacent = prev_kind is not None and segments.first[row] == min_start
                segment_score = scores[row, kind] + (
                    transitions[prev_kind, kind] if is_adjacent else 0
                )
                for suffix_score, suffix_spans in enumerate_labellings(
                    segments.last[row] + 1, kind
                ):
                    yield segment_score + suffix_score, [
                        ("xy"[kind], starts[row], ends[row]),
                        *suffix_spans,
                    ]

    model = SegmentModel(("x", "y"), features, weights, np.zeros(2), transitions)
    assert model.decode(texts, [[]]) == [max(enumerate_labellings(0, None))[1]]


def test_accuracy_on_held_out_sentences():
    examples = generate_labelled_sentences(1000, seed=11)
    predictions = default_model().decode(
        pa.array([text for text, _ in examples]), [[]] * len(examples)
    )
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predictions, examples)]
        )
        > 0.98
    )


def test_accuracy_on_held_out_uncased_sentences():
    examples = generate_uncased_sentences(1000, seed=11)
    predictions = default_model().decode(
        pa.array([text for text, _ in examples]), [[]] * len(examples)
    )
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predictions, examples)]
        )
        > 0.98
    )


# The names, address and password are synthetic test data.
@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("my name is john smith", [("name", "john smith")]),
        ("password: swordfish", [("secret", "swordfish")]),
        ("the tenant lives at 12 birch road now", [("address", "12 birch road")]),
        ("born on march 21, 1980", [("birth_date", "march 21, 1980")]),
        ("اسمي محمد علي", [("name", "محمد علي")]),
        ("我叫王伟。", [("name", "王伟")]),
        ("the password is wrong", []),
        ("今天天气很好。", []),
    ],
)
def test_detects_entities_in_lowercase_text_and_caseless_scripts(text, wanted):
    (spans,) = default_model().decode(pa.array([text]), [[]])
    assert [(kind, text[start:end]) for kind, start, end in spans] == wanted


def test_model_learns_from_lowercase_examples(spark):
    names = [
        prefix + suffix
        for prefix in ("ba", "ko", "mi", "zu", "re")
        for suffix in ("lo", "na", "ti", "ve")
    ]
    rows = [(f"user {name} left", [("login", 5, 9)]) for name in names] + [
        (f"boat {name} left", []) for name in names
    ]
    model = train_pii_model(spark.createDataFrame(rows, SPANS_SCHEMA))
    assert model.decode(pa.array(["user quux left", "boat quux left"]), [[], []]) == [
        [("login", 5, 9)],
        [],
    ]


def test_segment_scores_do_not_exceed_upper_bounds():
    examples = generate_labelled_sentences(500, seed=3) + generate_uncased_sentences(
        500, seed=3
    )
    model = default_model()
    segments = Segments(pa.array([text for text, _ in examples]))
    scores = model._scores(lookup_feature_indices(segments.features(), model.features))
    assert (scores.max(axis=1) <= model._ceilings(segments) + 1e-9).all()


def test_redacts_pii_and_preserves_other_text(spark):
    cases = {
        "😀 Ask Dr. Okafor or Maria Lindqvist about it.": "😀 Ask Dr. [NAME] or [NAME] about it.",
        "They moved to 221 Birch Hollow Road last year.": "They moved to [ADDRESS] last year.",
        "Patient born on 14/03/1962, SSN 078-05-1120.": "Patient born on [BIRTH_DATE], SSN [NATIONAL_ID].",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "Mail a.b@example.com from 10.0.0.1 or +1 (555) 010-9999.": "Mail [EMAIL] from [IP] or [PHONE].",
        "4111-1111-1111-1111@example.com paid": "[EMAIL] paid",
    }
    non_pii_texts = [
        "Released on 2021-03-04 as version 3.2.1.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    docs = add_extra_columns(
        documents(spark, [*cases, *non_pii_texts, *EDGE_CASE_TEXTS * 2]),
        "_redacted",
        "spans",
    )
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert collect_by_doc_id(redacted_df, "text") == [
        *cases.values(),
        *non_pii_texts,
        *EDGE_CASE_TEXTS * 2,
    ]


def test_find_pii_handles_long_text_null_text_and_empty_input(spark):
    filler = "Élan Vital 12 " * 30_000
    docs = add_extra_columns(
        documents(spark, [None, f"{filler}so Mrs. Quill is at q@example.org"]), "spans"
    )
    null_text_spans, long_text_spans = collect_by_doc_id(find_pii(docs), "spans")
    assert null_text_spans == []
    assert [(kind, start - len(filler)) for kind, start, _ in long_text_spans] == [
        ("name", 8),
        ("email", 20),
    ]
    assert find_pii(docs.filter("false")).collect() == []


def test_model_learns_new_entity_type_from_labelled_rows(spark):
    rows = [(f"badge Q{number} seen", [("badge", 6, 10)]) for number in range(100, 130)]
    rows += [(f"room Q{number} seen", []) for number in range(100, 130)] + [
        (None, None),
        ("X", [None, (None, 0, 1)]),
    ]
    labelled_df = spark.createDataFrame(rows, SPANS_SCHEMA)
    texts = pa.array(["badge Z777 seen", "room Z777 seen"])
    assert train_pii_model(labelled_df).decode(texts, [[], []]) == [
        [("badge", 6, 10)],
        [],
    ]
    assert train_pii_model(labelled_df.filter("false")).decode(texts, [[], []]) == [
        [],
        [],
    ]


def test_personal_data_job_matches_reference_spans(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    rows = personal_data(spark, medium_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        regex_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(texts[row.doc_id])
        ]
        secret_spans = {
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'token = "(\w+)"', texts[row.doc_id])
        }
        assert row.base_sha256 == sha256(",".join(regex_spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(regex_spans)
        assert set(filter(None, row.spans.split(","))) == {*regex_spans, *secret_spans}
