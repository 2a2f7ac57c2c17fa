from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.texts import GOLDEN_RATIO_64, mix64
from tallyline.llm.winnowing import fingerprint_similarity, winnow, with_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_extra_columns,
)

texts = st.text("ab\0😀", max_size=40)


def compute_reference_fingerprints(
    text: str, ngram_size: int, window_size: int
) -> dict:
    ngrams = (
        [text[i : i + ngram_size] for i in range(max(len(text) - ngram_size + 1, 1))]
        if text
        else []
    )
    polynomial_hashes = [
        sum(
            (ord(char) + 1) * int(GOLDEN_RATIO_64) ** power
            for power, char in enumerate(ngram)
        )
        % 2**64
        for ngram in ngrams
    ]
    hashes = mix64(np.array(polynomial_hashes, np.uint64))
    windows = [
        range(i, min(i + window_size, len(ngrams)))
        for i in range(max(len(ngrams) - window_size + 1, 1))
    ]
    positions = sorted(
        {
            min(reversed(window), key=lambda i: int(hashes[i]) >> 32)
            for window in windows
            if window
        }
    )
    return {"hashes": hashes.view(np.int64)[positions].tolist(), "positions": positions}


@settings(deadline=None)
@given(st.lists(texts, min_size=1, max_size=4), st.integers(1, 5), st.integers(1, 7))
def test_fingerprints_equal_rightmost_minimum_of_each_window(
    batch, ngram_size, window_size
):
    assert winnow(batch, ngram_size, window_size).to_pylist() == [
        compute_reference_fingerprints(text, ngram_size, window_size) for text in batch
    ]


@settings(deadline=None)
@given(texts, texts, st.text("abc", min_size=9, max_size=9))
def test_shared_passage_yields_common_fingerprint_at_same_relative_offset(
    left, right, passage
):
    first, second = (
        {
            (hash_value, pos - len(prefix))
            for hash_value, pos in zip(fingerprint["hashes"], fingerprint["positions"])
        }
        for fingerprint, prefix in zip(
            winnow([left + passage + right, right + passage + left], 4, 6).to_pylist(),
            (left, right),
        )
    )
    assert any(0 <= offset < 6 for _, offset in first & second)


def test_edge_case_rows(spark):
    docs = add_extra_columns(documents(spark, EDGE_CASE_TEXTS * 2), "fingerprint")
    fingerprints = collect_by_doc_id(with_fingerprints(docs), "fingerprint")
    assert fingerprints[:8] == fingerprints[8:]
    assert [len(fingerprint.hashes) for fingerprint in fingerprints[:6]] == [
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert fingerprints[7].positions[-1] > len(EDGE_CASE_TEXTS[7]) - 41
    assert with_fingerprints(docs.filter("false")).collect() == []


def test_fingerprint_similarity_reflects_text_overlap(spark):
    text, other = (
        " ".join(map(str, range(start, start + 400))) for start in (1000, 5000)
    )
    rows = [
        (0, text, text),
        (1, text, text[:1000] + other[1000:]),
        (2, text, other),
        (3, None, ""),
        (4, "", text),
    ]
    pairs = with_fingerprints(
        spark.createDataFrame(rows, "doc_id int, a string, b string"),
        {"x": "a", "y": "b"},
    )
    identical_score, half_overlap_score, *other_scores = collect_by_doc_id(
        pairs.withColumn("near", fingerprint_similarity(F.col("x"), F.col("y"))), "near"
    )
    assert [identical_score, *other_scores] == [1, 0, 1, 0]
    assert 0.25 < half_overlap_score < 0.42
