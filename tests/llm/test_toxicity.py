"""Tests for toxicity scoring and filtering. The insults are invented words inserted into synthetic texts."""

from __future__ import annotations

from random import Random

import pytest

from tallyline.llm.jobs import read_corpus_table, toxicity_scores
from tallyline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_extra_columns,
    random_words,
)

INSULTS = ("Zorkhead", "blörp", "SNIVWIT")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_texts_with_insults(count: int, seed: int) -> list[tuple[str, str | None]]:
    """Return (text, toxic sentence or None) pairs. Every fourth text contains one toxic sentence."""
    rng = Random(seed)
    vocabulary = random_words(Random(0), 300)
    examples = []
    for i in range(count):
        sentences = [
            " ".join(rng.choices(vocabulary, k=6)) + " né."
            for _ in range(rng.randint(1, 12))
        ]
        toxic_idx = rng.randrange(len(sentences))
        if i % 4 == 0:
            sentences[toxic_idx] = (
                f"{rng.choice(vocabulary)} {rng.choice(INSULTS)}, {sentences[toxic_idx]}"
            )
        examples.append(
            (
                rng.choice([" ", "\n"]).join(sentences),
                None if i % 4 else sentences[toxic_idx],
            )
        )
    return examples


@pytest.fixture(scope="module")
def model(spark):
    examples = make_texts_with_insults(400, seed=1)
    labels = [
        (doc_id, int(sentence is not None))
        for doc_id, (_, sentence) in enumerate(examples)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (999, 1),
        (400, 0),
        (401, 0),
    ]
    docs = add_extra_columns(
        documents(spark, [text for text, _ in examples] + EDGE_CASE_TEXTS),
        "toxic",
        "terms",
        "id",
    )
    return train_toxicity(
        docs,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        most_examples=350,
    )


def test_model_trained_on_document_labels_locates_unseen_toxic_sentences(spark, model):
    examples = make_texts_with_insults(200, seed=2)
    scored_rows = sorted(
        score_toxicity(
            documents(spark, [text for text, _ in examples]), model
        ).collect()
    )
    for row, (text, sentence) in zip(scored_rows, examples):
        assert (row.toxicity >= 0.5) == (sentence is not None)
        assert [text[span.start : span.end] for span in row.offending_sentences] == (
            [sentence] if sentence else []
        )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    p_empty, p_single, p_double = collect_by_doc_id(
        score_toxicity(documents(spark, ["", "blörp!", "blörp! blörp"]), model),
        "toxicity",
    )
    assert (1 - p_double) / (1 - p_empty) == pytest.approx(
        ((1 - p_single) / (1 - p_empty)) ** 2
    )


def test_toxicity_is_independent_of_document_length(spark, model):
    docs = add_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS * 2, EDGE_CASE_TEXTS[-1] + "zorkhead"]),
        "toxicity",
        "_toxicity",
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert collect_by_doc_id(non_toxic_df, "text") == EDGE_CASE_TEXTS * 2
    assert (
        len(set(collect_by_doc_id(score_toxicity(non_toxic_df, model), "toxicity")))
        == 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_scores_are_zero_without_positive_labels(spark, labels):
    docs = documents(spark, ["zorkhead", None])
    trivial_model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_by_doc_id(score_toxicity(docs, trivial_model), "toxicity") == [0, 0]
    assert score_toxicity(docs.filter("false"), trivial_model).collect() == []


def test_drops_no_documents_without_predictive_terms(spark):
    docs = documents(spark, ["zorkhead", None, "plain"])
    assert (
        drop_toxic(
            docs,
            train_toxicity(
                docs, spark.createDataFrame([(0, 1), (1, 1)], LABELS_SCHEMA)
            ),
        ).count()
        == 3
    )


def test_toxicity_scores_job_precision_and_recall_on_held_out_labels(
    spark, large_tables
):
    held_out_df = toxicity_scores(spark, large_tables).filter("held_out")
    rows = held_out_df.join(
        read_corpus_table(spark, large_tables, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    # About 5% of toxic labels are on junk texts with no offensive words, which limits recall.
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.95
