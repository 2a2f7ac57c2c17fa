"""End-to-end tests for the corpus pipeline. The documents, insult and email address are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np

import corpus_pipeline
from tallyline.llm.bpe import Tokenizer
from tallyline.workspace import materialize_parquet
from tests.llm.support import EDGE_CASE_TEXTS, add_extra_columns, random_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def store(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    docs_df = add_extra_columns(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        "toxicity",
        "kept",
        "spans",
        "position",
        "row",
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(5)
    texts = [
        " ".join(random_words(rng, 60)) + (" zorkhead" if doc_id < 30 else "")
        for doc_id in range(150)
    ]
    texts += [
        texts[40],
        texts[41] + " too",
        "write to someone@example.com today",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id % 4 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = store(
        spark,
        tmp_path,
        [*rows, rows[50], (None,) * 5],
        [(doc_id, int(doc_id < 30)) for doc_id in range(10, 150)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[:-1])
    non_toxic, deduplicated, redacted, mixed, encoded = (
        docs.collect() for docs in stage_dfs[1:]
    )

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [*range(30, len(texts)), 50, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {*range(30, len(texts)), None} - {150, 151}
    )
    original_texts = {row.doc_id: row.text for row in deduplicated}
    assert len(redacted) == len(deduplicated)
    changed = [
        (row.text, row.n_chars)
        for row in redacted
        if row.text != original_texts[row.doc_id]
    ]
    assert changed == [("write to [EMAIL] today", 22)]

    input_counts, mixed_counts = (
        Counter(row.source for row in docs) for docs in (redacted, mixed)
    )
    assert mixed_counts[None] == input_counts[None]
    assert (
        abs(mixed_counts["web"] - (input_counts["web"] * input_counts[None]) ** 0.5) < 3
    )
    tokenizer = Tokenizer.from_file()
    decoded = {row.doc_id: tokenizer.decode(np.array(row.token_ids)) for row in encoded}
    assert decoded == {row.doc_id: row.text or "" for row in mixed}


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [], [])).collect() == []
