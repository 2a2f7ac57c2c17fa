"""Five-stage pipeline that turns raw documents into a tokenized training dataset.

Each stage reads the previous stage's output and is materialized before the next one starts. All
stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.bpe import Tokenizer, encode
from tallyline.llm.jobs import MIXING_TOLERANCE, read_corpus_table, read_training_labels
from tallyline.llm.mixing import select_mixture
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.pii import redact_pii
from tallyline.llm.toxicity import drop_toxic, train_toxicity
from tallyline.workspace import materialize_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping one row per cluster (lowest id). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped, and null text stays null."""
    return redact_pii(docs, length="n_chars")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest ordered mixture that weights each source by the square root of its size.

    Null counts as a source, and every source gets its own weight, however rare it is.
    """
    return select_mixture(docs, tolerance=MIXING_TOLERANCE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row. A null or empty text has no tokens."""
    return encode(docs, Tokenizer.from_file())


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_targets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
