"""Document- and sentence-level toxicity detection using multiple-instance learning.

Only documents are labelled. Each is a bag of sentences and is toxic if any sentence is (noisy-OR):
1 - P(document) = (1 - leak) * product of (1 - P(sentence)). Sentences are scored by a logistic model
over words and word prefixes, relative to a baseline sentence with no vocabulary terms. The baseline
scores exactly 0, so length alone never makes a document toxic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import unique_column_name
from tallyline.llm.fitting import bounded_sample, lookup_feature_indices, minimize
from tallyline.llm.tasks import sanitize_text, with_computed_columns
from tallyline.llm.texts import LOWER, SPACE, TextBuffer, to_list_array, find_runs
from tallyline.workspace import materialize_parquet

TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = (5, 7)

# Candidate terms need this document frequency in toxic documents and this lift over clean documents.
_MIN_DOCUMENT_FREQUENCY = 2
_MIN_LIFT = 3

# Cap the leak so that a text with no vocabulary terms stays below the threshold, however noisy the labels are.
_MAX_LEAK = 0.5

_WEIGHT_PRUNING_THRESHOLD = 0.01
_NO_TERMS = np.empty(0, np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model over hashed `terms` with positive `weights`. `leak` is the baseline document hazard."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def hazards(self, weight_sums: np.ndarray) -> np.ndarray:
        """Compute each sentence's hazard, -log(1 - P), from its summed weights. Hazards are additive under noisy-OR."""
        return np.logaddexp(0, self.bias + weight_sums) - np.logaddexp(0, self.bias)


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    most_examples: int = 30_000,
    max_terms: int = 4096,
    lasso: float = 1.0,
    ridge: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model by maximum likelihood on at most `most_examples` documents labelled 0 or 1.

    Spark counts all terms in the sample and selects the `max_terms` most associated with toxic documents.
    Only their occurrences are collected to the driver. The `lasso` (L1) penalty keeps the model sparse,
    and the `ridge` (L2) penalty stops rare words from overfitting label noise. Null labels and labels with
    no matching document are ignored, and conflicting labels resolve to 1. If there are no toxic
    examples, every text scores 0.
    """
    valid_labels_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")
    ).dropna()
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("id").agg(F.max("toxic").alias("toxic")), most_examples
    )
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples_df = materialize_parquet(
        texts_df.join(F.broadcast(sampled_labels_df), "id")
    )

    terms = _select_candidate_terms(examples_df, max_terms)
    bags_df = with_computed_columns(
        examples_df,
        [F.col("text")],
        partial(_build_term_bags, terms),
        "sentences array<int>, terms array<int>",
    )
    return _fit_toxicity_model(
        bounded_sample(bags_df.drop("text").distinct(), most_examples).toArrow(),
        terms,
        lasso,
        ridge,
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `toxicity` (0 to 1) and `offending_sentences` columns.

    Offending sentences are those scoring at least 0.5. If a document reaches 0.5 only in aggregate,
    its highest-scoring sentence is reported, with ties going to the first. Each entry has `start` and
    exclusive `end` offsets in code points, and a `score`. Null or empty texts are scored from the leak
    alone. Texts are scored independently and without truncation, so duplicate rows get the same
    score. Empty input produces empty output.
    """
    schema = "toxicity double, offending_sentences array<struct<start bigint, end bigint, score double>>"
    return with_computed_columns(
        docs_df, [sanitize_text(text_col)], partial(_score_texts, model), schema
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below 0.5, leaving their columns unchanged."""
    score_col = unique_column_name(docs_df, "toxicity")
    scored_df = with_computed_columns(
        docs_df,
        [sanitize_text(text_col)],
        lambda texts: _score_texts(model, texts)[:1],
        f"{score_col} double",
    )
    return scored_df.filter(F.col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


class _Sentences:
    """Hashed terms indexed by sentence. A sentence ends at a newline, or at `.`, `!` or `?` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.flat = buffer = TextBuffer(pc.utf8_lower(texts))
        self._starts, word_ends = find_runs(buffer.kinds >= LOWER)
        punct_ends = (
            np.flatnonzero(
                (buffer.data == ord("."))
                | (buffer.data == ord("!"))
                | (buffer.data == ord("?"))
            )
            + 1
        )
        is_sentence_end = buffer.data == ord("\n")
        is_sentence_end[punct_ends[buffer.kinds[punct_ends] == SPACE]] = True
        self._ends = np.flatnonzero(is_sentence_end)
        self.documents = buffer.owners(self._ends)

        words_before_end = np.searchsorted(self._starts, self._ends)
        self._first_words = np.concatenate([[0], words_before_end[:-1]])
        word_to_sentence = np.repeat(
            np.arange(len(self._ends)), words_before_end - self._first_words
        )
        words_to_stem = {
            size: np.flatnonzero(word_ends - self._starts > size)
            for size in _STEM_BYTES
        }
        stems = [
            buffer.hashes(self._starts[idx], self._starts[idx] + size)
            for size, idx in words_to_stem.items()
        ]
        self.terms = np.concatenate([buffer.hashes(self._starts, word_ends), *stems])
        self.of_term = np.concatenate(
            [
                word_to_sentence,
                *(word_to_sentence[idx] for idx in words_to_stem.values()),
            ]
        )

    def occurrences(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and vocabulary indices of each occurrence of a `known` term, in sentence order."""
        term_idx = lookup_feature_indices(self.terms, known)
        matches = np.flatnonzero(term_idx < len(known))
        matches = matches[np.argsort(self.of_term[matches], kind="stable")]
        return self.of_term[matches], term_idx[matches]

    def spans(self, sentence_idx: np.ndarray) -> list[np.ndarray]:
        boundaries = (
            self._starts[self._first_words[sentence_idx]],
            self._ends[sentence_idx],
        )
        return [self.flat.code_point_offsets(boundary) for boundary in boundaries]


def _score_texts(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    sentences = _Sentences(texts)
    sentence_idx, term_idx = sentences.occurrences(model.terms)
    candidates, candidate_idx = np.unique(sentence_idx, return_inverse=True)
    hazards = model.hazards(np.bincount(candidate_idx, model.weights[term_idx]))
    doc_idx = sentences.documents[candidates]
    doc_scores = -np.expm1(-model.leak - np.bincount(doc_idx, hazards, len(texts)))

    sentence_scores = -np.expm1(-hazards)
    is_offending = sentence_scores >= TOXICITY_THRESHOLD
    top_per_doc = np.lexsort((-hazards, doc_idx))[
        np.unique(doc_idx, return_index=True)[1]
    ]
    is_offending[top_per_doc] = doc_scores[doc_idx[top_per_doc]] >= TOXICITY_THRESHOLD
    fields = [*sentences.spans(candidates[is_offending]), sentence_scores[is_offending]]
    offending_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    return doc_scores, to_list_array(
        np.bincount(doc_idx[is_offending], minlength=len(texts)), offending_spans
    )


def _select_candidate_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms by the frequency-weighted log ratio of their rates in toxic and clean documents."""
    num_toxic, num_clean = examples_df.selectExpr(
        "count_if(toxic > 0)", "count_if(toxic <= 0)"
    ).first()
    if not num_toxic:
        return _NO_TERMS
    doc_terms_df = with_computed_columns(
        examples_df, [F.col("text")], _extract_distinct_terms, "terms array<bigint>"
    )
    counts_df = (
        doc_terms_df.selectExpr("toxic", "explode(terms) AS term")
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic > 0) AS in_toxic"),
            F.expr("count_if(toxic <= 0) AS in_clean"),
        )
    )
    lift = (
        F.col("in_toxic") / num_toxic / ((F.col("in_clean") + 0.5) / (num_clean + 0.5))
    )
    candidates_df = counts_df.filter(
        (F.col("in_toxic") >= _MIN_DOCUMENT_FREQUENCY) & (lift >= _MIN_LIFT)
    )
    top_terms_df = candidates_df.orderBy(
        (F.col("in_toxic") * F.log(lift)).desc(), "term"
    ).limit(max_terms)
    return np.array([row.term for row in top_terms_df.collect()], np.int64).view(
        np.uint64
    )


def _extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
    sentences = _Sentences(texts)
    encoded = pa.array(sentences.terms.view(np.int64)).dictionary_encode()
    pairs = np.sort(
        sentences.documents[sentences.of_term] << 32 | encoded.indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return [
        to_list_array(
            np.bincount(pairs >> 32, minlength=len(texts)),
            encoded.dictionary.take(pairs & 0xFFFFFFFF),
        )
    ]


def _build_term_bags(known: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    """Encode each text's `known` term occurrences as parallel lists of per-text sentence and vocabulary indices."""
    sentences = _Sentences(texts)
    sentence_idx, term_idx = sentences.occurrences(known)
    doc_idx = sentences.documents[sentence_idx]
    idx_in_doc = sentence_idx - np.searchsorted(sentences.documents, doc_idx)
    return [
        to_list_array(np.bincount(doc_idx, minlength=len(texts)), values)
        for values in (idx_in_doc, term_idx)
    ]


def _fit_toxicity_model(
    bags: pa.Table, terms: np.ndarray, lasso: float, ridge: float
) -> ToxicityModel:
    is_toxic = bags["toxic"].to_numpy() > 0
    if not is_toxic.any():
        return ToxicityModel(_NO_TERMS, np.empty(0), 0.0, 0.0)
    term_idx, idx_in_doc = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("terms", "sentences")
    )
    bag_idx = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["terms"]).to_numpy()
    )
    sentence_keys, sentence_idx = np.unique(
        bag_idx << 32 | idx_in_doc, return_inverse=True
    )
    sentence_to_bag = sentence_keys >> 32

    def unpack_params(params: np.ndarray) -> ToxicityModel:
        # Parameterize the weights as squares to keep them non-negative and make the L1 penalty smooth.
        return ToxicityModel(
            terms, params[2:] ** 2, params[0], np.logaddexp(0, params[1]) + 1e-12
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        weight_sums = np.bincount(sentence_idx, model.weights[term_idx])
        hazard = model.leak + np.bincount(
            sentence_to_bag, model.hazards(weight_sums), len(bags)
        )
        probability = -np.expm1(-hazard)
        penalty = (
            model.weights @ (lasso + ridge * model.weights / 2) + model.bias**2 / 2
        )
        loss = np.where(is_toxic, -np.log(probability), hazard).sum() + penalty

        grad_hazard = np.where(is_toxic, 1 - 1 / probability, 1)
        grad_logits = grad_hazard[sentence_to_bag] * _logistic(model.bias + weight_sums)
        grad_bias = (
            grad_logits.sum()
            - grad_hazard[sentence_to_bag].sum() * _logistic(model.bias)
            + model.bias
        )
        grad_weights = (
            np.bincount(term_idx, grad_logits[sentence_idx], len(terms))
            + lasso
            + ridge * model.weights
        )
        return loss, np.concatenate(
            [
                [grad_bias, grad_hazard.sum() * _logistic(params[1])],
                2 * params[2:] * grad_weights,
            ]
        )

    model = unpack_params(
        minimize(
            objective,
            np.concatenate([[-2.0, -4.0], np.full(len(terms), 0.5)]),
            steps=300,
        )
    )
    keep_mask = model.weights >= _WEIGHT_PRUNING_THRESHOLD
    return ToxicityModel(
        terms[keep_mask],
        model.weights[keep_mask],
        model.bias,
        min(model.leak, _MAX_LEAK),
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
