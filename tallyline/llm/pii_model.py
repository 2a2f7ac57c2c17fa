"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the segments of `pii_segments`.

A labelling splits a text into typed entities and single non-entity tokens. An entity's score is the sum
of its feature weights for its kind, plus a transition weight if it directly follows another entity;
non-entity tokens score 0. Dynamic programming over token boundaries selects boundaries and kinds jointly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyline.llm.fitting import lookup_feature_indices, minimize
from tallyline.llm.pii_patterns import Span
from tallyline.llm.pii_segments import PREFIX_MASK, Segments
from tallyline.llm.texts import counts_to_offsets

Example = tuple[str, Sequence[Span]]

_SEGMENT_BATCH_SIZE = 50_000

# Exceeds the floating-point error that summation order can introduce in a score.
_ROUNDING_TOLERANCE = 1e-9


class _Entity(NamedTuple):
    opens: int
    closes: int
    kind: int
    score: float
    span: Span


class _Path(NamedTuple):
    score: float
    entity: _Entity | None
    before: _Path | None


@dataclass(frozen=True)
class SegmentModel:
    """CRF tagger. `weights` is indexed by (feature, kind) and `transitions` by (previous kind, next kind)."""

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], penalty: float = 0.02, steps: int = 40
    ) -> SegmentModel:
        """Maximise the conditional likelihood of labelled short texts. Spans that match no segment are ignored."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        segments = Segments(pa.array([text for text, _ in examples] or [""]))
        labels = _build_target_labels(segments, examples, kinds)
        if not labels.any():
            return cls(
                (),
                np.empty(0, np.uint64),
                np.empty((0, 0)),
                np.empty(0),
                np.empty((0, 0)),
            )

        hashes = np.vstack(
            [
                segments.features(batch)
                for batch in _iter_batches(np.arange(len(segments)))
            ]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        vocab = unique_hashes[counts > 2]
        feature_indices = lookup_feature_indices(hashes, vocab)
        lattice = _Lattice(segments)
        true_transitions = lattice.transition_counts(labels)

        def unpack(params: np.ndarray) -> SegmentModel:
            weights, bias, transitions = np.split(
                params.reshape(-1, len(kinds)), [len(vocab), len(vocab) + 1]
            )
            return cls(kinds, vocab, weights, bias[0], transitions)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            scores = model._scores(feature_indices)
            log_partition, marginals, expected_transitions = lattice.expectations(
                scores, model.transitions
            )
            loss = (
                log_partition
                - scores[labels].sum()
                - (model.transitions * true_transitions).sum()
            )
            residuals = marginals - labels
            repeated = (
                np.repeat(column, feature_indices.shape[1]) for column in residuals.T
            )
            weight_gradient = np.column_stack(
                [
                    np.bincount(feature_indices.ravel(), column, len(vocab) + 1)
                    for column in repeated
                ]
            )
            gradient = np.vstack(
                [
                    weight_gradient[:-1],
                    residuals.sum(axis=0),
                    expected_transitions - true_transitions,
                ]
            ).ravel()
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        return unpack(
            minimize(
                objective, np.zeros((len(vocab) + 1 + len(kinds)) * len(kinds)), steps
            )
        )

    def decode(
        self, texts: pa.Array, excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's best-scoring entities outside its `excluded_spans`, which must be sorted by start."""
        segments = Segments(texts)
        # Prune entities that cost more than their two transitions could gain; no optimal labelling contains them.
        min_score = -2 * self.transitions.max(initial=0)
        entities = [[] for _ in excluded_spans]
        for batch in _iter_batches(
            np.flatnonzero(self._ceilings(segments) > min_score - _ROUNDING_TOLERANCE)
        ):
            scores = self._scores(
                lookup_feature_indices(segments.features(batch), self.features)
            )
            rows, kinds = np.nonzero(scores > min_score)
            indices = batch[rows]
            columns = (
                segments.texts[indices],
                segments.first[indices],
                segments.last[indices],
                kinds,
                scores[rows, kinds],
            )
            for text_index, first, last, kind, score, *span in zip(
                *(a.tolist() for a in (*columns, *segments.spans(indices)))
            ):
                entities[text_index].append(
                    _Entity(first, last + 1, kind, score, Span(self.kinds[kind], *span))
                )
        return [
            self._viterbi(_drop_overlapping(candidates, spans)) if candidates else []
            for candidates, spans in zip(entities, excluded_spans)
        ]

    def _ceilings(self, segments: Segments) -> np.ndarray:
        """Return an upper bound on each segment's score: its form score plus the maximum gain from word features."""
        representatives, form_ids = segments.forms()
        index_batches = (
            lookup_feature_indices(segments.form_features(batch), self.features)
            for batch in _iter_batches(representatives)
        )
        form_scores = np.concatenate(
            [
                [],
                *(
                    self._scores(batch).max(axis=1, initial=-np.inf)
                    for batch in index_batches
                ),
            ]
        )
        prefixes, gains = self._opening_gains
        return (
            form_scores[form_ids]
            + gains[lookup_feature_indices(segments.openings(), prefixes)].sum(axis=1)[
                segments.first
            ]
        )

    @cached_property
    def _opening_gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash prefixes of positively weighted features and their maximum weights, plus a final 0 for other prefixes."""
        max_weights = self.weights.max(axis=1, initial=0)
        prefixes, prefix_indices = np.unique(
            self.features[max_weights > 0] & PREFIX_MASK, return_inverse=True
        )
        gains = np.zeros(len(prefixes) + 1)
        np.maximum.at(gains, prefix_indices, max_weights[max_weights > 0])
        return prefixes, gains

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        padded = np.vstack([self.weights, np.zeros(len(self.kinds))])
        return sum(
            (padded.take(column, axis=0) for column in feature_indices.T), self.bias
        )

    def _viterbi(self, entities: list[_Entity]) -> list[Span]:
        entities_by_start = defaultdict(list)
        paths_by_end = defaultdict(list)
        for entity in entities:
            entities_by_start[entity.opens].append(entity)

        best = _Path(0.0, None, None)
        for boundary in sorted(
            {
                endpoint
                for entity in entities
                for endpoint in (entity.opens, entity.closes)
            }
        ):
            incoming = paths_by_end.pop(boundary, [])
            for entity in entities_by_start[boundary]:
                candidates = [
                    (path.score + self.transitions[path.entity.kind, entity.kind], path)
                    for path in incoming
                ]
                score, predecessor = max(
                    [(best.score, best), *candidates],
                    key=lambda candidate: candidate[0],
                )
                paths_by_end[entity.closes].append(
                    _Path(score + entity.score, entity, predecessor)
                )
            best = max([best, *incoming], key=lambda path: path.score)

        spans = []
        while best.entity:
            spans.append(best.entity.span)
            best = best.before
        return spans[::-1]


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _SEGMENT_BATCH_SIZE]
        for start in range(0, len(rows), _SEGMENT_BATCH_SIZE)
    )


def _drop_overlapping(
    entities: list[_Entity], excluded_spans: Sequence[Span]
) -> list[_Entity]:
    starts = [span.start for span in excluded_spans]
    max_ends = [0, *accumulate((span.end for span in excluded_spans), max)]
    return [
        entity
        for entity in entities
        if max_ends[bisect_left(starts, entity.span.end)] <= entity.span.start
    ]


def _build_target_labels(
    segments: Segments, examples: Sequence[Example], kinds: tuple[str, ...]
) -> np.ndarray:
    """Return a boolean (segment, kind) label matrix. If labels overlap, keep the earliest."""
    starts, ends = segments.spans(np.arange(len(segments)))
    row_by_span = {
        key: row
        for row, key in enumerate(
            zip(segments.texts.tolist(), starts.tolist(), ends.tolist())
        )
    }
    labels = np.zeros((len(segments), len(kinds)), bool)
    for text_index, (_, spans) in enumerate(examples):
        prev_end = 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= prev_end and (text_index, start, end) in row_by_span:
                labels[row_by_span[text_index, start, end], kinds.index(kind)] = True
                prev_end = end
    return labels


class _Lattice:
    """Token-boundary lattice for running the forward-backward algorithm on all training texts at once."""

    def __init__(self, segments: Segments):
        token_counts = segments.token_counts
        self._firsts = counts_to_offsets(token_counts + 1)[:-1]
        self._lasts = self._firsts + token_counts
        self._texts = segments.texts
        self._opens = segments.first + segments.texts
        self._closes = segments.last + 1 + segments.texts
        positions = self._opens - self._firsts[segments.texts]
        self._steps = [
            (self._firsts[token_counts > i] + i, np.flatnonzero(positions == i))
            for i in range(token_counts.max())
        ]

    def transition_counts(self, labels: np.ndarray) -> np.ndarray:
        rows, kinds = np.nonzero(labels)
        adjacent = np.flatnonzero(self._closes[rows[:-1]] == self._opens[rows[1:]])
        counts = np.zeros((labels.shape[1],) * 2)
        np.add.at(counts, (kinds[adjacent], kinds[adjacent + 1]), 1)
        return counts

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, each entity's marginal probability, and the expected transition counts."""
        # In both tables, column 0 is the state after a non-entity token; the rest are the states after each entity kind.
        factors = np.exp(np.vstack([np.zeros(len(transitions)), transitions]))
        forward, backward = np.full((2, self._lasts[-1] + 1, len(factors)), -np.inf)
        forward[self._firsts, 0] = backward[self._lasts] = 0
        for boundaries, rows in self._steps:
            forward[boundaries + 1, :1] = _log_matmul(
                forward[boundaries], np.ones((len(factors), 1))
            )
            forward_scores = (
                _log_matmul(forward[self._opens[rows]], factors) + scores[rows]
            )
            forward[self._closes[rows], 1:] = np.logaddexp(
                forward[self._closes[rows], 1:], forward_scores
            )
        for boundaries, rows in reversed(self._steps):
            backward[boundaries] = backward[boundaries + 1, :1]
            backward_scores = _log_matmul(
                scores[rows] + backward[self._closes[rows], 1:], factors.T
            )
            np.logaddexp.at(backward, self._opens[rows], backward_scores)

        log_partitions = backward[self._firsts, 0]
        scale = forward[self._opens].max(axis=1, keepdims=True)
        prefix_weights = np.exp(forward[self._opens] - scale)
        suffix_weights = np.exp(
            scores
            + backward[self._closes, 1:]
            + scale
            - log_partitions[self._texts, None]
        )
        return (
            log_partitions.sum(),
            prefix_weights @ factors * suffix_weights,
            (prefix_weights.T @ suffix_weights * factors)[1:],
        )


def _log_matmul(log_values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute log(exp(log_values) @ factors) without overflow."""
    scale = log_values.max(axis=1, keepdims=True)
    return np.log(np.exp(log_values - scale) @ factors) + scale
