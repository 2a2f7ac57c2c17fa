"""A linear-chain conditional random field (CRF) that labels a page's leaf blocks as main text or boilerplate.

A block labelled as main text has an emission score equal to the sum of its feature weights. Each pair of
adjacent blocks has a transition score that depends on both labels and on their distance in the DOM.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from tallyline.llm.fitting import minimize
from tallyline.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from tallyline.llm.texts import counts_to_offsets

_NUM_DISTANCE_BINS = 5
_LENGTH_BIN_EDGES = (12, 30, 80, 200)
_SHARE_BIN_EDGES = (0.02, 0.1, 0.3, 0.6)
_LINK_DENSITY_BIN_EDGES = (0.01, 0.4, 0.85)
_SENTENCE_TERMINATORS = tuple('.!?…。"”')

# Common phrases in short boilerplate, and comment section headings. Used as model features, not hard rules.
BOILERPLATE_PHRASES = (
    "cookies",
    "subscribe",
    "newsletter",
    "advertisement",
    "sponsored",
    "all rights reserved",
    "sign up",
)
COMMENT_HEADINGS = (
    "comments",
    "replies",
    "responses",
    "kommentare",
    "commentaires",
    "comentarios",
)
_BOILERPLATE_PATTERN = re.compile("|".join([*BOILERPLATE_PHRASES, "©"]))
_COMMENT_HEADING_PATTERN = re.compile(
    rf"(?:\d+ |reader )?(?:{'|'.join(COMMENT_HEADINGS)})[\W\d]*", re.IGNORECASE
)

# Tags that are part of the text flow. A block's container is its nearest ancestor outside this set.
_TEXT_FLOW_TAGS = HEADING_TAGS | frozenset(
    "p li ul ol dl dt dd blockquote pre figure figcaption caption hgroup".split()
)

# Markers that down-weight or up-weight text when selecting the page's core container.
_PERIPHERAL_WEIGHT = 0.01
_NAV_SIDEBAR_MARKERS = frozenset("nav aside .menu .side".split())
_PERIPHERAL_MARKERS = _NAV_SIDEBAR_MARKERS | frozenset(
    "footer form dialog .bottom .notice .advert .comment .extra".split()
)
_MAIN_CONTENT_MARKERS = frozenset(["article", "main", ".content"])


@dataclass(frozen=True)
class BlockModel:
    """CRF block classifier. `transitions` is indexed by DOM distance, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Page, Sequence[bool]]],
        l2_penalty: float = 0.3,
        max_iter: int = 100,
    ) -> BlockModel:
        """Maximise the conditional likelihood of the labels. With no training blocks, the model predicts only boilerplate."""
        examples = [(page, labels) for page, labels in examples if page.blocks]
        if not examples:
            return cls({}, np.zeros((_NUM_DISTANCE_BINS, 2, 2)).tolist())
        block_features = [
            names for page, _ in examples for names in extract_block_features(page)
        ]
        vocab = {
            name: index
            for index, name in enumerate(
                sorted({name for names in block_features for name in names})
            )
        }
        feature_ids = np.array(
            [vocab[name] for names in block_features for name in names]
        )
        block_ids = np.repeat(
            np.arange(len(block_features)), [len(names) for names in block_features]
        )
        y_true = np.concatenate([labels for _, labels in examples]).astype(int)
        batch = _LinearChainBatch([page for page, _ in examples])
        observed_counts = batch.transition_counts(y_true)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[: len(vocab)]
            transitions = params[len(vocab) :].reshape(-1, 2, 2)
            scores = np.bincount(block_ids, weights[feature_ids])
            log_partition, marginals, expected_counts = batch.expectations(
                scores, transitions
            )
            loss = (
                log_partition - scores @ y_true - (transitions * observed_counts).sum()
            )
            weight_gradient = np.bincount(feature_ids, (marginals - y_true)[block_ids])
            gradient = np.concatenate(
                [weight_gradient, (expected_counts - observed_counts).ravel()]
            )
            return (
                loss + l2_penalty * (params @ params) / 2,
                gradient + l2_penalty * params,
            )

        params = minimize(
            objective, np.zeros(len(vocab) + _NUM_DISTANCE_BINS * 4), max_iter
        )
        return cls(
            dict(zip(vocab, params.tolist())),
            params[len(vocab) :].reshape(-1, 2, 2).tolist(),
        )

    def scores(self, page: Page) -> list[float]:
        return [
            sum([self.weights.get(name, 0.0) for name in names])
            for names in extract_block_features(page)
        ]

    def labels(self, page: Page) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to boilerplate."""
        if not page.blocks:
            return []
        first_score, *remaining_scores = self.scores(page)
        boilerplate_score = 0.0
        main_score = first_score
        backpointers = []
        for score, distance in zip(remaining_scores, compute_block_distances(page)):
            (stay_boilerplate, enter_main), (leave_main, stay_main) = self.transitions[
                distance
            ]
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                main_score + leave_main,
            )
            to_main = (boilerplate_score + enter_main, main_score + stay_main)
            backpointers.append(
                (to_boilerplate[1] > to_boilerplate[0], to_main[1] > to_main[0])
            )
            boilerplate_score = max(to_boilerplate)
            main_score = max(to_main) + score
        labels = [main_score > boilerplate_score]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def extract_block_features(page: Page) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, its text and its position on the page.

    The core is the container with the most body text. Ancestors that a block shares with the core
    wrap the whole article, so they get separate features from the ancestors in the block's own branch.
    """
    containers = _find_containers(page)
    comments_start = next(
        (i for i, block in enumerate(page.blocks) if _is_comment_heading(block)),
        len(page.blocks),
    )
    text_lengths = Counter()
    for i, block in enumerate(page.blocks):
        text_lengths[containers[block.element]] += (len(block.text) - block.linked) * (
            1 if i < comments_start else _PERIPHERAL_WEIGHT
        )
    weighted_lengths = {
        container: length * _content_weight(container.marks)
        for container, length in text_lengths.items()
    }
    core = max(weighted_lengths, key=weighted_lengths.get)
    branch_points = _find_branch_points(page, core)
    core_indices = [
        i for i, block in enumerate(page.blocks) if containers[block.element] is core
    ]
    headline_index = max(
        (i for i in range(core_indices[0] + 1) if page.blocks[i].element.tag == "h1"),
        default=0,
    )

    features = []
    for i, block in enumerate(page.blocks):
        text, element = block.text, block.element
        container, (common_ancestor, branch_markers) = (
            containers[element],
            branch_points[element],
        )
        side = (
            "before"
            if i < core_indices[0]
            else "after" if i > core_indices[-1] else "amid"
        )
        position = (
            "core"
            if container is core
            else f"{side} {min(core.depth - common_ancestor.depth, 2)}"
        )
        link_density_bin = bisect(_LINK_DENSITY_BIN_EDGES, block.linked / len(text))
        tag = (
            "h2" if element.tag in HEADING_TAGS and element.tag != "h1" else element.tag
        )
        is_matching_sibling = (
            container.parent is core.parent and container.own_marks == core.own_marks
        )
        features.append(
            [
                *_ancestor_features(branch_markers, common_ancestor.marks, core.marks),
                f"place {position}",
                f"tag {tag} {side}",
                f"links {link_density_bin} {container is core}",
                f"length {bisect(_LENGTH_BIN_EDGES, len(text))} {text.endswith(_SENTENCE_TERMINATORS)}",
                f"share {bisect(_SHARE_BIN_EDGES, weighted_lengths[container] / (weighted_lengths[core] + 1))}",
                f"wraps core {container is common_ancestor} {tag}",
                f"in title {len(text) > 3 and page.title.startswith(text)} {element.tag in HEADING_TAGS}",
                f"stock {len(text) < _LENGTH_BIN_EDGES[-1] and bool(_BOILERPLATE_PATTERN.search(text.lower()))} {side}",
                f"above headline {i < headline_index}",
                (
                    "among comments"
                    if i >= comments_start > core_indices[0]
                    else f"twin of core {is_matching_sibling}"
                ),
            ]
        )
    return features


def compute_block_distances(page: Page) -> list[int]:
    """Return the number of container tree edges between each pair of adjacent blocks, capped at the last bin."""
    containers, distances = _find_containers(page), []
    for left, right in pairwise(containers[block.element] for block in page.blocks):
        distance = 0
        while left is not right and distance < _NUM_DISTANCE_BINS - 1:
            left, right = (
                (containers[left.parent], right)
                if left.depth > right.depth
                else (left, containers[right.parent])
            )
            distance += 1
        distances.append(distance)
    return distances


@lru_cache(maxsize=1)
def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its container. A leaf with one block and one marker counts as a paragraph, whatever its tag."""
    parents = {element.parent for element in page.elements}
    block_counts = Counter(block.element for block in page.blocks)
    containers = {}
    for element in page.elements:
        is_text_flow = (
            element.tag in _TEXT_FLOW_TAGS
            or element not in parents
            and block_counts[element] == 1
            and len(element.own_marks) == 1
        )
        containers[element] = containers[element.parent] if is_text_flow else element
    return containers


def _is_comment_heading(block: Block) -> bool:
    is_plain_heading = block.element.tag in HEADING_TAGS and not block.linked
    return (
        is_plain_heading
        and not block.element.marks & _NAV_SIDEBAR_MARKERS
        and bool(_COMMENT_HEADING_PATTERN.fullmatch(block.text))
    )


def _content_weight(markers: frozenset[str]) -> float:
    return _PERIPHERAL_WEIGHT ** len(markers & _PERIPHERAL_MARKERS) * (
        3 if markers & _MAIN_CONTENT_MARKERS else 1
    )


def _find_branch_points(
    page: Page, core: Element
) -> dict[Element, tuple[Element, frozenset[str]]]:
    """Map each element to its lowest common ancestor with the core and the markers below that ancestor."""
    branch_points, element = {}, core
    while element:
        branch_points[element] = element, frozenset()
        element = element.parent
    for element in page.elements:
        if element not in branch_points:
            common_ancestor, markers = branch_points[element.parent]
            branch_points[element] = common_ancestor, markers | element.own_marks
    return branch_points


@lru_cache(maxsize=4096)
def _ancestor_features(
    own: frozenset[str], shared: frozenset[str], of_core: frozenset[str]
) -> list[str]:
    return [
        *(f"own {marker}" for marker in sorted(own)),
        *(
            f"shared {marker}"
            for marker in sorted(shared & (_MAIN_CONTENT_MARKERS | _PERIPHERAL_MARKERS))
        ),
        *(
            f"outside {marker}"
            for marker in sorted((of_core - shared) & _MAIN_CONTENT_MARKERS)
        ),
        f"peripheral {bool(own & _PERIPHERAL_MARKERS)} {bool(shared & _PERIPHERAL_MARKERS)} {bool(shared & _MAIN_CONTENT_MARKERS)}",
    ]


class _LinearChainBatch:
    """The blocks of all training pages, batched to vectorise the forward-backward algorithm across pages."""

    def __init__(self, pages: Sequence[Page]):
        sizes = np.array([len(page.blocks) for page in pages])
        self._firsts = counts_to_offsets(sizes)[:-1]
        self._sizes = sizes
        self._distance = np.array(
            [
                distance
                for page in pages
                for distance in (0, *compute_block_distances(page))
            ]
        )
        self._steps = [
            self._firsts[sizes > step] + step for step in range(1, sizes.max())
        ]
        self._followers = np.setdiff1d(np.arange(sizes.sum()), self._firsts)

    def transition_counts(self, labels: np.ndarray) -> np.ndarray:
        counts = np.zeros((_NUM_DISTANCE_BINS, 2, 2))
        np.add.at(
            counts,
            (
                self._distance[self._followers],
                labels[self._followers - 1],
                labels[self._followers],
            ),
            1,
        )
        return counts

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, each block's main-text marginal, and the expected transition counts."""
        forward = np.column_stack([np.zeros(len(scores)), scores])
        edge_scores = transitions[self._distance] + forward[:, None, :]
        backward = np.zeros_like(forward)
        for rows in self._steps:
            path_scores = forward[rows - 1, :, None] + edge_scores[rows]
            forward[rows] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(self._steps):
            path_scores = edge_scores[rows] + backward[rows, None, :]
            backward[rows - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        log_partitions = np.logaddexp(*forward[self._firsts + self._sizes - 1].T)
        backward -= np.repeat(log_partitions, self._sizes)[:, None]
        rows = self._followers
        pair_marginals = np.exp(
            forward[rows - 1, :, None] + edge_scores[rows] + backward[rows, None, :]
        )
        expected_counts = np.stack(
            [
                pair_marginals[self._distance[rows] == distance].sum(axis=0)
                for distance in range(_NUM_DISTANCE_BINS)
            ]
        )
        return (
            log_partitions.sum(),
            np.exp(forward[:, 1] + backward[:, 1]),
            expected_counts,
        )
