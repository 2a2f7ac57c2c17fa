from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import similar_links
from tallyline.llm.jobs import near_duplicate_groups
from tallyline.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
    with_sketches,
)
from tallyline.llm.setsketch import (
    BASE,
    JointEstimate,
    merge,
    compute_shingle_sets,
    compute_sketches,
)
from tallyline.llm.similar_links import SimilarityConfig
from tallyline.operators.components import connected_components
from tallyline.workspace import materialize_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    add_extra_columns,
    random_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus of near-duplicate edge cases.

    Includes loosely connected star clusters, a chain of successive edits, exact duplicates,
    texts sharing a passage, and pairs at and just below 85% Jaccard similarity.
    """
    rng = Random(3)

    def mutate(base: list[str], num_edits: int) -> list[str]:
        mutated = list(base)
        for _ in range(num_edits):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 2)] = rng.choice(
                [[], ["the"], random_words(rng, 1)]
            )
        return mutated

    hub = random_words(rng, 150)
    passage = random_words(rng, 100)
    boundary = random_words(rng, 104)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(mutate(chain[-1], 1))
    secondary_hub = mutate(hub, 4)
    word_lists = [mutate(hub, rng.randint(0, 5)) for _ in range(120)] + [
        mutate(secondary_hub, 1) for _ in range(20)
    ]
    word_lists += chain + [
        passage + random_words(rng, rng.randint(2, 40)) for _ in range(60)
    ]
    word_lists += [
        boundary,
        boundary[:89],
        boundary[::-1],
        boundary[::-1][:88],
        ["one", "two"],
        ["ONE", "two"],
        ["one", "two", "\0"],
    ]
    texts = (
        [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["É a", "é a"]
    )
    rng.shuffle(texts)
    return texts


def make_bridged_clusters(cluster_size: int) -> tuple[list[str], str]:
    """Return two dense clusters just below 85% similarity to each other, and a bridge text that matches both."""
    rng = Random(4)
    base = random_words(rng, 420)
    texts = [
        " ".join(base[start : start + 388] + [f"own{start}-{n}"])
        for n in range(cluster_size)
        for start in (0, 32)
    ]
    return texts, " ".join(base[16:404] + random_words(rng, 6))


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of probe-target pairs across all tiles in each comparison pass."""
    pair_counts = []
    original_compare = similar_links._compare

    def compare_spy(tiles, candidates, similarity):
        pairs_per_tile = (
            tiles.join(candidates, "id")
            .groupBy("tile")
            .agg(F.count_if("probe") * F.count_if("target"))
        )
        pair_counts.append(sum(count for _, count in pairs_per_tile.collect()))
        return original_compare(tiles, candidates, similarity)

    monkeypatch.setattr(similar_links, "_compare", compare_spy)
    return pair_counts


def make_random_hashes(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_shingle_hashing_preserves_cardinality():
    texts = [text or "" for text in make_edge_case_corpus()[:60]]
    hashed = compute_shingle_sets(pa.array(texts), 5)
    unhashed = list(map(shingles, texts))
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(np.unique(np.concatenate(hashed))) == len(set().union(*unhashed))


def test_merged_sketches_equal_union_sketch_regardless_of_batching():
    small = make_random_hashes(1, 3)
    large = make_random_hashes(2, 5000)
    sketches = compute_sketches([small, large, large[:0]], 128)
    assert (
        merge(sketches[0], sketches[1])
        == compute_sketches([np.concatenate([large, small])], 128)[0]
    ).all()
    assert not sketches[2].any()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"),
    [(900, 900, 800), (400, 900, 400), (12, 9, 3), (50, 50, 0)],
)
def test_estimate_maximises_likelihood_and_approximates_exact_jaccard(
    size, other_size, shared
):
    elements = make_random_hashes(size, size + other_size - shared)
    first, second = compute_sketches([elements[:size], elements[-other_size:]], 4096)
    joint = JointEstimate.of(first, size, second[None], np.array([other_size]))
    assert joint.similarity()[0] == pytest.approx(shared / len(elements), abs=0.02)

    relative_size = size / (size + other_size)
    grid = np.linspace(0, min(size, other_size) / max(size, other_size), 5001)[1:-1]
    p_greater, p_lesser = (
        -np.log1p(-(ratio - (1 - ratio) * grid) * (BASE - 1) / BASE) / np.log(BASE)
        for ratio in (relative_size, 1 - relative_size)
    )
    log_likelihood = (
        joint.greater * np.log(p_greater)
        + joint.lesser * np.log(p_lesser)
        + joint.equal * np.log(1 - p_greater - p_lesser)
    )
    assert joint.similarity()[0] == pytest.approx(
        grid[log_likelihood.argmax()], abs=0.002
    )


def test_pairs_at_threshold_pass_lsh_banding_and_estimate_filter():
    config = SimilarityConfig(threshold=0.8)
    hash_sets = [make_random_hashes(seed, 100) for seed in range(500)]
    subsets = slice(0, 90), slice(10, 100), slice(55, 100)
    for probe, similar, dissimilar in zip(
        *(
            compute_sketches([hashes[subset] for hashes in hash_sets], config.registers)
            for subset in subsets
        )
    ):
        assert (probe == similar).reshape(config.bands, -1).all(axis=1).any()
        joint = JointEstimate.of(
            probe, 90, np.stack([similar, dissimilar]), np.array([90, 45])
        )
        assert joint.may_reach(0.8, config.miss_rate).tolist() == [True, False]


def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    docs = add_extra_columns(documents(spark, texts), "id", "kept", "digest")
    assert_same_rows(
        find_duplicate_groups(docs, SimilarityConfig(threshold=0.85)),
        brute_force_clusters(texts, 85),
    )


def test_groups_exceeding_task_size_match_brute_force(spark, as_if_large):
    texts = make_edge_case_corpus()
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(threshold=0.85, block_bytes=30_000)
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, 85))


def test_neighbouring_clusters_avoid_all_pairs_comparison(spark, compared_pairs):
    texts, _ = make_bridged_clusters(400)
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(threshold=0.85, block_bytes=100_000)
    )
    assert_same_rows(
        groups_df,
        [(doc_id, 385, doc_id % 2, doc_id < 2) for doc_id in range(len(texts))],
    )
    assert sum(compared_pairs) < 5 * len(texts)


def test_single_bridge_document_connects_two_clusters(spark):
    texts, bridge = make_bridged_clusters(30)
    config = SimilarityConfig(threshold=0.85, block_bytes=10_000)
    candidates = with_sketches(
        documents(spark, [*texts, bridge]), config
    ).withColumnRenamed("doc_id", "id")
    edges = similar_links.find_verified_edges(
        candidates.selectExpr("0L AS anchor", "id"),
        materialize_parquet(candidates),
        config,
    )
    assert [
        row["count"]
        for row in connected_components(edges).groupBy("component").count().collect()
    ] == [61]


def test_exact_duplicate_rows_are_compared_once(spark, compared_pairs):
    text = " ".join(random_words(Random(1), 80))
    docs = spark.createDataFrame(
        [(1, text)] * 300 + [(2, f"{text} more")], "doc_id bigint, text string"
    )
    assert_same_rows(
        find_duplicate_groups(docs), [(1, 76, 1, True)] * 300 + [(2, 77, 1, False)]
    )
    assert sum(compared_pairs) == 4


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(Random(1), 80))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = add_extra_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "clutter") for doc_id in (3, None, None, 8, 9)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_job_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        near_duplicate_groups(spark, small_tables),
        "near_duplicate_groups",
        small_tables,
    )
