"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch and a digest of each shingle set in one pass over the texts.
2. Link documents with identical sets to the one with the lowest id, which represents them in later steps.
3. Hash bands of registers into LSH buckets, and merge buckets with the same lowest id into a group.
   Every candidate pair then falls within a group, so pairs are never materialized.
4. Estimate and verify each group's pairs with `similar_links`, which returns a spanning forest.
5. Merge the forests using connected components.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import row_hash, unique_column_name
from tallyline.llm.setsketch import (
    REGISTER_DTYPE,
    compute_shingle_sets,
    compute_sketches,
)
from tallyline.llm.similar_links import SimilarityConfig, find_verified_edges
from tallyline.llm.tasks import sanitize_text, with_computed_columns
from tallyline.operators.components import connected_components
from tallyline.operators.firsts import top_per_key
from tallyline.operators.lookup import lookup
from tallyline.workspace import materialize_parquet


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    The component id is the smallest id reachable through edges verified against full shingle sets,
    and the document with that id is kept. Other columns of `docs` are ignored. Null, empty or blank
    texts never match. Rows that share an id count as one document. Rows with a null id are excluded
    from matching and kept, with a null component id. Empty input gives empty output.
    """
    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize_parquet(with_sketches(texts, similarity).drop("text"))
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = materialize_parquet(
        top_per_key(valid_sketches, ["digest"], ["id", "text_hash"], 1)
    )

    representative_ids = representatives.selectExpr("digest", "id AS other")
    exact_edges = lookup(
        valid_sketches.selectExpr("id AS node", "digest"),
        representative_ids,
        "digest",
        spread_by="node",
    )
    groups = materialize_parquet(_find_candidate_groups(representatives, similarity))
    candidates = representatives.join(groups, "id", "left_semi").join(
        texts, ["id", "text_hash"]
    )
    candidates = candidates.dropDuplicates(["id", "text_hash"])
    fuzzy_edges = find_verified_edges(
        groups,
        materialize_parquet(candidates.select("id", "n_shingles", "registers", "text")),
        similarity,
    )

    components = _relabel_by_min_id(
        connected_components(
            exact_edges.select("node", "other").unionByName(fuzzy_edges)
        )
    )
    assignments = lookup(
        sketches.select("id", "n_shingles", "text_hash"),
        components,
        "id",
        spread_by="text_hash",
    )
    return assignments.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(smallest, id) AS component_id",
        "coalesce(smallest = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_duplicate_groups`. All rows with a null id are kept."""
    docs_with_id = docs.filter(F.col(key).isNotNull())
    groups = find_duplicate_groups(docs_with_id, similarity, key=key, text=text)
    retained = docs_with_id.join(
        groups.filter("NOT kept").select(F.col("doc_id").alias(key)), key, "left_anti"
    )
    rank_col = unique_column_name(docs, "place")
    deduplicated = top_per_key(
        retained, [key], [row_hash(docs)], 1, number=rank_col
    ).drop(rank_col)
    return docs.filter(F.col(key).isNull()).unionByName(deduplicated)


def with_sketches(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, a `digest` of the shingle set, and its sketch `registers` as little-endian 16-bit integers."""
    schema = "n_shingles bigint, digest binary, registers binary"
    return with_computed_columns(
        docs, [sanitize_text(text)], partial(_sketch_texts, similarity), schema
    )


def _sketch_texts(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[list, list, list]:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
    ]
    return (
        list(map(len, shingle_sets)),
        digests,
        [
            sketch.tobytes()
            for sketch in compute_sketches(shingle_sets, similarity.registers)
        ],
    )


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each `id` with the `anchor` (lowest id) of every LSH bucket it shares with another document."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band_hashes = (
        f"xxhash64({band}, substr(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    bands = sketches.selectExpr(
        "id", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.count("*").alias("members")
    )
    anchored = lookup(
        bands,
        materialize_parquet(buckets.filter("members > 1").drop("members")),
        "bucket",
        spread_by="id",
    )
    return anchored.filter("anchor IS NOT NULL").select("anchor", "id").distinct()


def _relabel_by_min_id(components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(components, min_ids, "component", spread_by="node").selectExpr(
        "node AS id", "smallest"
    )
