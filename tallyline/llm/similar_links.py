"""Find verified similarity edges within groups of near-duplicate candidates, without enumerating all pairs.

A group that fits in one block is processed in a single task. Larger groups are first pruned
with three exact rules, each of which takes linear work:

* A shingle unique to one document cannot be shared. This bounds the size of a document's
  possible matches, and filters out documents that only share a passage with many others.
* Members linked to the group's most representative document (the centre) form a star, and need no pairwise comparison.
* The overlap between an outlier (a member outside the star) and a star member is at most the outlier's overlap with
  the centre plus the star member's shingles outside the centre. Documents whose bound reaches the threshold are compared.
  The star is then removed and the outliers form a new group, so neighbouring clusters are extracted one at a time.

The remaining documents are compared with members of compatible size, one pair of blocks (a tile) per task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.setsketch import REGISTER_DTYPE, JointEstimate, compute_shingle_sets
from tallyline.llm.tasks import ship_library, with_computed_columns
from tallyline.llm.texts import to_list_array, counts_to_offsets
from tallyline.operators.lookup import explode_salts, lookup, assign_salt
from tallyline.workspace import materialize_parquet

# Minimum weight of a text in bytes, which also bounds the number of documents per block.
_MIN_WEIGHT = 4096

# Shingle sets in the same size bucket differ in size by at most this factor.
_SIZE_BUCKET_BASE = 1.02

# Split a star from its group only if the outliers fill more than this many blocks; fewer are cheap to compare.
_SMALL_BLOCK_COUNT = 8

# Maximum ratio of outlier weight to star weight for a split, so that groups shrink geometrically.
_MAX_OUTLIERS_PER_STAR_MEMBER = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    `miss_rate` bounds the false-negative probability for a pair at the threshold, separately for LSH
    banding and for the sketch estimate; it determines the number of bands. `block_bytes` is the amount
    of text on each side of a comparison task. It does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    band_registers: int = 6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"The threshold must lie between 0 and 1, not at {self.threshold}."
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**self.band_registers)
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def holds(
        self, shared: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether the Jaccard similarity `shared / union_size` meets the threshold, using integer arithmetic."""
        return shared * self._ratio.denominator >= union_size * self._ratio.numerator

    def surplus(self, shared: Column, size: Column) -> Column:
        """Return a set's margin given its part of the intersection. Two sets are similar if their margins sum to >= 0."""
        return (
            shared * (self._ratio.numerator + self._ratio.denominator)
            - size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def find_verified_edges(
    groups: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the similar pairs within each group.

    `groups` has `anchor` and `id`; `candidates` has each id's `n_shingles`, `registers` and `text`.
    """
    ship_library(groups.sparkSession)
    weights = candidates.selectExpr(
        "id", f"greatest(octet_length(text), {_MIN_WEIGHT}) AS weight"
    )
    group_weights = (
        groups.join(weights, "id").groupBy("anchor").agg(F.sum("weight").alias("load"))
    )
    large_groups = materialize_parquet(
        group_weights.filter(F.col("load") > similarity.block_bytes)
    )
    members = lookup(groups, large_groups, "anchor", spread_by="id")

    small_group_tiles = members.filter("load IS NULL").selectExpr(
        "*", "anchor AS tile", "true AS probe", "true AS target"
    )
    edges = _compare(small_group_tiles, candidates, similarity)
    if not large_groups.isEmpty():
        large_group_members = members.filter("load IS NOT NULL").join(weights, "id")
        edges = edges.unionByName(
            _find_large_group_edges(large_group_members, candidates, similarity)
        )
    return edges.drop("anchor")


def _find_large_group_edges(
    large_group_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sizes = _count_shared_shingles(
        candidates.join(large_group_members, "id", "left_semi"), similarity
    )
    members = materialize_parquet(
        large_group_members.join(
            sizes.filter(similarity.holds(F.col("shareable"), F.col("n_shingles"))),
            "id",
        )
    )

    edge_dfs = []
    while True:
        centre_expr = F.expr(
            "min(struct(-shareable / n_shingles, id, weight)) AS centre"
        )
        centres = (
            members.groupBy("anchor")
            .agg(centre_expr)
            .select("anchor", "centre.id", "centre.weight")
        )
        star_edges = materialize_parquet(
            _compare(
                _assign_tiles(centres, members, ["anchor"], similarity),
                candidates,
                similarity,
            )
        )
        star_members = star_edges.selectExpr(
            "anchor", "node AS id", "true AS in_star"
        ).distinct()
        flagged = materialize_parquet(
            members.join(star_members, ["anchor", "id"], "left").fillna(
                {"in_star": False}
            )
        )

        splittable_groups = materialize_parquet(
            _find_splittable_groups(flagged, similarity)
        )
        flagged = lookup(flagged, splittable_groups, "anchor", spread_by="id")
        unsplit = flagged.filter("splits IS NULL")
        split = flagged.filter("splits")
        edge_dfs += [
            star_edges,
            _compare_by_size(
                unsplit.filter("NOT in_star"), unsplit, candidates, similarity
            ),
        ]
        if splittable_groups.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)

        boundary = materialize_parquet(
            _find_boundary_candidates(split, centres, candidates, similarity)
        )
        edge_dfs.append(
            _compare_by_size(
                boundary.filter("NOT in_star"),
                boundary.filter("in_star"),
                candidates,
                similarity,
            )
        )
        members = materialize_parquet(
            split.filter("NOT in_star").select(members.columns)
        )


def _find_splittable_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `anchor` and a `splits` flag for each group worth splitting into its star and its outliers."""
    star_weight = F.expr("sum(weight) FILTER (WHERE in_star)")
    outlier_weight = F.expr("sum(weight) FILTER (WHERE NOT in_star)")
    should_split = (outlier_weight > _SMALL_BLOCK_COUNT * similarity.block_bytes) & (
        outlier_weight <= star_weight * _MAX_OUTLIERS_PER_STAR_MEMBER
    )
    return members.groupBy("anchor").agg(should_split.alias("splits")).filter("splits")


def _find_boundary_candidates(
    members: DataFrame,
    centres: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the outliers that may be similar to a member of their group's star, along with those star members."""

    def compute_overlaps(rows: pa.Table) -> pa.Table:
        return _Tile(rows, similarity).overlaps()

    tiles = (
        _assign_tiles(centres, members, ["anchor"], similarity)
        .join(candidates, "id")
        .groupBy("tile")
    )
    overlaps = tiles.applyInArrow(
        compute_overlaps, "anchor bigint, id bigint, n_shingles bigint, common bigint"
    ).distinct()
    overlap_bound = F.expr("IF(in_star, greatest(shareable - common, 0), common)")
    scored = members.join(overlaps, ["anchor", "id", "n_shingles"])
    scored = materialize_parquet(
        scored.withColumn(
            "surplus", similarity.surplus(overlap_bound, F.col("n_shingles"))
        )
    )
    max_margins = scored.groupBy("anchor").agg(
        F.expr("max(surplus) FILTER (WHERE in_star) AS of_star"),
        F.expr("max(surplus) FILTER (WHERE NOT in_star) AS of_strays"),
    )
    return lookup(scored, max_margins, "anchor", spread_by="id").filter(
        "surplus + IF(in_star, of_strays, of_star) >= 0"
    )


def _compare_by_size(
    probes: DataFrame,
    targets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each probe with all targets in its group whose shingle count allows a match."""
    size = F.col("n_shingles")
    threshold = similarity.threshold
    min_size = F.greatest(F.floor(size * threshold), F.lit(1))
    max_size = F.ceil(F.col("shareable") * (1 + 1 / threshold)) - size
    probes = probes.withColumn(
        "size_class",
        F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))),
    )
    targets = targets.withColumn("size_class", _size_bucket(size))
    return _compare(
        _assign_tiles(probes, targets, ["anchor", "size_class"], similarity),
        candidates,
        similarity,
    )


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_BASE, size))


def _count_shared_shingles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `id` with `n_shingles` and `shareable`, the number of its shingles found in another candidate."""
    shingle_fn = partial(_list_shingles, similarity.shingle_words)
    shingled = with_computed_columns(
        candidates, [F.col("text")], shingle_fn, "shingles array<bigint>"
    )
    by_shingle = shingled.selectExpr(
        "id", "n_shingles", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"),
        F.min("id").alias("id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("id", "n_shingles")
        .agg(F.count("*").alias("private"))
    )
    text_counts = candidates.groupBy("id", "n_shingles").agg(
        F.count("*").alias("texts")
    )
    # Texts with the same id and size are indistinguishable here, so their unique shingles are not subtracted.
    shareable = "n_shingles - IF(texts = 1, coalesce(private, 0), 0) AS shareable"
    return text_counts.join(unique_counts, ["id", "n_shingles"], "left").selectExpr(
        "id", "n_shingles", shareable
    )


def _list_shingles(width: int, texts: pa.Array) -> list[pa.Array]:
    sets = compute_shingle_sets(texts, width)
    return [
        to_list_array(
            [len(shingles) for shingles in sets], np.concatenate(sets).view(np.int64)
        )
    ]


def _assign_tiles(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: list[str],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Salt ids into tiles of bounded weight, so each probe-target pair with equal join keys is in exactly one tile."""
    sides = probes.selectExpr(*join_keys, "id", "weight", "true AS probe")
    sides = sides.unionByName(
        targets.selectExpr(*join_keys, "id", "weight", "false AS probe")
    )
    block_counts = sides.groupBy(join_keys).agg(
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE probe) / {similarity.block_bytes}) AS probe_blocks"
        ),
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE NOT probe) / {similarity.block_bytes}) AS target_blocks"
        ),
    )
    matched = lookup(
        sides, materialize_parquet(block_counts.dropna()), join_keys, spread_by="id"
    ).filter("probe_blocks IS NOT NULL")
    salted = matched.withColumn(
        "own", assign_salt("id", F.expr("IF(probe, probe_blocks, target_blocks)"))
    )
    salted = salted.withColumn(
        "across", explode_salts(F.expr("IF(probe, target_blocks, probe_blocks)"))
    )
    tile = f"struct({', '.join(join_keys)}, IF(probe, own, across), IF(probe, across, own)) AS tile"
    return salted.selectExpr("anchor", tile, "id", "probe", "NOT probe AS target")


def _compare(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from each matched `node` to the minimum id (`other`) of its connected component in the tile."""

    def find_edges(rows: pa.Table) -> pa.Table:
        return _Tile(rows, similarity).forest()

    tile_docs = tiles.join(candidates, "id")
    return tile_docs.groupBy("tile").applyInArrow(
        find_edges, "anchor bigint, node bigint, other bigint"
    )


class _Tile:
    """The documents of one task. Each probe is compared with the targets that it is not yet connected to."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.rows = rows.sort_by("id")
        self.similarity = similarity
        self.sizes = self.rows["n_shingles"].to_numpy()
        self.registers = np.frombuffer(
            b"".join(self.rows["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(len(rows), -1)

    def forest(self) -> pa.Table:
        roots = np.arange(len(self.rows))
        pending = np.array(self.rows["target"])
        for probe in np.flatnonzero(self.rows["probe"]):
            pending[probe] = False
            targets = np.flatnonzero(pending & (roots != roots[probe]))
            for predicate in (
                self._share_a_band,
                self._may_be_similar,
                self._are_similar,
            ):
                if len(targets):
                    targets = targets[predicate(probe, targets)]
            if len(targets):
                merged_roots = roots[np.append(targets, probe)]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()

        ids = self.rows["id"]
        edges = pa.table(
            {"anchor": self.rows["anchor"], "node": ids, "other": ids.take(roots)}
        )
        return edges.filter(np.bincount(roots)[roots] > 1)

    def overlaps(self) -> pa.Table:
        """Count the shingles each target has in `common` with the probe whose text sorts first."""
        probes = np.flatnonzero(self.rows["probe"])
        targets = np.flatnonzero(self.rows["target"])
        doc_keys = self.rows.select(["anchor", "id", "n_shingles"])
        if not len(probes) or not len(targets):
            return doc_keys[:0].append_column("common", pa.array([], pa.int64()))
        probe = min(probes, key=lambda row: self.rows["text"][row].as_py())
        return doc_keys.take(targets).append_column(
            "common", pa.array(self._shared(probe, targets))
        )

    def _share_a_band(self, probe: int, targets: np.ndarray) -> np.ndarray:
        equal = self.registers[targets] == self.registers[probe]
        return (
            equal.reshape(len(targets), self.similarity.bands, -1)
            .all(axis=2)
            .any(axis=1)
        )

    def _may_be_similar(self, probe: int, targets: np.ndarray) -> np.ndarray:
        estimate = JointEstimate.of(
            self.registers[probe],
            self.sizes[probe],
            self.registers[targets],
            self.sizes[targets],
        )
        return estimate.may_reach(self.similarity.threshold, self.similarity.miss_rate)

    def _are_similar(self, probe: int, targets: np.ndarray) -> np.ndarray:
        shared = self._shared(probe, targets)
        return self.similarity.holds(
            shared, self.sizes[probe] + self.sizes[targets] - shared
        )

    def _shared(self, probe: int, targets: np.ndarray) -> np.ndarray:
        probe_shingles = self._sets[probe]
        target_shingles = np.concatenate([self._sets[target] for target in targets])
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, target_shingles), mode="clip"
            )
            == target_shingles
        )
        return np.add.reduceat(
            is_shared, counts_to_offsets(self.sizes[targets])[:-1], dtype=np.int64
        )

    @cached_property
    def _sets(self) -> list[np.ndarray]:
        return compute_shingle_sets(
            self.rows["text"].combine_chunks(), self.similarity.shingle_words
        )
