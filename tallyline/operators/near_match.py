"""Fuzzy matching of codes within edit distance 1, using equi-joins instead of a cross join.

Two codes are within one edit if and only if they match the same deletion pattern: a position, and the
code with the character at that position removed. Reference codes are reduced to the lowest label per
pattern before the join, so each probe matches at most one row, however many codes are similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.lookup import lookup
from tallyline.workspace import materialize_parquet

_FULL_CODE_POSITION = 0


def find_nearest_code(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the `label` and edit `distance` (0 or 1) of the nearest match for each distinct `code` in `probes`.

    `reference` has the columns `code` and `label`; ties are broken by the lowest label. Codes must not
    be empty. Codes without a match are omitted.
    """
    positions = F.expr("explode(sequence(1, length(code) + 1)) AS place")
    deletion_variant = "overlay(code, '', place, 1)"
    in_bounds = "place <= length(code)"

    # The position past the end deletes nothing, so it represents the full code.
    reference_patterns = reference.select("*", positions).selectExpr(
        f"IF({in_bounds}, place, {_FULL_CODE_POSITION}) AS gap",
        f"{deletion_variant} AS rest",
        "label",
    )
    # A code has one pattern per character, so hash long patterns before storing and shuffling them.
    compact_variant = F.expr("IF(length(rest) > 32, sha2(rest, 256), rest)")
    pattern_index = materialize_parquet(
        reference_patterns.groupBy("gap", compact_variant.alias("rest")).agg(
            F.min("label").alias("label")
        )
    )

    substitution = f"IF({in_bounds}, place, NULL), {deletion_variant}, 1"
    insertion = "place, code, 1"
    deletion_or_exact = f"{_FULL_CODE_POSITION}, {deletion_variant}, int({in_bounds})"
    probe_patterns = (
        probes.select("code")
        .distinct()
        .select("code", positions)
        .selectExpr(
            "code",
            f"stack(3, {substitution}, {insertion}, {deletion_or_exact}) AS (gap, rest, distance)",
        )
        .withColumn("rest", compact_variant)
    )
    matches = lookup(
        probe_patterns, pattern_index, ["gap", "rest"], spread_by="code"
    ).filter("label IS NOT NULL")
    return (
        matches.groupBy("code")
        .agg(F.min(F.struct("distance", "label")).alias("hit"))
        .select("code", "hit.*")
    )
