"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

The stream is a sequence of slots, each holding one block from one source. With integer weights that
sum to F, block j of a source with weight w is released at slot floor(j F / w) and is due before
slot ceil((j + 1) F / w). Each slot takes the released block with the earliest deadline, so after
any number of slots every source is less than one block away from its target share.

Release times and deadlines are computed per block, the `deadlines` module assigns slots, and each
document is joined to its block by its rank within its source. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.columns import unique_column_name
from tallyline.llm.deadlines import schedule_earliest_deadline_first, slots_per_bucket
from tallyline.llm.ordering import with_shuffled_rank
from tallyline.workspace import materialize_parquet

# Maximum sum of the weights. Beyond this, a double cannot represent every integer exactly.
MAX_FRAME_SIZE = 2**53 - 1

# Blocks are generated in runs of this size so that no single task has to explode a large source.
_BLOCKS_PER_RUN = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame | None = None,
    *,
    block_rows: int = 1,
    tolerance: float = 0.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign each row a position in the mixed stream. No rows are dropped or duplicated.

    `weights` maps sources to integers, or is a DataFrame of `source` and `weight`. Each source's rows
    are shuffled using `seed` and split into blocks of `block_rows`. These columns are added, replacing
    any of the same name: `target_share`; the row's `block` with its `release`, `deadline` and `slot`;
    the sort key `position`; and `in_mixture`.

    `weights` defaults to the result of `compute_tempered_weights`. Any number of sources is supported,
    and each has its own share, release times and deadlines.

    An exhausted source's slots stay idle. The mixture ends when sources totalling more than
    `tolerance` of the weight can no longer fill a block; `in_mixture` is false for later rows.
    It is also false for sources without a positive weight, whose other new columns are null.
    Weights of absent sources are ignored. Null is a separate source, deadline ties are broken by source,
    and duplicate rows and null keys each get a position. Text is not used. Empty input gives empty output.
    """
    if block_rows < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "A block needs at least one row, and the tolerance must be at least 0 and below 1."
        )
    rank_col, schedule_col = (
        unique_column_name(docs, hint) for hint in ("in_source", "turn")
    )
    if weights is None:
        weights = compute_tempered_weights(docs, source=source)
    schedule = _build_schedule(
        _get_weighted_sources(docs, weights, source), block_rows, tolerance
    )

    output_exprs = {
        name: f"{schedule_col}.{name}"
        for name in ("target_share", "block", "release", "deadline", "slot")
    } | {
        "position": f"{schedule_col}.slot * {block_rows} + {rank_col}.rank % {block_rows}",
        "in_mixture": f"coalesce({schedule_col}.in_mixture, false)",
    }
    same_source = F.col(source).eqNullSafe(F.col(schedule_col)["source"])
    same_block = F.expr(f"{rank_col}.rank div {block_rows} = {schedule_col}.block")
    ranked = with_shuffled_rank(docs, source, key, seed, rank_col)
    scheduled = ranked.join(
        schedule.select(F.struct("*").alias(schedule_col)),
        same_source & same_block,
        "left",
    )
    return scheduled.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(rank_col, schedule_col)


def select_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame | None = None,
    *,
    key: str = "doc_id",
    source: str = "source",
    **mix_options,
) -> DataFrame:
    """Return the rows that `mix_sources` includes in the mixture, in stream order and with only their original columns."""
    packed = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.struct("*").alias("row"),
    )
    return (
        mix_sources(packed, weights, key="key", **mix_options)
        .filter("in_mixture")
        .orderBy("position")
        .select("row.*")
    )


def compute_tempered_weights(
    docs: DataFrame,
    *,
    exponent: float = 0.5,
    max_boost: float = 2.0,
    frame: int = 2**52,
    source: str = "source",
) -> DataFrame:
    """Compute target weights that flatten the source distribution by raising each row count to `exponent`.

    Weights are integers of at least 1 that sum to about `frame`, whose default preserves the shares
    to double precision. A small source is capped at `max_boost` times its original share of the
    frame, so that it does not end the mixture early.
    """
    counts = materialize_parquet(docs.groupBy(F.col(source).alias("source")).count())
    row_count = F.col("count")
    tempered = F.pow("count", exponent)
    # Sum as decimals, because floating-point addition is order-dependent.
    total = counts.select(
        F.sum(tempered.cast("decimal(38, 15)")).cast("double")
    ).scalar()
    share = F.least(
        tempered / total,
        max_boost * row_count / counts.select(F.sum(row_count)).scalar(),
    )
    return counts.select(
        "source",
        F.greatest(F.round(share * frame).cast("bigint"), F.lit(1)).alias("weight"),
    )


def _get_weighted_sources(
    docs: DataFrame, weights: Mapping[str | None, int] | DataFrame, source: str
) -> DataFrame:
    """Return each non-empty `source` that has a positive `weight`, with its row `count`."""
    if isinstance(weights, Mapping):
        entries = (
            F.struct(F.lit(name).cast("string"), F.lit(float(weight)))
            for name, weight in weights.items()
        )
        weights_array = F.array(*entries).cast(
            "array<struct<source string, weight double>>"
        )
        weights = docs.sparkSession.range(1, numPartitions=1).select(
            F.inline(weights_array)
        )
    positive_weights = (
        weights.groupBy(F.col("source").alias("wanted"))
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    counts = docs.groupBy(F.col(source).alias("source")).count()
    sources = materialize_parquet(
        counts.join(positive_weights, F.expr("source <=> wanted"))
    )
    total, has_fractional = sources.selectExpr(
        "coalesce(sum(weight), 0)", "any(weight % 1 > 0)"
    ).first()
    if has_fractional or total > MAX_FRAME_SIZE:
        raise ValueError(
            f"Weights must be whole numbers that add up to at most {MAX_FRAME_SIZE}; these give {total}."
        )
    return sources.selectExpr("source", "CAST(weight AS bigint) AS weight", "count")


def _build_schedule(sources: DataFrame, block_rows: int, tolerance: float) -> DataFrame:
    """Build one schedule row per `source` and `block`, up to and including `last`, the source's first incomplete block."""
    sources = sources.selectExpr("source", "weight", f"count div {block_rows} AS last")
    totals = sources.selectExpr(
        "sum(weight)", "sum(last + 1)", "max((last + 1) / weight)"
    ).first()
    frame_size, num_blocks, num_frames = (total or 0 for total in totals)
    if num_frames * frame_size * block_rows >= 2**62:
        raise ValueError(
            "The weights are so uneven that positions in the stream would overflow 64 bits."
        )

    runs = sources.selectExpr(
        "*", f"explode(sequence(0L, last, {_BLOCKS_PER_RUN}L)) AS run"
    ).repartition("source", "run")
    blocks = runs.selectExpr(
        "*",
        f"explode(sequence(run, least(run + {_BLOCKS_PER_RUN - 1}, last))) AS block",
    ).drop("run")
    blocks_with_deadlines = blocks.selectExpr(
        "*",
        f"CAST(block AS decimal(19)) * {frame_size} div weight AS release",
        f"(CAST(block + 1 AS decimal(19)) * {frame_size} - 1) div weight + 1 AS deadline",
    )
    schedule = materialize_parquet(
        schedule_earliest_deadline_first(blocks_with_deadlines, num_blocks, "source")
    )
    cutoff_slot = _find_cutoff_slot(
        schedule.filter("block = last"),
        tolerance * frame_size,
        slots_per_bucket(schedule, num_blocks),
    )
    return schedule.withColumns(
        {
            "target_share": F.col("weight") / frame_size,
            "in_mixture": F.col("slot") < cutoff_slot,
        }
    )


def _find_cutoff_slot(
    last_blocks: DataFrame, max_exhausted_weight: float, bucket_size: int
) -> int:
    """Return the first `slot` in `last_blocks` where the total weight of exhausted sources exceeds `max_exhausted_weight`."""
    last_blocks = last_blocks.withColumn("piece", F.expr(f"slot div {bucket_size}"))

    def find_first_over_limit(
        df: DataFrame, order_col: str, prior_weight: int
    ) -> tuple[int, int]:
        grouped = df.groupBy(order_col).agg(F.sum("weight").alias("weight"))
        cumulative = grouped.withColumn(
            "spent", F.sum("weight").over(Window.orderBy(order_col)) + prior_weight
        )
        over_limit = cumulative.filter(F.col("spent") > max_exhausted_weight).orderBy(
            order_col
        )
        return over_limit.selectExpr(order_col, "spent - weight").first() or (0, 0)

    bucket, prior_weight = find_first_over_limit(last_blocks, "piece", 0)
    return find_first_over_limit(
        last_blocks.filter(F.col("piece") == bucket), "slot", prior_weight
    )[0]
