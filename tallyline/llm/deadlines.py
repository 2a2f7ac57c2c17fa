"""Earliest-deadline-first scheduling of single-slot blocks, without iterating over the slots.

The set of slots filled by the highest-priority blocks is independent of their relative order and of
all other blocks: a slot is filled whenever one of them is queued, which cumulative sums can determine.
The blocks are therefore split into priority bands, each band is assigned its slots, and the bands are
split recursively until each has one block and one slot. The result is identical to sequential scheduling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.ordering import with_group_rank, get_bucket_bits
from tallyline.workspace import delete_materialized, materialize_parquet

# Each step splits a band into 2 ** _STEP_BITS sub-bands. Does not affect results.
_STEP_BITS = 3
_SPLIT_POINTS = range(2**_STEP_BITS - 1)

# Bands of more than 2 ** _TASK_BITS blocks are distributed across tasks. Does not affect results.
_TASK_BITS = 4 * _STEP_BITS

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def slots_per_bucket(blocks: DataFrame, num_blocks: int) -> int:
    """Return the number of consecutive slots per sort bucket for `num_blocks` blocks. Does not affect results."""
    return (num_blocks >> get_bucket_bits(blocks)) + 1


def schedule_earliest_deadline_first(
    blocks: DataFrame, max_blocks: int, tiebreaker_col: str
) -> DataFrame:
    """Add a `slot` column to `blocks`, which has `release` and `deadline` columns and at most `max_blocks` rows.

    Each slot is assigned the released block with the earliest deadline, or stays idle if there is none.
    Ties are broken by `tiebreaker_col`, which must be unique among blocks with the same deadline.
    """
    bucket_size = slots_per_bucket(blocks, max_blocks)
    sort_keys = [F.col("deadline"), F.col(tiebreaker_col)]
    # Materialize first, or the planner would estimate generated blocks at the size of their source and broadcast them.
    ranked = with_group_rank(
        materialize_parquet(blocks),
        F.lit(0),
        F.expr(f"deadline div {bucket_size}"),
        sort_keys,
        "urgency",
    )
    ranked = materialize_parquet(ranked.withColumn("urgency", F.col("urgency.rank")))

    # An event is a release or a slot. A slot's `urgency` is refined to match its block's, most significant bits first.
    releases = ranked.selectExpr("release AS time", "false AS is_slot", "urgency")
    events = releases.union(
        _find_occupied_slots(releases, bucket_size).selectExpr("slot", "true", "0L")
    )
    band_bits = range(_STEP_BITS, max_blocks.bit_length() + _STEP_BITS, _STEP_BITS)[
        ::-1
    ]
    for bits in (bits for bits in band_bits if bits > _TASK_BITS):
        events, previous_events = (
            materialize_parquet(_split_bands(events, bits, bucket_size)),
            events,
        )
        delete_materialized(previous_events)
    events = events.withColumn(
        "piece", F.shiftright("urgency", _TASK_BITS)
    ).repartition("piece")
    for bits in (bits for bits in band_bits if bits <= _TASK_BITS):
        events = _split_bands(events, bits)
    slots = events.filter("is_slot").selectExpr("urgency", "time AS slot")
    return ranked.join(slots, "urgency").drop("urgency")


def _find_occupied_slots(releases: DataFrame, bucket_size: int) -> DataFrame:
    """Return each non-idle `slot`, found by scheduling the blocks in release (FIFO) order."""
    window_spec = "PARTITION BY piece ORDER BY time, urgency"
    queued = releases.withColumn("piece", F.expr(f"time div {bucket_size}"))
    queued = queued.withColumn("turn", F.expr(f"row_number() OVER ({window_spec}) - 1"))
    bucket_offsets = (
        queued.groupBy("piece")
        .agg(F.expr("count(*) AS size"), F.expr("max(time - turn) AS lead"))
        .selectExpr(
            "*", f"sum(size) OVER (ORDER BY piece {_CUMULATIVE_FRAME}) - size AS served"
        )
        .selectExpr(
            "piece",
            f"served + max(lead - served) OVER (ORDER BY piece {_PRECEDING_FRAME}) AS free_from",
        )
    )
    slot_expr = f"turn + greatest(free_from, max(time - turn) OVER ({window_spec} {_CUMULATIVE_FRAME})) AS slot"
    return queued.join(bucket_offsets, "piece").selectExpr(slot_expr)


def _split_bands(
    events: DataFrame, band_bits: int, bucket_size: int | None = None
) -> DataFrame:
    """Assign the slots of each band of 2 ** `band_bits` blocks to its sub-bands.

    If `bucket_size` is given, each band is partitioned into buckets of that many slots.

    For each split point, the balance is the running count of released blocks before the split, minus
    the running count of slots. If it reaches a new minimum at a slot, none of those blocks is queued,
    so the slot belongs to a sub-band after the split.
    """
    sub_band_bits = band_bits - _STEP_BITS
    delta_exprs = [
        f"IF(is_slot, -1, IF(shiftright(urgency, {sub_band_bits}) % {2**_STEP_BITS} <= {split}, 1, 0))"
        for split in _SPLIT_POINTS
    ]
    window_spec = "PARTITION BY piece, band ORDER BY time, is_slot, urgency"
    events = events.withColumn("band", F.shiftright("urgency", band_bits))
    if bucket_size:
        events = events.withColumn("piece", F.expr(f"time div {bucket_size}"))
    balance_exprs = (
        f"sum({delta_exprs[split]}) OVER ({window_spec} {_CUMULATIVE_FRAME}) AS balance{split}"
        for split in _SPLIT_POINTS
    )
    events = events.selectExpr("*", *balance_exprs)
    if bucket_size:
        events = events.join(_waiting(events, delta_exprs), ["piece", "band"])

    initial_mins = [
        f"-waiting{split}" if bucket_size else "0" for split in _SPLIT_POINTS
    ]
    running_mins = [
        f"least({initial_mins[split]}, min(balance{split}) OVER ({window_spec} {_PRECEDING_FRAME}))"
        for split in _SPLIT_POINTS
    ]
    sub_band_expr = " + ".join(
        f"IF(balance{split} < {running_mins[split]}, 1L, 0L)" for split in _SPLIT_POINTS
    )
    return events.selectExpr(
        "time",
        "is_slot",
        f"urgency + shiftleft({sub_band_expr}, {sub_band_bits}) AS urgency",
        "piece",
    )


def _waiting(events: DataFrame, delta_exprs: list[str]) -> DataFrame:
    """Return the backlog of blocks before each split point at the start of each bucket (`piece`) of a `band`."""
    over_preceding = f"OVER (PARTITION BY band ORDER BY piece {_PRECEDING_FRAME})"
    bucket_stats = events.groupBy("piece", "band").agg(
        *(
            F.expr(f"sum({delta_exprs[split]}) AS change{split}")
            for split in _SPLIT_POINTS
        ),
        *(F.expr(f"min(balance{split}) AS low{split}") for split in _SPLIT_POINTS),
    )
    opening_balances = bucket_stats.selectExpr(
        "*",
        *(
            f"coalesce(sum(change{split}) {over_preceding}, 0) AS start{split}"
            for split in _SPLIT_POINTS
        ),
    )
    backlog_exprs = (
        f"start{split} - least(0, min(start{split} + low{split}) {over_preceding}) AS waiting{split}"
        for split in _SPLIT_POINTS
    )
    return opening_balances.selectExpr("piece", "band", *backlog_exprs)
