from __future__ import annotations

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest

from tallyline.llm.jobs import source_mixture
from tallyline.llm.mixing import (
    MAX_FRAME_SIZE,
    mix_sources,
    select_mixture,
    compute_tempered_weights,
)
from tests.llm.support import add_extra_columns

# With these weights, sorting by deadline alone would put "web" more than one block ahead of its target share.
WEIGHTS = {None: 1, "books": 1, "code": 2, "news": 1, "web": 12}


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    ).coalesce(2)


def earliest_deadline_first(num_slots: int) -> list[str | None]:
    shares = {
        source: Fraction(weight, sum(WEIGHTS.values()))
        for source, weight in WEIGHTS.items()
    }
    schedule = []
    for slot in range(num_slots):
        released = [
            source
            for source in shares
            if math.floor(schedule.count(source) / shares[source]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (schedule.count(source) + 1) / shares[source]
                ),
            )
        )
    return schedule


@pytest.mark.parametrize("block_rows", [1, 3])
def test_mixture_matches_edf_schedule_within_one_block_of_target_shares(
    spark, block_rows
):
    docs = make_corpus(
        spark,
        {None: 25, "books": 20, "code": 90, "news": 40, "web": 400, "unlisted": 3},
    )
    rows = mix_sources(docs, WEIGHTS | {"absent": 5}, block_rows=block_rows).collect()
    mixture = sorted(
        (row for row in rows if row.in_mixture), key=lambda row: row.position
    )
    assert len(rows) == 578
    assert [row.position for row in mixture] == list(range(len(mixture)))
    assert all(
        row.release <= row.slot < row.deadline
        for row in rows
        if row.source != "unlisted"
    )
    assert {
        (row.position, row.in_mixture) for row in rows if row.source == "unlisted"
    } == {(None, False)}

    schedule = [row.source for row in mixture[::block_rows]]
    assert [*schedule, "books"] == earliest_deadline_first(len(schedule) + 1)
    assert schedule.count("books") == 20 // block_rows
    for length in range(len(schedule)):
        counts = Counter(schedule[:length])
        assert all(
            abs(counts[source] - Fraction(length * weight, 17)) < 1
            for source, weight in WEIGHTS.items()
        )


def test_mixture_continues_when_exhausted_source_is_within_tolerance(spark):
    docs = make_corpus(spark, {"web": 300, "rare": 1})
    weights = {"web": 49, "rare": 1}
    assert select_mixture(docs, weights).count() < 100
    assert select_mixture(docs, weights, tolerance=0.02).count() == 301


def test_edge_case_rows_preserve_columns_and_order_across_partitionings(spark):
    rows = [
        (doc_id, source, text)
        for doc_id in (None, 1, 1)
        for source in (None, "web")
        for text in (None, "x" * 10**5)
    ]
    docs = add_extra_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string"),
        "slot",
        "position",
    )
    first, second = (
        select_mixture(docs.repartition(num_partitions), {None: 1, "web": 1}).collect()
        for num_partitions in (1, 3)
    )
    assert first == second
    assert [(row.source, row.position) for row in first] == [
        (None, "clutter"),
        ("web", "clutter"),
    ] * 6


def test_tempered_weights_upweight_small_sources_up_to_cap(spark):
    weights = compute_tempered_weights(
        make_corpus(spark, {"a": 900, "b": 400, None: 4}), frame=520
    )
    assert dict(weights.collect()) == {"a": 300, "b": 200, None: 3}


def test_default_matches_tempered_weights_without_rare_sources(spark):
    docs = add_extra_columns(make_corpus(spark, {"a": 90, "b": 40, None: 4}), "_lane")
    default_df = mix_sources(docs)
    weighted_df = mix_sources(docs, compute_tempered_weights(docs))
    assert (
        default_df.orderBy("position").collect()
        == weighted_df.orderBy("position").collect()
    )


def count_long_tail_samples(spark, num_rare_sources: int) -> Counter:
    source_expr = "CASE WHEN id < 40000 THEN 'web' WHEN id >= 50000 THEN concat('rare', id) END AS source"
    docs = spark.range(50_000 + num_rare_sources).selectExpr(
        "id AS doc_id", source_expr
    )
    return Counter(
        row.source and row.source[:4]
        for row in select_mixture(docs, tolerance=0.01).collect()
    )


def test_low_weight_long_tail_does_not_truncate_mixture(spark):
    assert count_long_tail_samples(spark, 50) == {
        None: 10_000,
        "web": pytest.approx(20_000, abs=2),
        "rare": 50,
    }


def test_long_tail_weight_equals_sum_of_source_weights(spark):
    web_weight = 200 / 22_800
    null_weight = 100 / 22_800
    rare_weight = 2 / 72_500
    # The mixture runs for one full round of the rare sources, then continues until
    # sources totalling 1% of the weight have missed their slot in the second round.
    rounds = 1 + 0.01 * (web_weight + null_weight + 22_500 * rare_weight) / (
        22_500 * rare_weight
    )
    counts = count_long_tail_samples(spark, 22_500)
    assert counts["rare"] == 22_500
    assert [counts["web"], counts[None]] == pytest.approx(
        [rounds * web_weight / rare_weight, rounds * null_weight / rare_weight], abs=1
    )


def test_many_small_sources_keep_target_shares_under_skew(spark):
    sizes = {"hot": 4900} | {f"host{i}": 4 for i in range(2500)}
    rows = mix_sources(make_corpus(spark, sizes)).collect()
    assert Counter(row.source for row in rows if row.in_mixture) == sizes | {
        "hot": pytest.approx(140, abs=1)
    }
    assert all(
        row.target_share == pytest.approx(sizes[row.source] ** 0.5 / 5070)
        for row in rows
    )
    assert all(
        row.release == pytest.approx(row.block / row.target_share - 0.5, abs=0.501)
        for row in rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_many_similar_sized_sources_keep_target_shares(spark):
    sizes = {f"large{i}": 51 for i in range(333)} | {
        f"small{i}": 49 for i in range(334)
    }
    counts = Counter(
        row.source
        for row in select_mixture(make_corpus(spark, sizes), tolerance=0.01).collect()
    )
    scale = counts.total() / sum(size**0.5 for size in sizes.values())
    assert all(
        counts[source] >= 49 and abs(counts[source] - scale * size**0.5) < 1
        for source, size in sizes.items()
    )


def test_uneven_shares_match_sequential_edf_schedule(spark):
    sizes = {"hot": 3000} | {f"host{i}": 20 + i % 37 for i in range(150)}
    rows = mix_sources(make_corpus(spark, sizes)).collect()
    sqrt_size_sum = sum(size**0.5 for size in sizes.values())
    shares = {
        source: min(size**0.5 / sqrt_size_sum, 2 * size / len(rows))
        for source, size in sizes.items()
    }
    assert all(
        row.target_share
        == pytest.approx(shares[row.source] / sum(shares.values()), rel=1e-9)
        for row in rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    weights = dict(compute_tempered_weights(make_corpus(spark, sizes)).collect())
    periods = {
        source: Fraction(sum(weights.values()), weight)
        for source, weight in weights.items()
    }
    blocks = [
        (source, block) for source, size in sizes.items() for block in range(size + 1)
    ]
    pending = sorted(
        (
            (math.floor(block * periods[source]), source, block)
            for source, block in blocks
        ),
        reverse=True,
    )
    ready_queue, expected_slots, slot = [], {}, 0
    while pending or ready_queue:
        while pending and pending[-1][0] <= slot:
            _, source, block = pending.pop()
            heapq.heappush(
                ready_queue, (math.ceil((block + 1) * periods[source]), source, block)
            )
        if ready_queue:
            expected_slots[heapq.heappop(ready_queue)[1:]] = slot
        slot += 1
    assert len(rows) == sum(sizes.values())
    assert [row.slot for row in rows] == [
        expected_slots[row.source, row.block] for row in rows
    ]


def test_rejects_weights_that_overflow_positions(spark):
    with pytest.raises(ValueError, match="overflow"):
        mix_sources(
            make_corpus(spark, {"web": 1, "rare": 2000}),
            {"web": MAX_FRAME_SIZE - 1, "rare": 1},
        )


def test_empty_input(spark):
    docs = make_corpus(spark, {})
    assert (
        mix_sources(docs, compute_tempered_weights(docs)).collect()
        == mix_sources(docs).collect()
        == []
    )


@pytest.mark.parametrize("weight", [0.5, MAX_FRAME_SIZE + 1])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(make_corpus(spark, {"web": 1}), {"web": weight})


def test_source_mixture_job_runs_without_python_udfs(spark, small_tables):
    mixed_df = source_mixture(spark, small_tables)
    assert sorted(row.position for row in mixed_df.collect()) == list(range(200))
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "NestedLoop", "Cartesian")
        if node in plan
    ]
