"""Tests for shuffle and output sizes when input tables are treated as large. All test data is synthetic."""

from __future__ import annotations

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from tallyline.jobs import all_jobs
from tallyline.operators import sieve, sizes
from tallyline.operators.digests import content_digest
from tallyline.operators.firsts import deduplicate_keep_first
from tallyline.operators.lookup import sparse_lookup
from tallyline.plans.models import recommendations
from tallyline.session import STATE_SETTINGS, overriding
from tallyline.sinks import csv_files
from tallyline.sinks.stored_table import read_stored, write_partitioned
from tallyline.sources.csv_files import read_csv
from tallyline.sources.schemas import exported_schema
from tallyline.streaming import replay
from tallyline.streaming.lines import start_deduplicating
from tallyline.streaming.plumbing import read_parquet_stream
from tests.support import (
    CATALOG,
    CHANNELS,
    assert_matches_definition,
    assert_same_rows,
    line,
    query,
    make_redemption,
    collect_rows,
    write_tables,
)

LINES, PADDING = 600, 8000

JOBS_WITHOUT_LINE_SHUFFLE = [
    "clean_layer",
    "duplicate_conflicts",
    "master_incremental_merge",
    "exclusion_backfill",
    "next_product_recommendations",
    "reports_from_stored_master",
    "master_layer",
    "consolidate_uploaded_orders",
    "anchor_product_rank",
    "report_lineage",
    "raw_to_counted_bridge",
    "stream_clean_lines",
    "stream_open_returns",
    "stream_orphan_vouchers",
    "stream_quality_counters",
    "monthly_report_upsert",
    "measure_cube",
    "stream_daily_channel_totals",
    "append_reversals",
    "dedupe_order_lines",
]


@pytest.fixture(scope="module")
def padded_tables(tmp_path_factory) -> str:
    """Write tables with timestamps padded by ignored random text, so full-row shuffles are detectable by size."""
    rng = random.Random(3)
    lines = [
        line(
            seq,
            exported_on=date(2024, 1 + seq // 50, 6),
            order_item_id=(
                None if seq % 200 == 7 else f"L{seq // 2 if seq % 60 == 0 else seq}"
            ),
            order_id=None if seq % 150 == 9 else f"O{seq // 3}",
            created_at=f"05/{1 + seq // 50:02}/2024 10:00 {rng.randbytes(PADDING // 2).hex()}",
            customer_id=f"U{seq % 70}",
            sku=rng.choice(["A", "A", "B", "B", "ghost", None]),
            status=rng.choice(["delivered"] * 9 + ["canceled", "returned", "reversal"]),
        )
        for seq in range(LINES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("padded"),
        order_transaction=lines,
        product_catalog=CATALOG,
        channel_master=CHANNELS,
        exclusion_list=[{"customer_id": "U3"}],
        voucher_usage=[
            {**make_redemption(n, f"O{n * 23}"), "exported_on": date(2024, 9 - n, 6)}
            for n in range(9)
        ],
    )


@pytest.fixture
def as_if_bulky(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def one_split(spark, tmp_path):
    """Yield a directory with one ~50 MB file that is read as a single input split and has 500 duplicate keys."""
    padding_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)), '') AS padding"
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS ingest_seq", "id % 49500 AS key", padding_expr
    )
    path = str(tmp_path / "rows")
    df.write.option("parquet.block.size", 1 << 20).parquet(path, compression="none")
    with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield path


@pytest.fixture
def shuffles(spark):
    """Return a function that measures the test's shuffle bytes so far as a multiple of the total padding size."""

    def list_shuffle_files() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.local.dir")).glob("blockmgr-*/*/shuffle_*.data")
        )

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files)) / (
        LINES * PADDING
    )


@pytest.mark.parametrize("most_words", [1, 1024])
def test_deduplication_and_lookup_are_exact_with_saturated_bloom_filter(
    spark, as_if_bulky, monkeypatch, most_words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(2000).selectExpr(
        "id % 1990 AS ingest_seq", "nullif(id % 1990 % 1800, 5) AS key"
    )
    deduplicated_df = deduplicate_keep_first(df, "key").select("key", "ingest_seq")
    assert_same_rows(deduplicated_df, collect_rows(df.groupBy("key").min("ingest_seq")))
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    expected_df = df.selectExpr("*", "IF(key % 7 = 0, -key, NULL)")
    assert_same_rows(sparse_lookup(df, lookup_df, "key"), collect_rows(expected_df))


def test_large_refresh_gzips_layers_and_shuffles_only_the_export(
    spark, padded_tables, as_if_bulky, shuffles, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "SPREADSHEET_ROWS", 100)
    totals = {
        name: metrics
        for name, *metrics in collect_rows(
            all_jobs()["run_reporting"](spark, padded_tables, str(tmp_path))
        )
    }
    assert shuffles() < 1.4
    expected = query(padded_tables, "SELECT count(*), sum(line_gmv) FROM master_layer")
    for layer in ("clean_order_item", "master_order_item"):
        assert_same_rows([tuple(totals[layer])], expected)
        assert {part.suffix for part in (tmp_path / layer).glob("part-*")} == {".gz"}
    assert {part.suffix for part in tmp_path.glob("out_*/part-*")} == {".csv"}


def test_small_table_is_broadcast_only_within_memory_budget(spark, as_if_bulky):
    assert sizes.fits_memory(spark.range(1000).selectExpr("id", "string(id) AS name"))
    assert not sizes.fits_memory(
        spark.range(10**6).selectExpr("id", "repeat('x', 1000) AS name")
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not sizes.fits_memory(spark.range(1))


def test_array_and_row_based_recommendations_match(spark, monkeypatch):
    rng = random.Random(5)
    purchases = {
        (f"U{n}", f"S{n % 5 * 9 + rng.randrange(14)}")
        for n in range(300)
        for _ in range(1 + n % 17)
    }
    purchases_df = spark.createDataFrame(
        sorted(purchases), "customer_id string, sku string"
    )
    array_based_rows = collect_rows(recommendations.recommend(purchases_df))
    assert len(array_based_rows) == 1500
    monkeypatch.setattr(recommendations, "_SHORT_HISTORY", 1)
    assert_same_rows(recommendations.recommend(purchases_df), array_based_rows)


def test_large_master_layer_matches_definition_on_edge_cases(
    spark, odd_tables, as_if_bulky
):
    assert_matches_definition(
        all_jobs()["master_layer"](spark, odd_tables), "master_layer", odd_tables
    )


def test_state_partitions_scale_with_replayed_table_size(
    spark, padded_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_BYTES_PER_STATE_PARTITION", LINES * PADDING // 50)
    target = replay.Replay(
        spark, padded_tables, str(tmp_path), "order_transaction"
    ).target("lines")
    assert target.max_state_partitions >= 40


def test_large_inputs_are_gzipped_and_load_identically(
    spark, odd_tables, tmp_path, monkeypatch
):
    load_raw_inputs = all_jobs()["load_raw_inputs"]
    uncompressed_rows = collect_rows(load_raw_inputs(spark, odd_tables))
    monkeypatch.setattr(csv_files, "SPREADSHEET_ROWS", 100)
    assert_same_rows(
        load_raw_inputs(spark, odd_tables, str(tmp_path)), uncompressed_rows
    )
    assert {
        part.suffix for part in (tmp_path / "raw_order_transaction.csv").glob("part-*")
    } == {".gz"}


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    traffic = [{"date": date(2024, 1, 1), "channel_id": "MKT", "visitors": 1}]
    tables_dir = write_tables(tmp_path / "tables", traffic_funnel=traffic)
    output_dir = tmp_path / "output"
    with overriding(spark, STATE_SETTINGS):
        for config_key in STATE_SETTINGS:
            spark.conf.unset(config_key)
        all_jobs()["stream_channel_funnel"](spark, tables_dir, str(output_dir))
    assert (
        "RocksDBStateStoreProvider"
        in (output_dir / "weekly_funnel/progress/offsets/0").read_text()
    )


def test_large_layer_encodes_repeated_decimals_compactly(spark, as_if_bulky, tmp_path):
    amount_expr = "CAST(pmod(xxhash64(pmod(xxhash64(id), 5000)), 1000000000000) / 1000000 AS decimal(38, 10)) AS amount"
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "'2024-01' AS year_month", amount_expr
    )
    write_partitioned(df, str(tmp_path / "layer"), "year_month")
    assert content_digest(
        read_stored(spark, str(tmp_path / "layer"))
    ) == content_digest(df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 200_000 < 3.5
    )


def test_large_batch_row_numbers_are_not_broadcast(spark, padded_tables, tmp_path):
    replayer = replay.Replay(spark, padded_tables, str(tmp_path), "order_transaction")
    join_strategies = set()

    def record_joins(batch):
        join_strategies.update(
            re.findall(
                r"(\w+Join) .*LeftAnti",
                batch.kept._jdf.queryExecution().executedPlan().toString(),
            )
        )

    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        replayer.run(
            lambda: start_deduplicating(
                replayer.stream("order_transaction"),
                replayer.target("lines"),
                record_joins,
            )
        )
    assert join_strategies == {"SortMergeJoin"}


def test_replay_batch_size_is_capped_by_state_partition_capacity(
    spark, padded_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_BYTES_PER_STATE_PARTITION", LINES * PADDING // 50)
    stub_query = SimpleNamespace(awaitTermination=lambda: None)
    replay.Replay(spark, padded_tables, str(tmp_path), "order_transaction").run(
        lambda: stub_query
    )
    landing_dir = tmp_path / "deliveries/order_transaction/landed"
    assert len(list(landing_dir.iterdir())) >= 10
    assert (
        spark.read.parquet(str(landing_dir), recursiveFileLookup=True).count() == LINES
    )


@pytest.mark.parametrize(("split", "most_rows"), [("128m", 18_000), ("4m", 6000)])
def test_stream_input_partition_size_is_bounded(
    spark, empty_tables, one_split, tmp_path, split, most_rows
):
    replayer = replay.Replay(
        spark, empty_tables, str(tmp_path / "replay"), "order_transaction"
    )
    rows_per_task = []
    stream_df = read_parquet_stream(
        spark, one_split, spark.read.parquet(one_split).schema
    ).selectExpr("spark_partition_id() AS n")

    def record_row_counts(batch_df, _):
        rows_per_task.extend(
            row_count for _, row_count in batch_df.groupBy("n").count().collect()
        )

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": split}):
        replayer.run(
            lambda: replayer.target("tasks").start(stream_df, record_row_counts)
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split
    assert sum(rows_per_task) == 50_000 and max(rows_per_task) < most_rows


def test_read_csv_shuffles_only_multiline_records(
    spark, as_if_bulky, shuffles, tmp_path
):
    rng = random.Random(9)
    records = [
        (f"U{n}", rng.randbytes(PADDING // 2).hex() + "\nmore" * (n % 50 == 0))
        for n in range(LINES)
    ]
    (tmp_path / "list.csv").write_text(
        "customer_id,reason\n" + "".join(f'{key},"{text}"\n' for key, text in records)
    )
    loaded_df = read_csv(spark, str(tmp_path), exported_schema("exclusion_list"))
    assert shuffles() < 0.4
    assert [row[1:] for row in sorted(collect_rows(loaded_df))] == records


def test_shuffle_partitions_scale_with_file_size_but_not_estimated_size(
    spark, one_split
):
    config_key = "spark.sql.shuffle.partitions"
    parquet_df = spark.read.parquet(one_split)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), parquet_df.schema
    )
    with overriding(spark, {config_key: "2"}):
        for df, expected in ((parquet_df, "3"), (unknown_size_df, "2")):
            with sizes.small_tasks_for(df):
                assert spark.conf.get(config_key) == expected
            assert spark.conf.get(config_key) == "2"


def test_duplicate_detection_task_size_is_bounded(spark, one_split):
    df = spark.read.parquet(one_split)
    tracker = spark.sparkContext.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        deduplicated_df = deduplicate_keep_first(df, "key")
    count_job = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - existing_job_ids)
    )
    assert [
        tracker.getStageInfo(stage_id).numTasks for stage_id in count_job.stageIds
    ] == [4, 3]
    assert collect_rows(deduplicated_df.selectExpr("count(*)", "max(ingest_seq)")) == [
        (49_500, 49_499)
    ]
