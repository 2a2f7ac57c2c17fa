"""Tests for the query plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyline.jobs import all_jobs
from tallyline.operators.lookup import HotKeyStats
from tallyline.plans.incremental.master import MasterStore
from tallyline.plans.ledger.shop import Shop
from tallyline.plans.returns import impact
from tallyline.session import overriding
from tallyline.sources.tables import read_export
from tests.support import CATALOG, line, make_redemption, write_tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write in a test, with adaptive query execution disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with overriding(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        yield plans


@pytest.mark.parametrize(
    "job",
    "master_layer data_quality_summary data_quality_alerts data_quality_drift voucher_spend append_reversals".split(),
)
def test_lines_are_deduplicated_in_one_shuffle(spark, small_tables, written_plans, job):
    plan = get_executed_plan(all_jobs()[job](spark, small_tables))
    assert (
        len(
            re.findall(
                r"WindowGroupLimit \[order_item_id.*Partial",
                "\n".join([*written_plans, plan]),
            )
        )
        == 1
    )


def test_shop_scans_for_hot_keys_once(spark, as_if_large, small_tables, monkeypatch):
    scans, original_sketch = [], HotKeyStats._sketch
    monkeypatch.setattr(
        HotKeyStats,
        "_sketch",
        lambda stats, keys: scans.append(original_sketch(stats, keys)),
    )
    plan = get_executed_plan(Shop.from_parquet(spark, small_tables).ledger)
    assert (
        len(scans)
        == len(re.findall(r"FileScan parquet \[[^]]*order_item_id", plan))
        == 1
    )


def test_small_merge_prunes_scans_and_does_not_shuffle_history(
    spark, tmp_path, written_plans
):
    history = [line(month, created_at=f"2023-{month:02}-05") for month in range(1, 13)]
    store = MasterStore(spark, str(tmp_path / "store"))
    store.merge(
        "history",
        Shop.from_parquet(
            spark, write_tables(tmp_path / "history", order_transaction=history)
        ),
    )
    written_plans.clear()
    batch_dir = write_tables(
        tmp_path / "day",
        order_transaction=[line(20)],
        voucher_usage=[make_redemption(1, "O3")],
    )
    store.merge("day", Shop.from_parquet(spark, batch_dir))

    scans = []
    for plan in written_plans:
        nodes = plan.splitlines()
        scans += [
            (node, nodes[index - 3 : index])
            for index, node in enumerate(nodes)
            if "/stored_master]" in node
        ]
    wide_scans = [
        scan for scan, _ in scans if "line_gmv" in scan.partition("ReadSchema")[2]
    ]
    assert len(wide_scans) == 1 and re.search(
        r"PartitionFilters: \[[^]]*2023-03", wide_scans[0]
    )
    narrow_scan_parents = [
        "".join(parents) for scan, parents in scans if scan not in wide_scans
    ]
    assert len(narrow_scan_parents) == 2
    assert all(
        "LeftSemi, BuildRight" in ops and "Exchange hashpartitioning" not in ops
        for ops in narrow_scan_parents
    )


def test_bulk_order_with_one_reversal_does_not_skew_partitions(
    spark, as_if_large, tmp_path, monkeypatch
):
    bulk_lines = [line(seq, order_id="BULK") for seq in range(5000)] + [
        line(-1, order_id="BULK", status="reversal")
    ]
    other_lines = [
        line(seq, customer_id=f"U{seq}", sku=f"S{seq}", status="reversal")
        for seq in range(5000, 6000)
    ]
    tables = write_tables(
        tmp_path, order_transaction=bulk_lines + other_lines, product_catalog=CATALOG
    )
    sizes, original_trace = [], impact.trace_reversals

    def capture_partition_sizes(df):
        sizes.extend(
            size
            for _, size in df.groupBy(F.spark_partition_id())
            .agg(F.count("is_ghost_sku"))
            .collect()
        )
        return original_trace(df)

    monkeypatch.setattr(impact, "trace_reversals", capture_partition_sizes)
    with overriding(spark, {"spark.sql.shuffle.partitions": "16"}):
        impact.returns_by_sale_month(spark, tables)
    assert max(sizes) < sum(sizes) / 4


def test_csv_header_detection_avoids_sort_aggregate(spark, tmp_path, written_plans):
    (tmp_path / "exclusion_list.csv").write_text("\ncustomer_id,reason\nU1,staff\n")
    assert read_export(spark, str(tmp_path), "exclusion_list").count() == 1
    [blocks_plan] = [plan for plan in written_plans if "last_row" in plan]
    assert "SortAggregate" not in blocks_plan
