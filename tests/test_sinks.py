from __future__ import annotations

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tallyline.filesystem import Location
from tallyline.plans.finance.closing import STATEMENTS, commission_statements
from tallyline.plans.ledger.layers import master_layer
from tallyline.plans.quality.row_audits import UNCOUNTED_ROWS, raw_to_counted_bridge
from tallyline.sinks.json_document import write_document
from tallyline.sinks.publish import (
    append_once,
    complete_publishing,
    list_expired_versions,
    publishing,
)
from tallyline.sinks.stored_table import StoredTable
from tallyline.workspace import shared_folder
from tests.support import CATALOG, assert_same_rows, line, query, write_tables

SCHEMA = "key int, month string, value string, gone boolean"
FIRST_BATCH = [
    (1, "01", "a", False),
    (2, "02", "b", False),
    (3, None, "c", False),
    (4, "04", "d", False),
]
SECOND_BATCH = [
    (1, "01", "A", False),
    (2, "02", None, True),
    (5, None, "e", False),
    (6, "06", None, True),
]
EXPECTED_AFTER_UPSERTS = [
    (1, "01", "A"),
    (3, None, "c"),
    (4, "04", "d"),
    (5, None, "e"),
]


def upsert(spark, path, step, rows) -> StoredTable:
    """Merge rows into the table at the given path. Key 5 is known to be new, so it is only appended."""
    table = StoredTable(spark, str(path), "month")
    changes_df = spark.createDataFrame(rows, SCHEMA)
    table.merge(
        step,
        changes_df.filter("NOT gone").drop("gone"),
        changes_df.filter("key <> 5"),
        ["key"],
    )
    return table


@contextmanager
def stopping_after(monkeypatch, moves_allowed: int):
    original_move_to = Location.move_to
    remaining_moves = iter(range(moves_allowed))

    def move_or_raise(source, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_raise)
        yield


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    upsert(spark, tmp_path, "first", FIRST_BATCH)
    unaffected_files = sorted((tmp_path / "month=04").iterdir())
    upsert(spark, tmp_path, "second", SECOND_BATCH)
    table = upsert(spark, tmp_path, "first", FIRST_BATCH)
    assert_same_rows(table.read(), EXPECTED_AFTER_UPSERTS)
    assert table.changed_by("second") == {"01", "02", "06", None}
    assert sorted((tmp_path / "month=04").iterdir()) == unaffected_files


@pytest.mark.parametrize("moves_allowed", range(7))
def test_upsert_recovers_from_interruption_at_any_rename(
    spark, tmp_path, monkeypatch, moves_allowed
):
    upsert(spark, tmp_path, "first", FIRST_BATCH)
    with stopping_after(monkeypatch, moves_allowed):
        upsert(spark, tmp_path, "second", SECOND_BATCH)
    assert_same_rows(
        upsert(spark, tmp_path, "second", SECOND_BATCH).read(), EXPECTED_AFTER_UPSERTS
    )


def test_overwrite_archives_only_partitions_from_previous_runs(spark, tmp_path):
    def make_df(value_expr: str):
        return spark.range(0, 1, 1, 1).selectExpr(
            "'01' AS month", f"{value_expr} AS value"
        )

    StoredTable(spark, str(tmp_path), "month").write("earlier", make_df("0"))
    table = StoredTable(spark, str(tmp_path), "month")
    table.write("added", make_df("1"))
    for step in "234":
        table.write(step, make_df(step), replacing=["01"])
    with pytest.raises(Exception, match="on purpose"):
        table.write(
            "failing", make_df("int(raise_error('on purpose'))"), replacing=["01"]
        )

    (archived_version,) = (tmp_path / "_history").iterdir()
    assert_same_rows(
        spark.read.parquet(str(archived_version)).select("value"), [(0,), (1,)]
    )
    assert_same_rows(table.read(), [("01", 4)])
    assert not list((tmp_path / "_staging").iterdir())


def publish(spark, output_dir, content: str) -> None:
    with publishing(spark, str(output_dir)) as staging_dir:
        for name in "abc":
            Location(spark, f"{staging_dir}/{name}").write([content])


@pytest.mark.parametrize("moves_allowed", range(7))
def test_publishing_recovers_from_interruption_at_any_rename(
    spark, tmp_path, monkeypatch, moves_allowed
):
    publish(spark, tmp_path, "old")
    with stopping_after(monkeypatch, moves_allowed):
        publish(spark, tmp_path, "new")
    complete_publishing(spark, str(tmp_path))
    assert [(tmp_path / name).read_text() for name in "abc"] == [
        "new" if moves_allowed else "old"
    ] * 3


def test_versions_beyond_retention_limit_are_listed_as_expired(spark, tmp_path):
    for content in "1234":
        publish(spark, tmp_path, content)
    expired = list_expired_versions(spark, str(tmp_path), keep=1)
    assert [Location(spark, f"{version}/a").read_text() for version in expired] == [
        "2",
        "1",
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_once(spark.range(2), str(tmp_path), batch_id)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (0, 1), (1, 1)]
    )


def test_document_from_multiple_partitions_is_valid_json(spark, as_if_large, tmp_path):
    names = ['"quoted"', "two\r\nlines", "ไฟ 🌿", None, "]},", *map(str, range(50))]
    df = spark.createDataFrame(list(enumerate(names, 1)), "row_no int, name string")
    members = {
        "one": df.filter("row_no = 1"),
        "none": df.limit(0),
        "many": df.repartition(3),
    }
    write_document(members, str(tmp_path / "document.json"), objects=["one"])
    records = [{"name": name} for name in names]
    document = json.loads((tmp_path / "document.json").read_text("utf-8"))
    assert document == {"one": records[0], "none": [], "many": records}


def test_rerun_overwrites_layer_and_preserves_other_files(spark, tmp_path):
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("mine")
    for month in ("01", "02"):
        tables = write_tables(
            tmp_path / month, order_transaction=[line(1, created_at=f"2024-{month}-05")]
        )
        master_df = master_layer(spark, tables, str(output_dir))
    assert_same_rows(master_df.select("year_month"), [("2024-02",)])
    assert (output_dir / "notes.txt").read_text() == "mine"
    assert list(
        output_dir.glob("_history/*/master_order_item/year_month=2024-01/*.parquet")
    )


def test_statement_files_reconcile_with_totals_after_rerun(spark, odd_tables, tmp_path):
    old_dir = write_tables(
        tmp_path / "earlier",
        order_transaction=[line(1, channel_id="OLD")],
        product_catalog=CATALOG,
    )
    commission_statements(spark, old_dir, str(tmp_path))
    totals_df = commission_statements(spark, odd_tables, str(tmp_path))
    file_totals = query(
        odd_tables,
        f"""
        SELECT channel_id, year_month, count(DISTINCT ingest_seq), coalesce(sum(line_net_revenue::DOUBLE), 0)
        FROM read_csv('{tmp_path}/{STATEMENTS}/*/*/*.csv', all_varchar = true, allow_quoted_nulls = false,
            filename = true)
        GROUP BY channel_id, year_month, parse_dirpath(filename)
        """,
    )
    assert_same_rows(
        totals_df.select("channel_id", "year_month", "line_count", "payout"),
        file_totals,
    )


def test_uncounted_rows_are_quarantined_unchanged(spark, odd_tables, tmp_path):
    bridge_df = raw_to_counted_bridge(spark, odd_tables, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / UNCOUNTED_ROWS))
    uncounted_rows = query(
        odd_tables, "FROM order_transaction ANTI JOIN counted_lines USING (ingest_seq)"
    )
    assert_same_rows(quarantine_df.drop("outcome"), uncounted_rows)
    reported_counts_df = (
        bridge_df.filter("outcome NOT LIKE 'counted%'")
        .groupBy("outcome")
        .sum("row_count")
    )
    assert_same_rows(
        quarantine_df.groupBy("outcome").count(), reported_counts_df.collect()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
