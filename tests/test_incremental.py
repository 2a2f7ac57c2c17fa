from __future__ import annotations

from datetime import date

import pytest

from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.incremental.master import MasterStore, master_incremental_merge
from tallyline.plans.incremental.monthly import MonthlyStore, monthly_report_upsert
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.stored_table import StoredTable
from tallyline.sources.csv_files import InputError
from tests.support import (
    CATALOG,
    CHANNELS,
    assert_matches_definition,
    line,
    make_redemption,
    write_tables,
)

# Order lines and redemptions, batch by batch.
BATCHES = [
    (
        [
            line(10),
            line(11, created_at="2023-11-05"),
            line(12, status="canceled"),
            line(13, order_id="O12", created_at="junk"),
            line(14, order_item_id=None),
            line(15, created_at="2024-03-01", status="reversal", quantity=-1),
            line(16, created_at="2023-09-09"),
            line(17, created_at="2023-08-08"),
        ],
        [
            make_redemption(10, "O10"),
            make_redemption(11, "O12"),
            make_redemption(12, "O21"),
        ],
    ),
    # A cancellation takes a voucher away, an early redemption finds its order, and a late one arrives.
    (
        [
            line(20, order_id="O10", status="canceled"),
            line(21),
            line(22, order_item_id=None),
            line(23, order_id="O14"),
        ],
        [make_redemption(20, "O11"), make_redemption(21, "O21")],
    ),
    # Rows from earlier in file order undo a cancellation, empty a month and change a voucher.
    (
        [
            line(1, order_item_id="L12"),
            line(2, order_item_id="L16", created_at="2024-03-09"),
            line(30, order_item_id="L10"),
        ],
        [make_redemption(1, "O21")],
    ),
]


def write_shop_from_batches(folder, batches, **tables) -> str:
    return write_tables(
        folder,
        order_transaction=[row for lines, _ in batches for row in lines],
        voucher_usage=[row for _, redemptions in batches for row in redemptions],
        product_catalog=CATALOG,
        channel_master=CHANNELS,
        **tables,
    )


def test_stores_equal_a_rebuild_after_every_batch_and_ignore_replays(spark, tmp_path):
    master = MasterStore(spark, str(tmp_path / "master"))
    monthly = MonthlyStore(spark, str(tmp_path / "monthly"))
    for number, batch in enumerate([*BATCHES, BATCHES[1]]):
        arriving = Shop.from_parquet(
            spark, write_shop_from_batches(tmp_path / f"batch-{number}", [batch])
        )
        master.merge(f"batch-{number}", arriving)
        monthly.merge(f"batch-{number}", arriving)
        so_far = write_shop_from_batches(
            tmp_path / f"so-far-{number}", BATCHES[: number + 1]
        )
        assert_matches_definition(
            cast_decimals_to_double(master.table.read()), "master_layer", so_far
        )
        assert_matches_definition(
            cast_decimals_to_double(monthly.report.read()), "monthly_trend", so_far
        )
    assert master.table.changed_by("batch-1") == {"2023-11", "2024-01"}
    assert monthly.report.changed_by("batch-1") == {"2024-01"}
    assert (
        master.table.changed_by("batch-3")
        == monthly.report.changed_by("batch-3")
        == set()
    )


@pytest.mark.parametrize(
    ("job", "steps_allowed"),
    [(master_incremental_merge, 1), (monthly_report_upsert, 3)],
)
def test_a_stopped_job_resumes_with_the_unfinished_batch(
    spark, tmp_path, monkeypatch, job, steps_allowed
):
    days = [date(2024, 6, 30), date(2024, 7, 1), date(2025, 1, 1)]
    dated = [
        [[{**row, "exported_on": day} for row in rows] for rows in batch]
        for day, batch in zip(days, BATCHES)
    ]
    tables = write_shop_from_batches(tmp_path / "tables", dated)
    store = str(tmp_path / "store")
    write, attempted = StoredTable.write, []

    def stop_once(table, step, *arguments, **options):
        attempted.append(step[:7])
        if len(attempted) == steps_allowed + 1:
            raise InterruptedError
        write(table, step, *arguments, **options)

    monkeypatch.setattr(StoredTable, "write", stop_once)
    with pytest.raises(InterruptedError):
        job(spark, tables, store)
    assert_matches_definition(job(spark, tables, store), job.__name__, tables)
    assert attempted[steps_allowed : steps_allowed + 3] == [
        "2024-H2",
        "2024-H2",
        "2025-H1",
    ]


def test_rows_that_join_a_merged_half_year_are_taken_in_by_the_next_run(
    spark, tmp_path
):
    for count in (1, 2):
        tables = write_shop_from_batches(tmp_path / f"tables-{count}", BATCHES[:count])
        merged = master_incremental_merge(spark, tables, str(tmp_path / "store"))
        assert_matches_definition(merged, "master_incremental_merge", tables)


@pytest.mark.parametrize("job", [master_incremental_merge, monthly_report_upsert])
def test_a_corrected_half_year_of_the_same_size_is_refused(spark, tmp_path, job):
    job(
        spark,
        write_shop_from_batches(tmp_path / "first", [([line(1)], [])]),
        str(tmp_path / "store"),
    )
    with pytest.raises(InputError, match="2024-H1"):
        job(
            spark,
            write_shop_from_batches(
                tmp_path / "second", [([line(1, unit_price="7")], [])]
            ),
            str(tmp_path / "store"),
        )


def test_an_exclusion_list_can_be_applied_repeated_and_withdrawn(spark, tmp_path):
    lines = [
        line(1),
        line(2, customer_id="STAFF"),
        line(3, unit_price="0"),
        line(4, created_at="2024-02-02"),
    ]
    listed = [{"customer_id": customer} for customer in ("STAFF", "STAFF", None)]
    without = write_shop_from_batches(tmp_path / "a", [(lines, [])])
    with_list = write_shop_from_batches(
        tmp_path / "b", [(lines, [])], exclusion_list=listed
    )
    store = MasterStore(spark, str(tmp_path / "store"))
    store.merge("load", Shop.from_parquet(spark, without))
    changes = [
        ("add", with_list, ["2024-01"]),
        ("again", with_list, []),
        ("undo", without, ["2024-01"]),
    ]
    for name, tables, months in changes:
        store.apply_exclusions(
            name, Shop.from_parquet(spark, tables).table("exclusion_list")
        )
        assert store.table.changed_by(name) == set(months)
        assert_matches_definition(
            cast_decimals_to_double(store.table.read()), "master_layer", tables
        )
