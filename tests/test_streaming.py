from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.__main__ import main
from tallyline.functions.money import cast_decimals_to_double
from tallyline.plans.ledger.cleaning import CLEAN_COLUMNS
from tallyline.sources.csv_files import InputError
from tallyline.sources.schemas import SCHEMAS
from tallyline.streaming.alerts import stream_orphan_vouchers
from tallyline.streaming.follow import start_export_streams
from tallyline.streaming.lines import (
    make_append_consumer,
    start_deduplicating,
    stream_clean_lines,
    stream_quality_counters,
)
from tallyline.streaming.plumbing import StreamTarget, read_parquet_stream
from tallyline.streaming.replay import Replay
from tallyline.streaming.totals import (
    stream_channel_funnel,
    stream_daily_channel_totals,
    stream_open_returns,
)
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_edge_case_tables,
    line,
    write_table,
    write_tables,
)

# How many rows of each streamed table have landed after each delivery.
MICRO_BATCHES = [
    {"order_transaction": 300, "voucher_usage": 10, "traffic_funnel": 0},
    {"order_transaction": 450, "voucher_usage": 150, "traffic_funnel": 70},
    {"order_transaction": 900, "voucher_usage": 180, "traffic_funnel": 120},
]


def deliveries(folder):
    """Land one delivery at a time in `landing`, and yield the folder of a shop with all rows so far."""
    tables = make_edge_case_tables(seed=13)
    before = {}
    for table in tables.keys() - MICRO_BATCHES[0].keys():
        write_table(folder / "landing" / f"{table}.parquet", table, tables[table])
    for number, delivery in enumerate(MICRO_BATCHES):
        arrived = {}
        for table, count in delivery.items():
            arrived[table] = sorted(
                tables[table], key=lambda row: row.get("ingest_seq", 0)
            )[:count]
            new_rows = arrived[table][before.get(table) :]
            write_table(
                folder / "landing" / f"{table}.parquet" / f"{number}.parquet",
                table,
                new_rows,
            )
        before = delivery
        yield write_tables(folder / f"so-far-{number}", **{**tables, **arrived})


def assert_outputs_match_definitions(spark, output, tables):
    def target(name):
        return StreamTarget(spark, str(output / name))

    results = {
        "clean_layer": target("ledger_lines").appended().select(*CLEAN_COLUMNS),
        "stream_quality_counters": target("quality_counters").current(),
        "stream_daily_channel_totals": target("daily_totals").current(),
        "stream_open_returns": target("open_returns").current(),
        "stream_orphan_vouchers": target("orphan_alerts").appended(),
        "stream_channel_funnel": target("weekly_funnel").current(),
    }
    for name, result in results.items():
        assert_matches_definition(cast_decimals_to_double(result), name, tables)


def test_scheduled_runs_keep_all_tables_current(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    for so_far in deliveries(tmp_path):
        assert main(["follow", "--tables", str(landing), "--output", str(output)]) == 0
        assert_outputs_match_definitions(spark, output, so_far)


def test_running_streams_take_in_files_as_they_land(spark, tmp_path):
    output = tmp_path / "output"
    landings = deliveries(tmp_path)
    next(landings)
    queries = start_export_streams(
        spark, str(tmp_path / "landing"), str(output), every="1 second"
    )
    try:
        queries[0].processAllAvailable()
        so_far = next(landings)
        # A look for files that began before the delivery may be the one that ends the first wait.
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_outputs_match_definitions(spark, output, so_far)


def test_a_line_is_kept_once_even_if_exports_land_out_of_order(spark, tmp_path):
    kept = StreamTarget(spark, str(tmp_path / "kept"))
    table = "order_transaction"
    exports = [
        [line(9, order_item_id="L8"), line(8)],
        [line(1, order_item_id="L8"), line(2)],
    ]
    for number, rows in enumerate(exports):
        write_table(tmp_path / table / f"{number}.parquet", table, rows)
        landed = read_parquet_stream(spark, str(tmp_path / table), SCHEMAS[table])
        start_deduplicating(
            landed,
            kept,
            make_append_consumer(lambda lines: lines.select("ingest_seq"), kept),
        ).awaitTermination()
    assert_same_rows(kept.appended(), [(8,), (2,)])


def test_a_rerun_takes_in_new_rows_and_refuses_changed_ones(spark, tmp_path):
    def rerun(lines: list[dict]):
        return stream_clean_lines(
            spark,
            write_tables(tmp_path, order_transaction=lines),
            str(tmp_path / "output"),
        )

    lines = [line(seq) for seq in range(5)]
    assert [rerun(lines[:count]).count() for count in (2, 2, 5)] == [2, 2, 5]
    for changed in ([line(0, quantity=9), *lines[1:]], [line(-1), *lines]):
        with pytest.raises(InputError, match="order_transaction"):
            rerun(changed)


def test_a_large_table_is_delivered_in_order_and_in_pieces_of_the_set_size(
    spark, small_tables, tmp_path
):
    landed = []

    def look():
        files = (tmp_path / "deliveries" / "order_transaction" / "landed").rglob(
            "*.parquet"
        )
        landed.append(
            sorted(
                seq
                for file in files
                for seq in pq.read_table(file)["ingest_seq"].to_pylist()
            )
        )
        return SimpleNamespace(awaitTermination=lambda: None)

    Replay(
        spark, small_tables, str(tmp_path), "order_transaction", delivery_bytes=6000
    ).run(look)
    assert len(landed) > 10
    assert all(so_far == landed[-1][: len(so_far)] for so_far in landed)


TWO_STAGE_STREAMS = [
    stream_orphan_vouchers,
    stream_daily_channel_totals,
    stream_open_returns,
]


@pytest.mark.parametrize(
    "job",
    [
        stream_clean_lines,
        stream_quality_counters,
        stream_channel_funnel,
        *TWO_STAGE_STREAMS,
    ],
)
def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    start, stopped = StreamTarget.start, set()

    def start_and_stop_once(target, stream, store):
        def store_then_stop(batch, number):
            store(batch, number)
            if number == 1 and target not in stopped:
                stopped.add(target)
                raise InterruptedError

        return start(target, stream, store_then_stop)

    monkeypatch.setattr(StreamTarget, "start", start_and_stop_once)
    for _ in range(2 if job in TWO_STAGE_STREAMS else 1):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, odd_tables, str(tmp_path))
    assert_matches_definition(
        job(spark, odd_tables, str(tmp_path)), job.__name__, odd_tables
    )
