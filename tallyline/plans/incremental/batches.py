"""Split stored exports into batches and deduplicate each batch against stored rows."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.digests import content_hash, aggregate_digest
from tallyline.operators.lookup import prefilter_by_keys, anti_join
from tallyline.plans.ledger.shop import Shop
from tallyline.sinks.publish import append_once, list_appended_batches, batch_path
from tallyline.sources.csv_files import InputError
from tallyline.workspace import materialize_parquet


def iter_half_year_batches(
    shop: Shop, receipts_dir: str, *tables: str
) -> Iterator[tuple[str, Shop]]:
    """Yield `(batch name, shop)` for each half-year with exports, oldest first, with `tables` filtered to it.

    The name ends in a content digest, so a half-year with new rows since its last merge is merged
    again. `receipts_dir` records a hash of every yielded row. If any of those rows has since been
    changed or removed, `InputError` is raised, because a merge cannot retract rows. If all tables
    are empty, a single empty batch is yielded.
    """
    exports = (shop.table(table) for table in tables)
    hashes = reduce(
        DataFrame.union,
        (df.select("exported_on", content_hash(df.columns)) for df in exports),
    )
    hashes = hashes.toDF("exported_on", "hash")
    by_half_year = hashes.groupBy(
        F.year("exported_on"), F.expr("IF(month(exported_on) <= 6, 1, 2)")
    )
    period_digests = by_half_year.agg(aggregate_digest(F.col("hash"))).collect()
    if not period_digests:
        yield "empty", shop
    for year, half, digest in sorted(period_digests):
        start_date, end_date = (
            (date(year, 1, 1), date(year, 6, 30))
            if half == 1
            else (date(year, 7, 1), date(year, 12, 31))
        )
        period, in_period = f"{year}-H{half}", F.col("exported_on").between(
            start_date, end_date
        )
        _write_batch_receipt(
            hashes.filter(in_period).select("hash"),
            receipts_dir,
            period,
            f"{period}-{digest}",
        )
        yield f"{period}-{digest}", shop.replacing(
            **{table: shop.table(table).filter(in_period) for table in tables}
        )


def _write_batch_receipt(
    hashes: DataFrame, receipts_dir: str, period: str, batch_name: str
) -> None:
    spark = hashes.sparkSession
    previous_batches = list_appended_batches(spark, receipts_dir, period)
    if previous_batches and batch_name not in previous_batches:
        recorded_hashes = spark.read.parquet(
            *(batch_path(receipts_dir, batch) for batch in previous_batches)
        )
        if not recorded_hashes.join(hashes, "hash", "left_anti").isEmpty():
            raise InputError(
                f"Merged rows of {period} have since been changed or removed. Rebuild in a new folder."
            )
    append_once(hashes, receipts_dir, batch_name)


def deduplicate_against_stored(
    incoming: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming lines to insert and the keys of the stored lines they supersede.

    A line is inserted if its id is new, or if it precedes the stored line with that id in file order.
    Only keys are compared, and ids are unique on both sides, so the join has no hot key.
    """
    incoming = materialize_parquet(incoming)
    stored_keys = stored.select("ingest_seq", "order_id", "year_month", "order_item_id")
    candidate_keys = prefilter_by_keys(stored_keys, incoming, "order_item_id")
    incoming_keys = incoming.selectExpr(
        "order_item_id AS new_id", "ingest_seq AS new_seq"
    )
    matches = materialize_parquet(
        incoming_keys.join(candidate_keys, F.expr("order_item_id <=> new_id"))
    )
    duplicates = matches.filter("new_seq >= ingest_seq").selectExpr(
        "new_seq AS ingest_seq"
    )
    superseded = matches.filter("new_seq < ingest_seq").select(
        "ingest_seq", "order_id", "year_month"
    )
    return anti_join(incoming, duplicates, "ingest_seq"), superseded
