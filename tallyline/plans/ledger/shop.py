"""A shop's raw tables and the layers derived from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import Location
from tallyline.operators.lookup import HotKeyStats, sparse_lookup
from tallyline.plans.ledger.cleaning import (
    deduplicate_lines,
    flag_lines,
    flag_listed_customers,
    flag_zero_priced,
)
from tallyline.plans.ledger.enrichment import (
    MASTER_COLUMNS,
    add_channel,
    add_margins,
    resolve_order_vouchers,
)
from tallyline.plans.ledger.orders import roll_up_orders
from tallyline.sinks.stored_table import read_stored
from tallyline.sources.csv_files import InputError
from tallyline.sources.schemas import SCHEMAS
from tallyline.sources.tables import read_export, read_table

STORED_MASTER_SETTING = "spark.tallyline.storedMaster"


class Shop:
    """Lazy data layers that read only the tables they need. Large inputs are deduplicated eagerly on first access.

    `table_reader` returns a raw table by name, so `Shop(spark.table)` reads from a Spark catalog.
    """

    def __init__(self, table_reader: Callable[[str], DataFrame]):
        self.table = cache(table_reader)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Load a shop from Parquet tables. Layers come from the stored master at `STORED_MASTER_SETTING`, if set."""
        table_reader = partial(read_table, spark, data_dir)
        master_path = spark.conf.get(STORED_MASTER_SETTING, "")
        return (
            StoredShop(table_reader, read_master(spark, master_path))
            if master_path
            else cls(table_reader)
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, data_dir: str) -> Shop:
        return cls(partial(read_export, spark, data_dir))

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a new shop with the given raw tables overridden."""
        return Shop(lambda name: tables[name] if name in tables else self.table(name))

    @property
    def raw_lines(self) -> DataFrame:
        """Order lines as exported, including duplicates."""
        return self.table("order_transaction")

    @cached_property
    def census(self) -> HotKeyStats:
        """Hot key statistics for the order lines, shared by all their lookups."""
        return HotKeyStats(
            self.raw_lines,
            "sku",
            "customer_id",
            "channel_id",
            "order_id",
            ["order_id", "sku"],
        )

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Deduplicated lines (the first row per line id), not yet parsed."""
        return deduplicate_lines(self.raw_lines)

    @cached_property
    def lines(self) -> DataFrame:
        """Deduplicated lines with parsed prices and timestamps, flags, signed amounts and product attributes."""
        return self.flag(self.kept_lines, self.census)

    @cached_property
    def ledger(self) -> DataFrame:
        """`lines` with their channel, commission, net revenue and margin."""
        return self.add_margins(self.lines, self.census)

    @cached_property
    def master(self) -> DataFrame:
        """`ledger` with each order's voucher, projected to the published master layer schema."""
        deduped_lines = deduplicate_lines(self.raw_lines, shared=True)
        deduped_lines = sparse_lookup(
            deduped_lines,
            resolve_order_vouchers(self.table("voucher_usage"), deduped_lines),
            "order_id",
            census=self.census,
        )
        joined = self.add_margins(self.flag(deduped_lines, self.census), self.census)
        return joined.selectExpr(
            *(name for name in MASTER_COLUMNS if name in joined.columns)
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Sales lines aggregated to one row per order."""
        return roll_up_orders(self.lines)

    def with_listing(self, layer: DataFrame) -> DataFrame:
        """Add `is_listed_customer` if missing; stored layers only persist the combined `is_excluded` flag."""
        if "is_listed_customer" in layer.columns:
            return layer
        return flag_listed_customers(layer, self.table("exclusion_list"))

    def flag(
        self, deduped_lines: DataFrame, census: HotKeyStats | None = None
    ) -> DataFrame:
        """Parse and flag deduplicated lines using this shop's product catalog and exclusion list."""
        return flag_lines(
            deduped_lines,
            self.table("product_catalog"),
            self.table("exclusion_list"),
            census,
        )

    def add_margins(
        self, lines: DataFrame, census: HotKeyStats | None = None
    ) -> DataFrame:
        """Add channel, commission, net revenue and margin to typed lines using this shop's channel table."""
        return add_margins(add_channel(lines, self.table("channel_master"), census))


class StoredShop(Shop):
    """A shop whose lines were deduplicated, flagged and joined by an earlier run. Its raw tables are unchanged."""

    def __init__(self, table_reader: Callable[[str], DataFrame], master: DataFrame):
        super().__init__(table_reader)
        self.master = master
        self.lines = self.ledger = flag_zero_priced(master)
        self.kept_lines = master.selectExpr(*SCHEMAS["order_transaction"].names)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master layer written by `master_layer` or a `MasterStore`."""
    if not Location(spark, path).exists():
        raise InputError(f"Input {path} is missing.")
    return read_stored(spark, path)
