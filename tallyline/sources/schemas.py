"""Explicit schemas for all raw tables. Types are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
DAY = DateType()
MONEY = DecimalType(18, 2)

# Metadata columns added during ingestion: the row's position in file order and its arrival date.
_SEQUENCE_FIELDS = {"ingest_seq": COUNT}
_INGEST_FIELDS = {**_SEQUENCE_FIELDS, "exported_on": DAY}
LOAD_COLUMNS = tuple(_INGEST_FIELDS)

ORDER_COLUMNS = {
    "order_item_id": TEXT,
    "order_id": TEXT,
    "created_at": TEXT,
    "customer_id": TEXT,
    "channel_id": TEXT,
    "sku": TEXT,
    "item_name": TEXT,
    "quantity": IntegerType(),
    "unit_price": TEXT,
    "cost_price": MONEY,
    "status": TEXT,
    "promo_label": TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: Mapping[str, StructType] = {
    "order_transaction": _schema(**_INGEST_FIELDS, **ORDER_COLUMNS),
    "product_catalog": _schema(
        **_SEQUENCE_FIELDS,
        sku=TEXT,
        item_name=TEXT,
        category=TEXT,
        brand=TEXT,
        cost_price=MONEY,
        list_price=MONEY,
    ),
    "voucher_usage": _schema(
        **_INGEST_FIELDS,
        voucher_id=TEXT,
        order_id=TEXT,
        redeemed_at=TEXT,
        customer_id=TEXT,
    ),
    "traffic_funnel": _schema(
        date=DAY,
        channel_id=TEXT,
        visitors=COUNT,
        views=COUNT,
        add_to_cart=COUNT,
        paid_orders=COUNT,
    ),
    "channel_master": _schema(
        **_SEQUENCE_FIELDS,
        channel_id=TEXT,
        channel_name=TEXT,
        commission_rate=DecimalType(5, 4),
        is_own_store=TEXT,
    ),
    "exclusion_list": _schema(customer_id=TEXT, reason=TEXT),
    "promo_periods": _schema(
        **_SEQUENCE_FIELDS, label=TEXT, start_date=DAY, end_date=DAY, voucher_id=TEXT
    ),
    "voucher_terms": _schema(
        **_SEQUENCE_FIELDS, voucher_id=TEXT, voucher_name=TEXT, discount_value=MONEY
    ),
    "return_notices": _schema(order_item_id=TEXT, returned_at=TimestampNTZType()),
    "order_files": _schema(file_id=COUNT, file_name=TEXT, content=TEXT),
}


def exported_schema(table: str) -> StructType:
    """Return the schema of a table's CSV export, which excludes the ingestion metadata columns."""
    return StructType(
        [field for field in SCHEMAS[table] if field.name not in LOAD_COLUMNS]
    )
