"""Test data builders and assertion helpers. All IDs, names and malformed values are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.definitions import build_query, has_definition
from tallyline.sources.schemas import SCHEMAS

# Make Spark plan queries as if the tables were too large to broadcast or to fit in a single task.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

CATALOG = [
    {
        "ingest_seq": 1,
        "sku": "A",
        "item_name": "Lamp",
        "category": "Lighting",
        "list_price": Decimal(100),
    },
    {
        "ingest_seq": 2,
        "sku": "B",
        "item_name": "Bulb",
        "category": "Parts",
        "list_price": Decimal(20),
    },
]
CHANNELS = [
    {
        "ingest_seq": 1,
        "channel_id": "MKT",
        "channel_name": "Market",
        "commission_rate": Decimal("0.1"),
    }
]


def line(seq: int, **overrides) -> dict:
    """Build an order line that, by default, is delivered and has its own order ID."""
    return {
        "ingest_seq": seq,
        "exported_on": date(2024, 1, 6),
        "order_item_id": f"L{seq}",
        "order_id": f"O{seq}",
        "created_at": "2024-01-05 10:00:00",
        "customer_id": "U1",
        "channel_id": "MKT",
        "sku": "A",
        "item_name": "Lamp",
        "quantity": 1,
        "unit_price": "100",
        "cost_price": Decimal(60),
        "status": "delivered",
        **overrides,
    }


def make_redemption(seq: int, order_id: str) -> dict:
    return {
        "ingest_seq": seq,
        "exported_on": date(2024, 1, 6),
        "voucher_id": f"V{seq}",
        "order_id": order_id,
    }


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def connect(tables: str, *definitions: str):
    """Return a DuckDB connection with the source tables as views and the named SQL definitions materialized."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'")
    for definition in definitions:
        connection.sql(f"CREATE TABLE {definition} AS {build_query(definition)}")
    return connection


def query(tables: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference any source table or SQL definition."""
    definitions = {token for token in re.findall(r"\w+", sql) if has_definition(token)}
    return connect(tables, *definitions).sql(sql).fetchall()


def collect_rows(df: DataFrame | pd.DataFrame) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        return list(df.itertuples(index=False, name=None))
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order and allowing a small tolerance for floats."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, (float, Decimal))]
            ),
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
        return left == right

    actual_rows = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(
    actual_df: DataFrame, definition: str, tables: str
) -> None:
    expected = connect(tables).sql(build_query(definition))
    assert actual_df.columns == list(expected.columns), (
        actual_df.columns,
        expected.columns,
    )
    assert_same_rows(actual_df, expected.fetchall())


def make_edge_case_tables(seed: int, lines: int = 900) -> dict[str, list[dict]]:
    """Generate source tables with duplicate keys, frequent ties, nulls and out-of-order exports."""
    rng = random.Random(seed)

    def random_value(common_values: Sequence, *edge_cases):
        return rng.choice([None, *edge_cases] if rng.random() < 0.08 else common_values)

    def random_date() -> date:
        # Skip May so that June has no data for its previous month.
        return date(
            2024, rng.choice([1, 2, 3, 4, 6, 7]), rng.choice([1, 2, 10, 11, 28])
        )

    def random_timestamp_string() -> str | None:
        timestamp = datetime.combine(random_date(), datetime.min.time()) + timedelta(
            hours=rng.choice([2, 2.5, 23])
        )
        formats = [
            "%Y-%m-%d %H:%M:%S",
            "%d/%m/%Y %H:%M:59 x",
            "\u00a0%Y-%m-%dT%H:%M:%S.25+07:00",
            "%Y-%m-%d",
        ]
        return random_value(
            [timestamp.strftime(rng.choice(formats))],
            "",
            "2024",
            "31/02/2024 08:00",
            "2024-01-05 24:00:00",
        )

    def generate_rows(count: int, row_factory) -> list[dict]:
        return [
            {"ingest_seq": seq, **row_factory()}
            for seq in rng.sample(range(-count, 3 * count), count)
        ]

    skus = ["A1", "A2", "B1", "é1", "\U0001f33f1", "\uffee1", "Z"]
    channels = ["MKT", "WEB", "APP", "FAIR"]
    customer_ids = [f"U{i}" for i in range(40)] + ["GUEST"] * 20
    order_ids = [f"O{i}" for i in range(lines // 6)] + ["BULK"] * 20
    line_ids = [f"L{i}" for i in range(3 * lines)]
    statuses = ["delivered"] * 8 + [
        "returned",
        "returned",
        "reversal",
        "reversal",
        "canceled",
    ]
    voucher_ids = ["V1", "V2", "V3", "V4"]
    amounts = [Decimal(text) for text in ("10", "10", "12.35", "40")]

    order_lines = generate_rows(
        lines,
        lambda: {
            "exported_on": random_date() + timedelta(days=rng.choice([0, 0, 200])),
            "order_item_id": random_value(line_ids, "", " L1", "RR-5"),
            "order_id": random_value(order_ids, ""),
            "created_at": random_timestamp_string(),
            "customer_id": random_value(customer_ids, "", "STAFF", "staff"),
            "channel_id": random_value(channels, "", "mkt", "a/b=c ", "ตลาด" * 90),
            "sku": random_value(skus, "", "\t", "a1 ", "A", "B12", "E1", "unknown"),
            "item_name": random_value(
                ["Lamp"], "", 'say "hi",\r\nthen \\', " ไฟ ", "NA"
            ),
            "quantity": random_value([1, 1, 2, 3, -1], 0),
            "unit_price": random_value(
                ["100", "฿1,000", "12.345", "0.005", "2.5E+1"],
                "0",
                "free",
                "-35",
                "\u00a07 ฿",
            ),
            "cost_price": random_value(amounts, Decimal(0)),
            "status": random_value(statuses, "Canceled"),
            "promo_label": random_value(
                [None, None, "Spring", "Winter"], "", "\u3000", "spring"
            ),
        },
    )
    return {
        "order_transaction": order_lines,
        "product_catalog": generate_rows(
            30,
            lambda: {
                "sku": random_value(skus, "\t", "b1"),
                "item_name": random_value(["Desk Lamp", "Bulb"], " "),
                "category": random_value(["Lighting", "Parts"], ""),
                "brand": random_value(["North", "South", None]),
                "cost_price": random_value(amounts),
                "list_price": random_value(
                    [Decimal(100), Decimal("30.50")], Decimal(0)
                ),
            },
        ),
        "voucher_usage": generate_rows(
            lines // 5,
            lambda: {
                "exported_on": random_date() + timedelta(days=rng.choice([1, 400])),
                "voucher_id": random_value(voucher_ids, "V9"),
                "order_id": random_value(order_ids, "", "unknown"),
                "redeemed_at": random_timestamp_string(),
                "customer_id": random_value(customer_ids, "STAFF"),
            },
        ),
        "channel_master": generate_rows(
            9,
            lambda: {
                "channel_id": random_value(channels, ""),
                "channel_name": random_value(['The "Market", Ltd', "Web"], ""),
                "commission_rate": random_value(
                    [Decimal("0.1075"), Decimal("0.5"), Decimal(0)]
                ),
                "is_own_store": random_value(
                    ["TRUE", "true", "FALSE", "FALSE", " TRUE"], "yes"
                ),
            },
        ),
        "promo_periods": generate_rows(
            12,
            lambda: {
                "label": random_value(["Spring", "Winter", "Fair"]),
                "start_date": (start := random_value([random_date()])),
                "end_date": random_value(
                    [
                        (start or random_date())
                        + timedelta(days=rng.choice([-2, 0, 9, 25]))
                    ]
                ),
                "voucher_id": random_value(voucher_ids),
            },
        ),
        "voucher_terms": generate_rows(
            7,
            lambda: {
                "voucher_id": random_value(voucher_ids),
                "voucher_name": random_value(["Coupon"]),
                "discount_value": random_value(
                    [Decimal("0.15"), Decimal(1), Decimal(250), Decimal("-0.1")]
                ),
            },
        ),
        "traffic_funnel": [
            {
                "date": random_value([random_date()]),
                "channel_id": random_value(channels, "", "unknown"),
                **{
                    metric: random_value([0, 1, 16, 400])
                    for metric in ("visitors", "views", "add_to_cart", "paid_orders")
                },
            }
            for _ in range(120)
        ],
        "return_notices": [
            {
                "order_item_id": row["order_item_id"],
                "returned_at": random_value([datetime(2024, 3, 10, 2, minute, 5, 999)]),
            }
            for row in order_lines[::2]
            for minute in (30, 10)
        ],
        "exclusion_list": [
            {"customer_id": customer_id}
            for customer_id in ("STAFF", "STAFF", "U3", " U4", None)
        ],
    }
