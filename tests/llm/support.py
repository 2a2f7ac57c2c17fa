"""Helpers for small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame

from tallyline.definitions import build_query
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "x",
    "É😀  İß",
    "a" * 70_000,
    "lorem ipsum. " * 60_000,
]


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfglmnprstaeiou", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names and types, plus a placeholder column for each of `names`."""
    edge_case_exprs = (
        "map('a', 1) AS `odd.name`",
        "1 AS _computed",
        "2 AS _in_source",
        "3 AS _place",
        "4 AS count",
    )
    return df.selectExpr(
        "*", *edge_case_exprs, *(f"'clutter' AS {name}" for name in names)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def assert_matches_sql(result: DataFrame, query_name: str, tables_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'")
    expected = connection.sql(build_query(query_name))
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())
