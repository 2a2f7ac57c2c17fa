"""Parse manually uploaded order exports, stored in a table with one complete CSV file per row.

Each file has its own header, which Spark's CSV reader cannot resolve from within a column. The
contents are instead split with regular expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.csv_syntax import QUOTED, null_if_token, split_cells, unquoted
from tallyline.sources.schemas import ORDER_COLUMNS

_CELL_IN_FILE = rf"(?:{QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)"

_NUMBER_COLUMNS = ("quantity", "cost_price")
_RECORDS_PER_CHUNK = 1000


def split_files(files: DataFrame) -> DataFrame:
    """Add `header`, `missing_columns`, `file_status` and `records` (the raw text of each data record)."""
    required_columns = F.array(*(F.lit(name) for name in sorted(ORDER_COLUMNS)))
    status_expr = "CASE WHEN header IS NULL THEN 'empty' WHEN missing_columns IS NOT NULL THEN 'bad_header' ELSE 'ok' END"
    return (
        files.withColumn(
            "records",
            F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(_RECORD)),
        )
        .withColumn("header", F.transform(split_cells(F.get("records", 0)), unquoted))
        .withColumn("records", F.slice("records", 2, F.size("records")))
        .withColumn(
            "missing_columns",
            F.nullif(
                F.array_join(F.array_except(required_columns, "header"), ","), F.lit("")
            ),
        )
        .withColumn("file_status", F.expr(status_expr))
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse the valid files from `split_files` into one row per data record, with typed order columns.

    `fault` is null for valid records. A cost with fractional cents is valid and is rounded half up.
    """
    column_indexes = [
        (F.array_position("header", name) - 1).cast("int").alias(f"_{name}")
        for name in ORDER_COLUMNS
    ]
    valid_file_records = F.expr("IF(file_status = 'ok', records, NULL) AS _records")
    records = (
        files.select(
            "file_id",
            *column_indexes,
            F.size("header").alias("_width"),
            valid_file_records,
        )
        .select("*", F.posexplode("_records").alias("_index", "record"))
        # Extracting records is cheap. Repartition before parsing cells to avoid skew from a very large file.
        .repartition("file_id", F.expr(f"_index DIV {_RECORDS_PER_CHUNK}"))
        .withColumn("_cells", split_cells(F.col("record")))
        .withColumns(
            {name: unquoted(F.get("_cells", f"_{name}")) for name in ORDER_COLUMNS}
        )
        .withColumns({name: null_if_token(F.col(name)) for name in ORDER_COLUMNS})
    )
    typed_columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in ORDER_COLUMNS.items()
    }
    error = F.when(F.size("_cells") > F.col("_width"), "too_many_cells")
    for name in _NUMBER_COLUMNS:
        error = error.when(
            F.col(name).isNotNull() & typed_columns[name].isNull(), f"bad_{name}"
        )
    return records.select(
        "file_id",
        F.expr("bigint(_index) + 1 AS record_no"),
        "record",
        error.alias("fault"),
        *(value.alias(name) for name, value in typed_columns.items()),
    )
