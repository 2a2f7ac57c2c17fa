"""Read CSV files in parallel, mapping header names to a schema and preserving record order.

Spark's built-in reader assigns each multiline file to a single task and requires consistent line
endings within a file. This module reads files as plain lines, block by block. The few lines that open
or close a quote identify the multiline records, and only those records are shuffled for reassembly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.filesystem import Location
from tallyline.operators.lookup import lookup, sparse_lookup
from tallyline.sources.csv_syntax import (
    ends_record,
    null_if_token,
    split_cells,
    unquoted,
)
from tallyline.workspace import delete_materialized, materialize_parquet

# Use a Unicode noncharacter as Spark's null token to distinguish a quoted empty cell from a missing one.
_WRITTEN_DIALECT = {
    "header": True,
    "escape": '"',
    "nullValue": "\uffff",
    "lineSep": "\n",
    "multiLine": True,
}
_GLOB_METACHARS = re.compile(r"[][{}*?\\]")
_BLOCK_KEYS = ["file", "block"]
_FILE_NAME = "url_decode(replace(file, '+', '%2B'))"
# Use natural sort order; lexicographically, part-100000 would come before part-20000.
_FILE_SORT_KEY = f"regexp_replace(regexp_replace({_FILE_NAME}, '[0-9]+', '{'0' * 40}$0'), '0*([0-9]{{40,}})', '$1')"


class InputError(ValueError):
    """Raised when an input is missing, lacks a column, or conflicts with previously ingested data."""


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file, or a directory of files in name order, with each record's line number as `ingest_seq`.

    Files may differ in column order and have extra columns, and each line may end in LF or CRLF.
    Empty lines are skipped, and short records are padded with nulls. A missing column or an unclosed
    quote raises `InputError`. A record with too many cells, or a cell that cannot be cast to its
    column's type, fails the task that processes it. All of these errors include the file name.
    """
    lines = materialize_parquet(_scan_lines(spark, path), dense=True)
    blocks = materialize_parquet(_compute_block_offsets(lines))
    headers = (
        blocks.groupBy("file")
        .agg(F.min("first_line").alias("header"))
        .select("file", "header.*")
    )
    lines_with_offsets = lookup(
        lines,
        blocks.select(*_BLOCK_KEYS, "shift"),
        _BLOCK_KEYS,
        spread_by="row",
        minor=True,
    )
    records = lines_with_offsets.withColumn("line_no", F.expr("row + shift"))
    if not blocks.filter("opens_a_quote").isEmpty():
        records, multiline_records = _merge_multiline_records(records)
        merged_text = multiline_records.selectExpr("line_no", "text AS whole")
        headers = headers.join(merged_text, "line_no", "left").withColumn(
            "text", F.coalesce("whole", "text")
        )

    records_with_layout = lookup(
        records,
        _parse_header_layouts(headers, schema.names, path),
        "file",
        spread_by="line_no",
        minor=True,
    )
    data_records = records_with_layout.filter(
        "line_no > header_no AND NOT is_empty"
    ).withColumn("text", _strip_trailing_cr("text"))
    cells = data_records.withColumn("cells", split_cells(F.col("text")))
    valid_cells = F.when(F.expr("size(cells) <= width"), F.col("cells"))
    cells = cells.withColumn(
        "cells",
        valid_cells.otherwise(
            _raise_input_error(": a record has surplus cells: ", F.col("text"))
        ),
    )
    selected_columns = (
        F.get("cells", f"place_{index}").alias(name)
        for index, name in enumerate(schema.names)
    )
    cells = cells.select("file", "line_no", *selected_columns).withColumns(
        {name: unquoted(F.col(name)) for name in schema.names}
    )
    # Materialize so that rows are parsed and validated only once, and downstream joins get accurate size estimates.
    result = materialize_parquet(
        cells.select(F.col("line_no").alias("ingest_seq"), *map(_cast_field, schema)),
        dense=True,
    )
    delete_materialized(lines)
    return result


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output with the given `schema`, adding a `place` sort key that restores row order.

    The part files have a known dialect and each fits in one task, so Spark's built-in reader handles
    them in a single pass. Null tokens are not applied to output files.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    cells = spark.read.options(**_WRITTEN_DIALECT).csv(
        _escape_glob(path), string_schema
    )
    position_expr = "struct(length(_metadata.file_name), _metadata.file_name, monotonically_increasing_id()) AS place"
    return cells.select(
        F.expr(position_expr),
        *(F.col(field.name).cast(field.dataType) for field in schema),
    )


def _escape_glob(path: str) -> str:
    return _GLOB_METACHARS.sub(r"\\\g<0>", path)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position and quote state.

    `opens` and `stays` indicate whether the line ends inside quotes when it starts outside or
    inside quotes, respectively.
    """
    if not Location(spark, path).exists():
        raise InputError(f"Input {path} is missing.")
    lines = spark.read.text(_escape_glob(path), lineSep="\n", recursiveFileLookup=True)
    text = F.col("value")
    has_even_quotes = F.expr(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 0"""
    )
    return lines.select(
        F.expr("_metadata.file_path AS file"),
        F.expr("_metadata.file_block_start AS block"),
        F.monotonically_increasing_id().alias("row"),
        text.alias("text"),
        text.isin("", "\r").alias("is_empty"),
        (~ends_record(text)).alias("opens"),
        (has_even_quotes | ~ends_record(text, starts_in_quotes=True)).alias("stays"),
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per block, with its offset from row ID to line number (`shift`) and first non-empty line."""
    blocks = lines.groupBy(_BLOCK_KEYS).agg(
        F.expr("count(*) AS lines"),
        F.expr("max(row) AS last_row"),
        # With `collect_set`, Spark uses hash aggregation for the struct minimum. With `bool_or` it would sort all lines.
        F.expr("array_contains(collect_set(opens), true) AS opens_a_quote"),
        F.expr("min(struct(row, text)) FILTER (WHERE NOT is_empty) AS first"),
    )
    offset_expr = (
        f"sum(lines) OVER (ORDER BY {_FILE_SORT_KEY}, file, block) - last_row AS shift"
    )
    first_line_expr = "IF(first IS NULL, NULL, struct(first.row + shift AS line_no, first.text)) AS first_line"
    return blocks.selectExpr("*", offset_expr).selectExpr(
        *_BLOCK_KEYS, "opens_a_quote", "shift", first_line_expr
    )


def _merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reassemble multiline records, returning all records and the multiline subset."""
    ranges = materialize_parquet(
        _find_multiline_ranges(
            lines.filter("opens OR NOT stays").select(
                *_BLOCK_KEYS, "line_no", "opens", "stays"
            )
        )
    )
    if unclosed := ranges.filter("last IS NULL").selectExpr(_FILE_NAME).first():
        raise InputError(f"Input {unclosed[0]} has a quote that is never closed.")
    line_to_record = materialize_parquet(
        ranges.selectExpr(
            "first AS record_no", "explode(sequence(first, last)) AS line_no"
        )
    )
    tagged_lines = sparse_lookup(lines, line_to_record, "line_no", spread_by="line_no")
    merged_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
    )
    multiline_records = (
        tagged_lines.filter("record_no IS NOT NULL")
        .groupBy("file", "record_no")
        .agg(merged_text)
    )
    text = F.col("text")
    validated_text = F.when(ends_record(text), text).otherwise(
        _raise_input_error(": a record has broken quoting: ", text)
    )
    multiline_records = materialize_parquet(
        multiline_records.select(
            "file", F.col("record_no").alias("line_no"), validated_text.alias("text")
        )
    )
    single_line_records = tagged_lines.filter("record_no IS NULL").select(
        *multiline_records.columns, "is_empty"
    )
    return (
        single_line_records.union(
            multiline_records.withColumn("is_empty", F.lit(False))
        ),
        multiline_records,
    )


def _find_multiline_ranges(transitions: DataFrame) -> DataFrame:
    """Find the `first` and `last` line of each multiline record from the lines that can open or close a quote.

    Within a block, quote state transitions are evaluated for both possible initial states. This reduces
    each block to one transition, and composing those across the file gives each block's actual initial state.
    """
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    transitions = _accumulate_quote_state(transitions, block_window)
    blocks = transitions.groupBy(_BLOCK_KEYS).agg(
        *(F.max_by(name, "line_no").alias(name) for name in ("opens", "stays"))
    )
    initial_states = _accumulate_quote_state(blocks, file_window).select(
        *_BLOCK_KEYS, F.lag("opens", 1, False).over(file_window).alias("starts_inside")
    )

    states = transitions.join(initial_states, _BLOCK_KEYS).withColumn(
        "inside", F.expr("IF(starts_inside, stays, opens)")
    )
    states = states.withColumn(
        "was_inside", F.coalesce(F.lag("inside").over(block_window), "starts_inside")
    )
    boundaries = states.filter("inside <> was_inside").withColumn(
        "last", F.lead("line_no").over(block_window)
    )
    # Only the first and last boundary in a block can belong to a record that spans blocks.
    boundaries = boundaries.withColumn(
        "is_first", F.row_number().over(block_window) == 1
    )
    spans_blocks = F.expr("IF(inside, last IS NULL, is_first)")
    cross_block_window = Window.partitionBy(
        "file", F.when(~spans_blocks, F.col("block"))
    ).orderBy("line_no")
    paired = boundaries.withColumn(
        "last", F.coalesce("last", F.lead("line_no").over(cross_block_window))
    )
    return paired.filter("inside").selectExpr("file", "line_no AS first", "last")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `opens` and `stays` cumulative over the window. Each transition preserves, toggles or sets the state."""
    with_flip_counts = transitions.withColumn(
        "flips", F.count_if(F.expr("opens AND NOT stays")).over(window)
    )
    last_reset = F.last(
        F.expr("IF(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(window)
    opens, stays = (
        (F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state in (0, 1)
    )
    return with_flip_counts.withColumns({"opens": opens, "stays": stays}).drop("flips")


def _parse_header_layouts(
    headers: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    """Return each file's header line number, column count (`width`) and the index of each required column."""
    cells = split_cells(_strip_trailing_cr("text"))
    parsed_headers = headers.withColumn(
        "names", F.coalesce(F.transform(cells, unquoted), F.array())
    )
    missing_columns = F.array_except(F.lit(list(columns)), "names")
    has_bare_cr = F.exists(cells, lambda cell: cell.contains("\r") & ~cell.like('"%"'))
    error = F.when(has_bare_cr, "has lines that end in CR alone").when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("lacks the column "), F.array_join(missing_columns, ", ")),
    )
    column_indexes = (
        F.expr(f"int(array_position(names, '{name}')) - 1 AS place_{index}")
        for index, name in enumerate(columns)
    )
    header_metadata = F.col("line_no").alias("header_no"), F.size("names").alias(
        "width"
    )
    layouts = materialize_parquet(
        parsed_headers.select(
            "file", *header_metadata, *column_indexes, error.alias("fault")
        )
    )
    first_error = (
        layouts.orderBy(F.desc("fault"), "file").selectExpr(_FILE_NAME, "fault").first()
    )
    file, error_message = first_error or (
        path,
        f"lacks the column {', '.join(columns)}",
    )
    if error_message:
        raise InputError(f"Input {file} {error_message}.")
    return layouts.drop("fault")


def _strip_trailing_cr(column: str) -> Column:
    return F.when(
        F.col(column).endswith("\r"), F.regexp_replace(column, r"\r\z", "")
    ).otherwise(F.col(column))


def _raise_input_error(reason: str, invalid_value: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit("Input "), F.col("file"), F.lit(reason), invalid_value)
    )


def _cast_field(field: StructField) -> Column:
    cell = null_if_token(F.col(field.name))
    if isinstance(field.dataType, StringType):
        return cell.alias(field.name)
    cast_error = _raise_input_error(
        f", column {field.name}: expected {field.dataType.simpleString()}, found ", cell
    )
    # Some tools write integers as 2.0 in a column that contains nulls.
    cast_attempts = (
        text.try_cast(field.dataType)
        for text in (cell, F.regexp_replace(cell, r"\.0+\z", ""))
    )
    return F.when(cell.isNotNull(), F.coalesce(*cast_attempts, cast_error)).alias(
        field.name
    )
