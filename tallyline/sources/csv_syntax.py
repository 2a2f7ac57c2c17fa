"""Column expressions for parsing the CSV dialect used by exports and uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and export tools use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote is special only at the start of a cell. Possessive quantifiers avoid backtracking
# and stack growth on long cells.
_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
QUOTED = f'"{_WITHIN_QUOTES}"'
_CELL = rf"\G((?:{QUOTED})?+[^,]*+),"
_CLOSED_CELL = rf'(?:{QUOTED}|(?!"))[^,\n]*+'


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL))
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def unquoted(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unescaped).otherwise(cell)


def null_if_token(cell: Column) -> Column:
    """Return the cell, or null if it exactly matches one of `NULL_TOKENS`."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def ends_record(text: Column, *, starts_in_quotes: bool = False) -> Column:
    """Return whether the text has no unclosed quote and no line break outside quotes."""
    first_cell_pattern = (
        rf'{_WITHIN_QUOTES}"[^,\n]*+' if starts_in_quotes else _CLOSED_CELL
    )
    is_complete = text.rlike(rf"\A{first_cell_pattern}(?:,{_CLOSED_CELL})*+\z")
    return F.when(text.contains('"'), is_complete).otherwise(not starts_in_quotes)
