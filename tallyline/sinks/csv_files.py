"""Write spreadsheet-compatible UTF-8 CSV with a header row, doubled quotes and preserved whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from tallyline.filesystem import Location
from tallyline.functions.money import format_decimal
from tallyline.workspace import new_folder

_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

SPREADSHEET_ROWS = 1 << 20


def exceeds_spreadsheet_limit(rows: DataFrame) -> bool:
    """Return whether the table is too large for a spreadsheet, in which case its CSV may as well be compressed."""
    return rows.count() >= SPREADSHEET_ROWS


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    gzipped: bool = False,
) -> None:
    """Write part files with headers to a new directory. If `rows` is sorted, filename order preserves the sort."""
    formatted_columns = {}
    for field in rows.schema:
        if isinstance(field.dataType, DecimalType) and field.dataType.scale > 0:
            formatted_columns[field.name] = format_decimal(field.name)
        elif isinstance(field.dataType, TimestampNTZType):
            formatted_columns[field.name] = _with_microseconds(
                F.col(field.name).cast("string")
            )
    options = {**_OPTIONS, **(_GZIP_OPTIONS if gzipped else {})}
    rows.withColumns(formatted_columns).write.options(**options).partitionBy(
        *partition_by
    ).csv(path)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a single new CSV file, preserving row order. Runs in one task, so the table size must be bounded."""
    parts_dir = Location(rows.sparkSession, new_folder(rows.sparkSession, "csv"))
    write_csv(rows.coalesce(1), parts_dir.path)
    Location(rows.sparkSession, path).write(
        parts_dir / name for name in parts_dir.names()
    )


def _with_microseconds(timestamp: Column) -> Column:
    return F.concat(
        timestamp.substr(1, 19), F.lit("."), F.rpad(timestamp.substr(21, 6), 6, "0")
    )
