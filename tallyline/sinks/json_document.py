"""Write and read a JSON document containing multiple tables, with one record per line.

Executors serialize the records in parallel, and the part files are concatenated as raw bytes. No
table is collected into a single row or a single process's memory, and the layout also lets Spark
read the document in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.filesystem import Location
from tallyline.operators.running import with_running_aggregates
from tallyline.workspace import checkpoint_df, new_folder


def write_document(
    members: Mapping[str, DataFrame], path: str, objects: Collection[str] = ()
) -> None:
    """Write each table as an array of records, ordered by its 1-based `row_no`.

    Members listed in `objects` must have exactly one row and are written as a single JSON object.
    """
    lines = reduce(
        DataFrame.union, (_to_json_lines(name, df) for name, df in members.items())
    )
    spark = lines.sparkSession
    parts_dir = Location(spark, new_folder(spark, "document"))
    lines.orderBy("member", "row_no").drop("row_no").write.partitionBy("member").text(
        parts_dir.path, compression="none"
    )
    Location(spark, path).write(_pieces(parts_dir, list(members), objects))


def _to_json_lines(member: str, df: DataFrame) -> DataFrame:
    record = F.to_json(
        F.struct(*df.drop("row_no").columns), {"ignoreNullFields": "false"}
    )
    line = F.concat(F.expr("IF(row_no = 1, '  ', ', ')"), record)
    return df.select(F.lit(member).alias("member"), "row_no", line.alias("line"))


def _pieces(
    parts_dir: Location, members: list[str], objects: Collection[str]
) -> Iterator[str | Location]:
    yield "{\n"
    for member in members:
        opening, closing = ("", "") if member in objects else (" [", "]")
        yield f"{json.dumps(member)}:{opening}\n"
        member_dir = parts_dir / f"member={member}"
        yield from (member_dir / name for name in member_dir.names())
        yield closing + ("\n" if member == members[-1] else ",\n")
    yield "}\n"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_document` output into the columns `section`, `place` (position in the file) and `record`."""
    position_expr = "struct(_metadata.file_block_start AS start, monotonically_increasing_id() AS line) AS place"
    lines = checkpoint_df(spark.read.text(path).selectExpr("value", position_expr))
    section = F.lit(None)
    section_headers = lines.filter(F.col("value").startswith('"')).select(
        "place", "value"
    )
    for (start, line), header in sorted(section_headers.collect()):
        is_after_header = F.expr(f"place > struct({start}L AS start, {line}L AS line)")
        section = F.when(is_after_header, header.split('"')[1]).otherwise(section)
    record = F.expr("parse_json(substring(value, 3)) AS record")
    return lines.filter("substring(value, 3, 1) = '{'").select(
        section.alias("section"), "place", record
    )


def read_scalars(spark: SparkSession, path: str) -> DataFrame:
    """Explode a document's records into one row per field, with a numeric or string value."""
    return (
        with_running_aggregates(
            read_records(spark, path), ["place"], partition_by=["section"]
        )
        .selectExpr(
            "section",
            "row_no",
            "explode(CAST(record AS map<string, variant>)) AS (field, scalar)",
        )
        .withColumn("is_text", F.schema_of_variant("scalar").isin("STRING", "BOOLEAN"))
        .selectExpr(
            "section",
            "row_no",
            "field",
            "IF(is_text, NULL, double(scalar)) AS number_value",
            "IF(is_text, string(scalar), NULL) AS text_value",
        )
    )
