"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyline.filesystem import Location
from tallyline.llm.columns import unique_column_name
from tallyline.workspace import shared_folder

# Intermediate arrays are many times larger than their input, so batches are sliced to fit in the CPU cache.
_MAX_SLICE_BYTES = 1 << 19

_shipped_to: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already shipped (e.g. with `--py-files`)."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    target = Location(
        spark, f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    target.write([zip_buffer.getvalue()])
    spark.sparkContext.addPyFile(target.path)
    _shipped_to.add(spark.sparkContext)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` takes one Arrow array per input and returns one array or list per output column. Only
    the inputs are serialized to Python, so other columns may be of any type and can still be pruned.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                columns = zip(compute(*batch_slice.flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The UDF is deterministic; the flag only stops the optimizer from duplicating the call in a downstream filter.
    compute_udf = F.arrow_udf(compute_slices, result_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    input_struct = F.struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    computed_df = df.withColumn(result_col, compute_udf(input_struct))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > _MAX_SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
