"""Build training shards that preserve the corpus's source distribution, using proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import unique_column_name
from tallyline.llm.ordering import with_group_rank, get_bucket_bits, with_shuffled_rank


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add or replace the columns `shard` (zero-based) and `slot` (the consecutive position within the shard).

    Each source's rows are shuffled using the seed, and row r of n gets the fractional rank
    (r + 1/2) / n. Sorting by this rank spreads every source evenly over the corpus, which is then split into
    shards whose row counts differ by at most one. Any contiguous range of a shard also preserves the source mix.

    Ties are broken by source, and null is treated as a separate source. Every row gets a unique slot,
    including duplicates and rows with a null key. The result depends only on the rows and the seed, not on
    input order or partitioning. Text content is ignored, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    source_rank_col = unique_column_name(docs, "in_source")
    global_rank_col = unique_column_name(docs, "in_corpus")
    fractional_rank = F.expr(
        f"({source_rank_col}.rank + 0.5D) / {source_rank_col}.size"
    )
    bucket = F.floor(fractional_rank * 2 ** get_bucket_bits(docs))
    ranked = with_shuffled_rank(docs, source, key, seed, source_rank_col)
    interleaved = with_group_rank(
        ranked, F.lit(0), bucket, [fractional_rank, F.col(source)], global_rank_col
    )

    shard = f"({global_rank_col}.rank * {num_shards} div {global_rank_col}.size)"
    slot = f"{global_rank_col}.rank - ({shard} * {global_rank_col}.size + {num_shards - 1}) div {num_shards}"
    return interleaved.withColumns(
        {"shard": F.expr(shard).cast("int"), "slot": F.expr(slot)}
    ).drop(source_rank_col, global_rank_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
