from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq

from tallyline.llm.jobs import document_shards
from tallyline.llm.sharding import assign_shards, write_shards
from tallyline.session import overriding
from tests.llm.support import EDGE_CASE_TEXTS, add_extra_columns

SOURCE_SIZES = {"web": 700, "books": 150, "code": 150, None: 41, "rare": 2}


def make_corpus(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    ).coalesce(2)


def collect_in_shard_order(sharded_df) -> list:
    return sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))


def test_shards_are_range_partitioned_by_fractional_rank(spark, as_if_large):
    rows = collect_in_shard_order(
        assign_shards(
            make_corpus(spark).selectExpr("*", "xxhash64(5L, doc_id) AS draw"),
            8,
            seed=5,
        )
    )
    fractional_ranks = {}
    for source, size in SOURCE_SIZES.items():
        shuffled = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.draw
        )
        fractional_ranks |= {
            row: Fraction(2 * rank + 1, 2 * size) for rank, row in enumerate(shuffled)
        }
    assert rows == sorted(
        rows, key=lambda row: (fractional_ranks[row], row.source or "")
    )

    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (130, 131)
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 8) < 2 for source, size in SOURCE_SIZES.items()
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_in_shard_order(assign_shards(make_corpus(spark), 3))
    with overriding(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_in_shard_order(assign_shards(make_corpus(spark).repartition(5), 3))
            == baseline
        )
    assert (
        collect_in_shard_order(assign_shards(make_corpus(spark), 3, seed=1)) != baseline
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [(doc_id, None, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    docs = add_extra_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string"),
        "shard",
        "slot",
    )
    assert [
        (row.shard, row.slot) for row in collect_in_shard_order(assign_shards(docs, 2))
    ] == [divmod(i, 12) for i in range(24)]
    assert [row.slot for row in assign_shards(docs, 100).collect()] == [0] * 24
    assert assign_shards(docs.filter("false"), 2).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(assign_shards(make_corpus(spark), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(521))


def test_document_shards_job_returns_sizes_checksums_and_balanced_shards(
    spark, small_tables
):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    rows = document_shards(spark, small_tables).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(8), 25)
