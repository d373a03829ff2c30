"""Tests that shards are balanced, ordered by key and have contiguous slots for any key distribution."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from shoplake.llm.queries import document_shards
from shoplake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    edge_case_documents,
    read_corpus_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RECORD_SCHEMA = "doc_id long, key long, size long"


def shard_by_key(spark, rows, num_shards, num_partitions=3, **options):
    records_df = table(spark, RECORD_SCHEMA, rows, num_partitions)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    return assign_shards(
        records_df, num_shards, key=col("key"), size=col("size"), **options
    )


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def assert_balanced_shards(rows, num_shards: int) -> None:
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard in range(1, num_shards):
        cumulative_size = sum(row.size for row in rows if row.shard < shard)
        assert abs(cumulative_size - shard * target_size) <= max(
            0.005 * target_size, max_row_size / 2
        )


def test_sample_shards_are_balanced_and_duplicate_texts_are_adjacent(spark, zones):
    rows = document_shards(spark, zones["sample"]).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_corpus_table(zones["sample"], "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_contiguous_slots(rows)
    assert_balanced_shards(rows, 8)
    ordered_texts = [
        texts[row.doc_id] for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert sum(a != b for a, b in zip(ordered_texts, ordered_texts[1:])) + 1 == len(
        set(ordered_texts)
    )


@pytest.mark.parametrize("hot", ["key", "row"])
def test_only_skewed_key_is_split_across_shards(spark, hot):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randrange(-9_000, 9_000), rng.randrange(1, 50))
        for doc_id in range(20_000)
    ]
    rows += [(20_000 + i if hot == "key" else None, 7, 25) for i in range(10_000)]
    sharded_rows = sorted(
        shard_by_key(spark, rows, 7).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert [row.key for row in sharded_rows] == sorted(key for _, key, _ in rows)
    assert_contiguous_slots(sharded_rows)
    assert_balanced_shards(sharded_rows, 7)
    shards_by_key = defaultdict(set)
    for row in sharded_rows:
        shards_by_key[row.key].add(row.shard)
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [7]


def test_shard_assignment_is_independent_of_partitioning_and_task_size(spark):
    rows = [(doc_id, doc_id % 500, 1 + doc_id % 90) for doc_id in range(3_000)]
    assert_same_rows(
        shard_by_key(spark, rows, 5, 2, rows_per_task=40),
        shard_by_key(spark, rows[::-1], 5, 5),
    )


def test_edge_case_rows_retain_columns_and_are_written_by_shard(spark, tmp_path):
    docs = with_clashing_columns(
        table(spark, "documents", edge_case_documents())
    ).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs, 20)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard"))
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert len(written_rows) == len(edge_case_documents()) and {
        row.shard for row in written_rows
    } <= set(range(20))
    assert_contiguous_slots(written_rows)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]], ids=["none", "one"])
def test_handles_empty_input_and_single_null_row(spark, rows):
    assert [row.slot for row in shard_by_key(spark, rows, 3).collect()] == [0] * len(
        rows
    )
