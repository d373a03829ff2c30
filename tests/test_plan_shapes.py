"""Test the physical plan properties needed at scale: column pruning, minimal shuffles and hot key distribution."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    nullifzero,
    sha1,
    spark_partition_id,
    when,
    xxhash64,
)

from shoplake.operators.baskets import _extend_itemsets
from shoplake.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from shoplake.operators.joins import lookup, salted_lookup, split_by_hash_filter
from shoplake.operators.timeline import Timeline
from shoplake.plans.fact_orders import latest_orders, order_status_summary
from shoplake.plans.sessions import session_rows
from shoplake.reports.audience import active_users_rolling
from shoplake.sinks.seen_ids import SEEN_IDS, register_unseen_ids, exclude_seen_ids
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone
from tests.support import assert_same_rows, get_physical_plan, rows_of


def make_skewed_df(spark: SparkSession) -> DataFrame:
    """Return 120,000 rows, a third of them on one key, and disable auto-broadcast joins and partition coalescing."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 10_000)
    return spark.range(120_000, numPartitions=8).select(
        "id", key.alias("key"), sha1(F.hex("id")).alias("text")
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_sessions_use_one_scan_and_two_shuffles_with_partial_aggregation(spark, zones):
    plan = get_physical_plan(session_rows(RawZone(spark, zones["sample"])))
    assert plan.count("FileScan") == 1 and "product_id" not in plan
    assert (
        plan.count("Exchange") == len(re.findall(r"Exchange.*\n.*partial_", plan)) == 2
    )


def test_superseded_order_versions_are_dropped_before_single_shuffle(spark, zones):
    plan = get_physical_plan(latest_orders(spark, zones["sample"]))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "Not(EqualTo(op,D))" in plan


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (active_users_rolling, ["referrer", "session_id"]),
        (order_status_summary, ["address"]),
    ],
)
def test_unused_columns_are_pruned(spark, zones, query, unused):
    read_schemas = "".join(
        re.findall(r"ReadSchema: \S+", get_physical_plan(query(spark, zones["sample"])))
    )
    assert read_schemas and not any(column in read_schemas for column in unused)


@pytest.mark.parametrize(
    "time",
    ["id", "7", "CAST(NULL AS int)"],
    ids=["spread out", "one burst", "no times"],
)
def test_timeline_distributes_hot_key(spark, time):
    df = make_skewed_df(spark).withColumn("time", expr(time))
    numbered_df = Timeline("key", ["time"]).annotate(df, totals={"number": lit(1)})
    assert largest_task_share(numbered_df) < 0.2
    assert rows_of(numbered_df.filter("key = -1").select("number")) == [
        (number,) for number in range(1, 40_001)
    ]


def test_hot_key_detection_uses_absolute_row_count(spark):
    keys_df = spark.range(60_000_000).select(greatest("id", lit(25_000)).alias("key"))
    marked_df = HotKeys(keys_df, "key").mark(spark.range(24_990, 25_010).toDF("key"))
    assert rows_of(marked_df.filter(isnotnull(SALT_BUCKETS_COLUMN)).select("key")) == [
        (25_000,)
    ]


def test_large_basket_pairs_are_distributed_across_tasks(spark):
    basket_df = (
        make_skewed_df(spark)
        .filter("id < 600")
        .selectExpr("1 AS basket", "id AS item_1", "6 AS blocks")
    )
    pairs_df = _extend_itemsets(basket_df, ["item_1", "item_2"])
    assert pairs_df.count() == 600 * 599 // 2 and largest_task_share(pairs_df) < 0.3


def test_salted_lookup_distributes_hot_key_without_aqe_skew_join_and_preserves_rows(
    spark,
):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", False)
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(-1, 5_000).select(col("id").alias("key"), F.hex("id"))
    joined_df = salted_lookup(
        skewed_df, lookup_df, "key", census=skewed_df, spread_by="id"
    )
    assert largest_task_share(joined_df) < 0.2
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select(*joined_df.columns)
    )


def test_small_table_is_broadcast_instead_of_salted(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    plan = get_physical_plan(
        salted_lookup(df, spark.range(3).toDF("key"), "key", census=df, spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_seen_ids_are_not_shuffled_when_batch_is_too_large_to_broadcast(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/table")
    ids_df = make_skewed_df(spark).select(nullifzero("id").cast("string").alias("id"))
    for batch_size, expected_unseen in [(1_000, 1_000), (3_000, 2_000), (3_000, 0)]:
        with table.commit() as commit:
            assert (
                register_unseen_ids(commit, ids_df.limit(batch_size), "id").count()
                == expected_unseen
            )

    plan = get_physical_plan(
        exclude_seen_ids(ids_df.toDF("seen_id"), table.read(SEEN_IDS))
    )
    join_to_scan_plan = re.search(
        r"LeftSemi(.*?)FileScan.*?Bucketed: true", plan, re.DOTALL
    )[1]
    assert "Exchange" not in join_to_scan_plan and "Broadcast" not in plan


def test_lookup_against_aggregated_table_distributes_hot_key(spark):
    skewed_df = make_skewed_df(spark)
    for conf_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        spark.conf.set(f"spark.sql.adaptive.{conf_key}", "100k")
    assert (
        largest_task_share(lookup(skewed_df, skewed_df.groupBy("key").count(), "key"))
        < 0.2
    )


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (2**20, 1_010)])
def test_hash_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    hashes_df = spark.range(1_000).select(xxhash64("id"))
    matched, unmatched = map(
        rows_of,
        split_by_hash_filter(spark.range(20_000), xxhash64("id"), hashes_df, words),
    )
    assert sorted(matched + unmatched) == [(n,) for n in range(20_000)]
    assert matched[:1_000] == [(n,) for n in range(1_000)] and len(matched) <= most
