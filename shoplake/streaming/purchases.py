"""Stream-stream join of purchase events and new orders, used to detect purchases with no matching order."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import REPLAY_CUTOFFS
from shoplake.functions.calendar import time_bucket
from shoplake.functions.measures import is_event
from shoplake.layouts import INSERT, ORDERS
from shoplake.operators.events import drop_missing_event_ids, with_event_time
from shoplake.operators.feed import parse_columns
from shoplake.operators.merging import filter_new_rows
from shoplake.scratch import materialize, scratch_path
from shoplake.session import overriding
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import Commit, Table
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.runner import (
    CATCH_UP,
    EVERY_MINUTE,
    checkpoint_path,
    replay_in_order,
    state_store_settings,
    stream_into,
)
from shoplake.streaming.timeliness import deduplicate_on_time_rows

CHECKOUT_TIME = timedelta(minutes=10)
"""Maximum time from a purchase event to the order date of a matching order."""

_PURCHASE_COLUMNS = ("event_id", "user_id", "event_time")


def start_matching(
    raw_events: DataFrame,
    order_changes: DataFrame,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
) -> list[StreamingQuery]:
    """Join each purchase to every order the same user places within ``CHECKOUT_TIME`` and append the results.

    An unmatched purchase is appended with null order columns once the watermark rules out a match. The join key is
    user and time bucket, which spreads a hot user's state across partitions and compares only rows close in time.
    """
    purchases = with_event_time(drop_missing_event_ids(raw_events)).filter(
        is_event("purchase") & col("user_id").isNotNull()
    )
    purchases = deduplicate_on_time_rows(
        purchases, "event_time", "landed_at", "event_id", "user_id"
    )
    orders = parse_columns(
        order_changes.filter((col("op") == INSERT) & col("user_id").isNotNull()), ORDERS
    )
    orders = deduplicate_on_time_rows(
        orders, "order_date", "file_time", "order_id", "user_id"
    )

    bucket = time_bucket("order_date", CHECKOUT_TIME)
    candidates = orders.withColumnRenamed("user_id", "buyer_id").withColumn(
        "slot", explode(array(bucket - 1, bucket))
    )
    join_conditions = [
        col("user_id") == col("buyer_id"),
        col("purchase_slot") == col("slot"),
        col("order_date") >= col("event_time"),
        col("order_date") <= col("event_time") + CHECKOUT_TIME,
    ]
    matches = (
        purchases.withColumn("purchase_slot", time_bucket("event_time", CHECKOUT_TIME))
        .join(candidates, join_conditions, "left_outer")
        .select(*_PURCHASE_COLUMNS, "order_id", "order_date")
    )
    table = Table(
        raw_events.sparkSession,
        target_path,
        partition_by_day("event_day", "event_time"),
    )
    with overriding(table.spark, state_store_settings(interval)):
        return [stream_into(table, matches, _append_repartitioned, interval)]


def _append_repartitioned(commit: Commit, matches: DataFrame) -> None:
    """Append matches using the adaptive query execution (AQE) setting of the table's session.

    Stateful streams run without AQE, so Spark would ignore the table's hint to rebalance by day and every join task
    would write one file per day. The join is already planned at this point, so AQE affects only the write.
    """
    aqe_key = "spark.sql.adaptive.enabled"
    with overriding(
        matches.sparkSession, {aqe_key: commit.table.spark.conf.get(aqe_key)}
    ):
        commit.append(matches)


def finish_matching(spark: SparkSession, target_path: str) -> None:
    """Append the unmatched purchases left in the join state. Call only after both streams have stopped permanently."""
    table = Table(spark, target_path)
    state = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(checkpoint_path(table))
    )
    with table.commit() as commit:
        pending_purchases = materialize(
            state.select(
                *(col("value")[name].alias(name) for name in _PURCHASE_COLUMNS)
            )
        )
        null_order_columns = {
            "order_id": lit(None).cast("string"),
            "order_date": lit(None).cast("timestamp"),
        }
        existing = commit.read(partitions=commit.partitions_of(pending_purchases))
        commit.append(
            filter_new_rows(pending_purchases, existing, _PURCHASE_COLUMNS).withColumns(
                null_order_columns
            )
        )


def stream_purchase_order_match(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay the event and order streams and return the matched and unmatched purchases.

    Only on-time purchases and order inserts are joined; see :mod:`shoplake.streaming.timeliness`.
    """
    raw = RawZone(spark, raw_dir)
    path = scratch_path(spark, "purchase_orders")
    raw_events = raw.events().select(
        "event_id", "user_id", "event_type", "event_timestamp", "landed_at"
    )
    inputs = (raw_events, "landed_at"), (raw.changes(ORDERS), "file_time")
    replay_in_order(
        lambda events, orders: start_matching(events, orders, path, CATCH_UP),
        *inputs,
        cuts=cuts
    )
    finish_matching(spark, path)
    return Table(spark, path).read()
