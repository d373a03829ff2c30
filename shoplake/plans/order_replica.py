"""Replicate the source orders table and purge cancelled orders along with their line items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit, max_by, struct

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import coalesce_zero
from shoplake.joblog import Metrics, log_metrics
from shoplake.layouts import DELETE, ORDERS
from shoplake.operators.feed import filter_valid_changes, feed_position, parse_columns
from shoplake.operators.merging import filter_matching_rows
from shoplake.operators.orders import is_cancelled
from shoplake.operators.ranking import top_n
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.partitioning import partition_by_day, partition_by_key
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone


def orders_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, location, partition_by_day("order_day", "order_date", (ORDERS.key,))
    )


def rebuild_orders(feed: DataFrame, target: str) -> Table:
    """Overwrite the table with the latest state and ``change_count`` of each non-deleted order."""
    latest_change = max_by(
        struct("op", *ORDERS.attributes, "changed_at"), feed_position()
    )
    orders = (
        parse_columns(filter_valid_changes(feed, ORDERS), ORDERS)
        .groupBy(ORDERS.key)
        .agg(latest_change.alias("newest"), count("*").alias("change_count"))
        .select(ORDERS.key, "newest.*", "change_count")
    )
    return orders_table(feed.sparkSession, target).replace(
        orders.filter(col("op") != DELETE).drop("op")
    )


def purge_cancelled_orders(orders: Table, items: Table, cutoff: datetime) -> Metrics:
    """Delete cancelled orders dated before ``cutoff`` and their lines. Return the deleted row count for each table.

    Lines are deleted first, so a failure between the two deletes leaves no orphaned lines, and the next run
    finds the same orders and completes the purge.
    """
    with orders.commit() as order_commit:
        expired_orders = order_commit.read().filter(
            is_cancelled() & (col("order_date") < cutoff)
        )
        keys_to_delete = materialize(expired_orders.select(ORDERS.key))
        with items.commit() as item_commit:
            lines_removed = item_commit.delete(keys_to_delete)
        orders_removed = order_commit.delete(keys_to_delete)
    return log_metrics(
        "purge", orders_removed=orders_removed, order_items_removed=lines_removed
    )


def preview_purge(orders: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` oldest cancelled orders, each with the number of lines a purge would delete."""
    sort_order = [asc_nulls_last("order_date"), "order_id"]
    cancelled = orders.filter(is_cancelled()).select(
        "order_id", "order_date", "total_amount"
    )
    oldest_orders = materialize(top_n(cancelled, sort_order, limit, "sort_position"))
    line_counts = (
        filter_matching_rows(items, oldest_orders, ["order_id"])
        .groupBy("order_id")
        .count()
    )
    return oldest_orders.join(line_counts, "order_id", "left").select(
        "order_id",
        "sort_position",
        "order_date",
        "total_amount",
        coalesce_zero("count").alias("line_count"),
    )


def orders_live_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the current orders after applying the full change feed, including deletes.

    The latest change wins even if it backdates the order, and a change after a delete restores the order.
    """
    return rebuild_orders(
        RawZone(spark, raw_dir).feed(ORDERS), scratch_path(spark, "orders")
    ).read()


def cancelled_orders_purge(
    spark: SparkSession, raw_dir: str, cutoff: datetime = LAST_MONTH_END
) -> DataFrame:
    """Run the purge and return the remaining orders and order lines.

    ``table_name`` identifies each row's source table. Orders without a parseable date are retained, as are lines that
    were already orphaned.
    """
    raw = RawZone(spark, raw_dir)
    orders = orders_table(spark, scratch_path(spark, "orders")).replace(
        raw.live(ORDERS)
    )
    items = Table(
        spark, scratch_path(spark, "order_items"), partition_by_key(spark, ORDERS.key)
    ).replace(raw.items())
    purge_cancelled_orders(orders, items, cutoff)

    def read_remaining_rows(
        table: Table, table_name: str, key_col: str, amount_col: str
    ) -> DataFrame:
        columns = [
            lit(table_name).alias("table_name"),
            col(key_col).alias("record_id"),
            "order_id",
        ]
        return table.read().select(*columns, col(amount_col).alias("amount"))

    return read_remaining_rows(
        orders, "orders", "order_id", "total_amount"
    ).unionByName(read_remaining_rows(items, "order_items", "item_id", "price_at_time"))


def oldest_cancelled_orders(
    spark: SparkSession, raw_dir: str, limit: int = 50
) -> DataFrame:
    """Return the next batch of cancelled orders to purge.

    The batch holds the first ``limit`` orders by date, nulls last, each with its line count.
    """
    raw = RawZone(spark, raw_dir)
    return preview_purge(raw.live(ORDERS), raw.items(), limit)
