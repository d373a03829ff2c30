"""Transformations for orders, order lines and buyer details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
    try_divide,
)

from shoplake.layouts import DELETE, ORDERS
from shoplake.operators.feed import newest_first, parse_columns
from shoplake.operators.joins import lookup, salted_lookup
from shoplake.operators.ranking import first_per_key

# Maps each user column in the fact table to its source column in the user table.
USER_DETAILS = {"user_name": "name", "user_email": "email", "user_status": "status"}


def is_completed() -> Column:
    return col("order_status") == "completed"


def is_cancelled() -> Column:
    return col("order_status") == "cancelled"


def latest_by_order_date(feed: DataFrame) -> DataFrame:
    """Return the version of each order with the latest ``order_date``, breaking ties by latest feed position.

    Deletes are ignored rather than applied, so a deleted order is retained with its last values. To get only the
    orders that still exist, use :func:`shoplake.operators.feed.current_snapshot`.
    """
    versions = parse_columns(feed.filter(col("op") != DELETE), ORDERS)
    sort_order = [desc_nulls_last("order_date"), *newest_first()]
    return first_per_key(versions, [ORDERS.key], sort_order).select(*ORDERS.columns)


def with_user_details(
    orders: DataFrame, users: DataFrame, order_feed: DataFrame, *extra_cols: str
) -> DataFrame:
    """Enrich orders with user details and ``extra_cols``, which are null for unmatched users.

    Multiple rows for a user duplicate that user's orders. ``order_feed`` is the source feed of ``orders`` and is only
    used to detect hot user ids.
    """
    details = users.select(
        "user_id",
        *(col(column).alias(name) for name, column in USER_DETAILS.items()),
        *extra_cols
    )
    return salted_lookup(
        orders, details, "user_id", census=order_feed, spread_by="order_id"
    )


def join_order_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Inner-join order lines to their orders on ``order_id``."""
    return lookup(order_items, orders, "order_id", "inner")


def to_basket_items(order_lines: DataFrame) -> DataFrame:
    """Convert order lines to the ``basket`` and ``item`` schema expected by :mod:`shoplake.operators.baskets`."""
    return order_lines.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    ).dropna()


def status_summary(orders: DataFrame) -> DataFrame:
    """Compute the order count and average value per status, ranked by count.

    The unpartitioned window only processes one row per status.
    """
    rank_window = Window.orderBy(desc("count"), asc_nulls_last("order_status"))
    # avg() would round to six decimals first, and rounding twice can be off by a cent.
    avg_value = try_divide(F.sum("total_amount"), count("total_amount"))
    return (
        orders.groupBy("order_status")
        .agg(
            count("*").alias("count"),
            avg_value.cast("decimal(11,2)").alias("avg_value"),
        )
        .withColumn("sort_position", row_number().over(rank_window))
    )
