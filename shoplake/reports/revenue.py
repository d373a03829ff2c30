"""Revenue reports on completed orders: daily trend, category rollup and restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    grouping,
    lag,
    lead,
    max_by,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
)

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.calendar import period_start
from shoplake.functions.measures import (
    line_value,
    to_money,
    money_sum,
    coalesce_zero,
    safe_divide,
)
from shoplake.layouts import DELETE, ORDERS
from shoplake.operators.feed import (
    arrived_before,
    filter_valid_changes,
    feed_position,
    parse_columns,
)
from shoplake.operators.joins import salted_lookup
from shoplake.operators.orders import is_completed, join_order_lines
from shoplake.sources.raw_zone import RawZone


def find_restatements(feed: DataFrame, close: datetime) -> DataFrame:
    """Return the days before ``close`` whose current order count or revenue differs from its value at ``close``."""
    is_booked = (col("op") != DELETE) & is_completed() & (col("order_date") < close)
    entry = when(
        is_booked, struct(to_date("order_date").alias("order_day"), "total_amount")
    )
    snapshots = array(
        max_by(entry, when(arrived_before(close), feed_position())),
        max_by(entry, feed_position()),
    )
    is_at_close = col("state") == 0
    amount = col("entry.total_amount")
    return (
        parse_columns(filter_valid_changes(feed, ORDERS), ORDERS)
        .groupBy("order_id")
        .agg(snapshots.alias("entries"))
        .select(posexplode("entries").alias("state", "entry"))
        .filter(col("entry").isNotNull())
        .groupBy("entry.order_day")
        .agg(
            count_if(is_at_close).alias("orders_then"),
            count_if(~is_at_close).alias("orders_now"),
            money_sum(when(is_at_close, amount)).alias("revenue_then"),
            money_sum(when(~is_at_close, amount)).alias("revenue_now"),
        )
        .withColumn(
            "revenue_change", to_money(col("revenue_now") - col("revenue_then"))
        )
        .filter(
            (col("orders_then") != col("orders_now")) | (col("revenue_change") != 0)
        )
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with a rolling seven-day sum, month-to-date total and week-over-week change.

    The windows run over daily totals, so their size is bounded by the number of days.
    """
    day_window = Window.orderBy("order_day")
    totals = (
        orders.filter(is_completed() & col("order_date").isNotNull())
        .groupBy(to_date("order_date").alias("order_day"))
        .agg(F.sum("total_amount").alias("total"))
        .withColumn(
            "until",
            coalesce(date_sub(lead("order_day").over(day_window), 1), "order_day"),
        )
    )
    daily = totals.select(
        "total", posexplode(sequence("order_day", "until")).alias("gap", "order_day")
    ).select(
        "order_day", to_money(when(col("gap") == 0, col("total"))).alias("revenue")
    )
    month_window = Window.partitionBy(period_start("order_day", "month")).orderBy(
        "order_day"
    )
    prior_week_revenue = lag("revenue", 7).over(day_window)
    return daily.withColumns(
        {
            "revenue_7d": to_money(
                F.sum("revenue").over(day_window.rowsBetween(-6, 0))
            ),
            "month_to_date": to_money(F.sum("revenue").over(month_window)),
            "weekly_change": safe_divide(
                col("revenue") - prior_week_revenue, prior_week_revenue
            ),
        }
    )


def category_rollup(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, units, orders and buyers by category and month, by each alone, and overall.

    Aggregation runs in stages: per order, per buyer, then per group. Each stage reduces the row count and turns a
    distinct count into a plain count, whereas a cube with two distinct counts would expand every line item twelvefold.
    """
    completed = orders.filter(is_completed()).withColumn(
        "order_month", period_start("order_date", "month")
    )
    categories = products.select("product_id", "category")
    lines = salted_lookup(
        join_order_lines(completed, items),
        categories,
        "product_id",
        census=items,
        spread_by="order_id",
    )

    order_keys = ["order_id", "user_id", "order_month"]
    per_order = lines.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg(
        (grouping("category") == 0).alias("by_category"),
        F.sum(line_value()).alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    buyer_keys = ["user_id", "category", "by_category"]
    per_buyer = per_order.groupingSets(
        [[*buyer_keys, "order_month"], buyer_keys], *buyer_keys, "order_month"
    ).agg(
        (grouping("order_month") == 0).alias("by_month"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        count("*").alias("orders"),
    )
    grain = (
        when(col("by_category") & col("by_month"), "category_month")
        .when(col("by_category"), "category")
        .when(col("by_month"), "month")
        .otherwise("total")
    )
    return per_buyer.groupBy(grain.alias("grain"), "category", "order_month").agg(
        money_sum("revenue", 28).alias("revenue"),
        coalesce_zero(F.sum("units")).alias("units"),
        F.sum("orders").alias("order_count"),
        count("user_id").alias("buyer_count"),
    )


def daily_revenue_restatement(
    spark: SparkSession, raw_dir: str, close: datetime = LAST_MONTH_END
) -> DataFrame:
    """Report the days restated after a month-end close by late completions, cancellations, corrections or deletes.

    The ``*_then`` columns use only the changes that arrived before ``close``; the ``*_now`` columns use all changes.
    """
    return find_restatements(RawZone(spark, raw_dir).feed(ORDERS), close)


def revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the daily revenue time series for the dashboard.

    The series runs from the first to the last day with a completed live order, with gaps filled with 0.
    ``weekly_change`` is relative to the same weekday a week earlier.
    """
    return compute_revenue_trend(RawZone(spark, raw_dir).live(ORDERS))


def category_revenue_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report sales by product category and month, with subtotals and a grand total.

    ``grain`` is the row's aggregation level, which distinguishes a subtotal's null from an unknown category or date.
    Order and buyer counts are distinct at every level.
    """
    raw = RawZone(spark, raw_dir)
    return category_rollup(raw.live(ORDERS), raw.items(), raw.products())
