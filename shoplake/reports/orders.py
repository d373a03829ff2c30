"""Order lifecycle reports: point-in-time buyer details, status transitions, pending backlog and reconciliation."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    timestamp_micros,
    when,
)

from shoplake.defaults import FIRST_DAY, LAST_DAY
from shoplake.functions.calendar import day_range, micros, micros_between
from shoplake.functions.measures import line_value, money_sum, coalesce_zero
from shoplake.functions.parsing import parse_time
from shoplake.layouts import DELETE, ORDERS, USERS
from shoplake.operators.as_of import day_end_spans, explode_days, join_as_of
from shoplake.operators.feed import is_load, with_previous
from shoplake.operators.joins import join_null_safe, union_all
from shoplake.operators.orders import USER_DETAILS
from shoplake.operators.ranking import exact_median
from shoplake.operators.scd2 import build_history
from shoplake.scratch import materialize
from shoplake.sources.raw_zone import RawZone

_MIN_TIME_MICROS = -(2**62)


def with_user_at_order_time(
    orders: DataFrame, user_feed: DataFrame, load_time: datetime
) -> DataFrame:
    """Add the buyer's attributes as of ``order_date``. Orders that predate the initial load use the load row."""
    user_cols = ["user_id", *USER_DETAILS.values()]
    post_load_versions = build_history(user_feed, USERS).select(
        *user_cols,
        col("effective_date").alias("version_start"),
        greatest("effective_date", lit(load_time)).alias("effective_date"),
        "expiration_date",
    )
    pre_load_versions = user_feed.filter(is_load()).select(
        *user_cols,
        lit(load_time).alias("version_start"),
        timestamp_micros(lit(_MIN_TIME_MICROS)).alias("effective_date"),
        lit(load_time).alias("expiration_date"),
    )
    value_cols = {
        name: col(column)
        for name, column in {**USER_DETAILS, "version_start": "version_start"}.items()
    }
    return join_as_of(
        orders,
        post_load_versions.unionByName(pre_load_versions),
        "user_id",
        "order_date",
        value_cols,
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count the transitions between each pair of statuses, with the mean and median hours since the order date."""
    status_cols = ["from_status", "to_status"]
    age_hours = micros_between(parse_time("order_date"), "changed_at") / micros(
        timedelta(hours=1)
    )
    transitions = materialize(
        with_previous(feed, ORDERS, ["order_status"])
        .filter((col("op") != DELETE) & (col("previous") != struct("order_status")))
        .select("previous.order_status", "order_status", "order_id", age_hours)
        .toDF(*status_cols, "order_id", "hours")
    )
    counts = transitions.groupBy(*status_cols).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        avg("hours").alias("mean_hours"),
    )
    medians = exact_median(transitions, status_cols, "hours")
    return join_null_safe(
        counts, medians.withColumnRenamed("median", "median_hours"), status_cols, "left"
    )


def pending_backlog(feed: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the count, total amount and earliest order date of the orders pending at the end of each day."""
    pending_versions = build_history(feed, ORDERS).filter(
        col("order_status") == "pending"
    )
    spans = (
        day_end_spans(pending_versions, first_day, last_day)
        .groupBy("from_day", "to_day")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("amount"),
            F.min("order_date").alias("oldest"),
        )
    )
    return (
        union_all(
            [
                explode_days(spans, "report_day"),
                day_range(feed.sparkSession, first_day, last_day, "report_day"),
            ]
        )
        .groupBy("report_day")
        .agg(
            coalesce_zero(F.sum("orders")).alias("pending_orders"),
            money_sum("amount").alias("pending_amount"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order ids whose total and line items do not reconcile, each with the first matching ``finding``."""
    all_priced = count(line_value()) == count("*")
    line_totals = items.groupBy("order_id").agg(
        count("*").alias("lines"),
        when(all_priced, F.sum(line_value()))
        .cast("decimal(28,2)")
        .alias("lines_amount"),
    )
    difference = (col("total_amount") - col("lines_amount")).cast("decimal(28,2)")
    finding = (
        when(col("exists").isNull(), "no_order")
        .when(col("lines").isNull(), "no_lines")
        .when(difference.isNull(), "unknown_amount")
        .when(difference != 0, "mismatch")
    )
    return (
        orders.withColumn("exists", lit(True))
        .join(line_totals, "order_id", "full_outer")
        .select(
            "order_id",
            finding.alias("finding"),
            coalesce_zero("lines").alias("line_count"),
            "total_amount",
            "lines_amount",
            difference.alias("difference"),
        )
        .filter(col("finding").isNotNull())
    )


def orders_as_of_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join each live order to the version of its buyer that was valid when the order was placed.

    The buyer's columns are null if the order has no date, or if the user did not exist at that time.
    """
    raw = RawZone(spark, raw_dir)
    return with_user_at_order_time(
        raw.live(ORDERS).select(*ORDERS.columns), raw.feed(USERS), raw.load_time
    )


def order_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report status transitions with their mean and exact median order age, to show where orders drop off.

    Age is the hours from the order date to the arrival of the change. A re-insert after a delete is not a transition.
    """
    return status_transitions(RawZone(spark, raw_dir).feed(ORDERS))


def pending_orders_backlog(
    spark: SparkSession,
    raw_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Reconstruct the end-of-day backlog of pending orders from the change feed.

    Orders that enter and leave the pending status on the same day are not counted. Days with no backlog report zeros.
    """
    return pending_backlog(RawZone(spark, raw_dir).feed(ORDERS), first_day, last_day)


def order_totals_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report live orders that do not reconcile with their line items, and orphaned line items with no live order.

    ``finding`` is ``no_order``, ``no_lines``, ``unknown_amount`` (a total, price or quantity is missing) or
    ``mismatch``.
    """
    raw = RawZone(spark, raw_dir)
    return reconcile_totals(raw.live(ORDERS), raw.items())
