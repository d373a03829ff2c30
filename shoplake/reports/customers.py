"""Customer reports: lifetime value and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    months_between,
    when,
)

from shoplake.functions.calendar import period_start
from shoplake.functions.measures import to_money, money_sum, coalesce_zero, safe_divide
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.events import timed_events
from shoplake.operators.orders import is_completed
from shoplake.operators.ranking import add_cumulative_counts
from shoplake.scratch import materialize
from shoplake.sources.raw_zone import RawZone


def build_customer_overview(
    users: DataFrame, orders: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Return one row per user with completed order totals, browsing activity and lifetime value quintile."""
    order_stats = (
        orders.filter(is_completed())
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("value"),
            F.max("order_date").alias("latest"),
        )
    )
    customers = materialize(
        users.join(order_stats, "user_id", "left").select(
            "user_id",
            "status",
            coalesce_zero("orders").alias("completed_orders"),
            to_money("value").alias("lifetime_value"),
            col("latest").alias("last_order_date"),
        )
    )
    event_stats = (
        timed_events(raw_events, "user_id", "session_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("session_id").alias("session_count"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return (
        customers.join(event_stats, "user_id", "left")
        .fillna(0, ["event_count", "session_count"])
        .withColumn("value_quintile", _quintile(customers, "lifetime_value"))
    )


def _quintile(df: DataFrame, column: str) -> Column:
    """Assign a quintile (1 to 5) by the share of rows with a strictly lower value, using five exact cut points."""
    ranks = add_cumulative_counts(df.groupBy(column).count(), [], [column])
    quintile = (call_function("div", 5 * col("below"), col("total")) + 1).cast("int")
    minima = ranks.groupBy(quintile.alias("quintile")).agg(
        F.min(column).alias("lowest")
    )
    bounds = minima.agg(
        array(*(F.min(when(col("quintile") >= n, col("lowest"))) for n in range(1, 6)))
    ).scalar()
    return coalesce(*(when(col(column) >= bounds[n - 1], n) for n in range(5, 0, -1)))


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue by sign-up month and months since sign-up."""
    user_cohorts = users.filter(col("created_at").isNotNull()).select(
        "user_id", period_start("created_at", "month").alias("cohort_month")
    )
    monthly_spend = (
        orders.filter(is_completed())
        .groupBy("user_id", period_start("order_date", "month").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return (
        monthly_spend.join(user_cohorts, "user_id")
        .filter(col("order_month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            months_between("order_month", "cohort_month")
            .cast("int")
            .alias("month_offset"),
        )
        .agg(count("*").alias("buyers"), money_sum("spent").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", safe_divide("buyers", "cohort_size"))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "buyers",
            "retention",
            "revenue",
        )
    )


def customer_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the profile, lifetime order totals and browsing activity of every non-deleted user.

    Only completed orders count towards lifetime value. ``value_quintile`` ranges from 1 (lowest) to 5, and tied users
    get the same quintile.
    """
    raw = RawZone(spark, raw_dir)
    return build_customer_overview(raw.live(USERS), raw.live(ORDERS), raw.events())


def signup_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly buyers, retention and revenue for each sign-up month cohort.

    Cohorts include only non-deleted users with a parseable sign-up time, and only completed orders count. Months in
    which a cohort made no purchases are omitted.
    """
    raw = RawZone(spark, raw_dir)
    return cohort_retention(raw.live(USERS), raw.live(ORDERS))
