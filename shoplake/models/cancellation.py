"""Cancellation risk for new orders, predicted from order amount, time of day and buyer history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, hour, log, min_by, struct, when

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import coalesce_zero
from shoplake.layouts import DELETE, INSERT, ORDERS
from shoplake.models.classifier import Classifier
from shoplake.operators.feed import (
    arrived_before,
    filter_valid_changes,
    feed_position,
    parse_columns,
)
from shoplake.operators.joins import salted_lookup
from shoplake.operators.orders import is_cancelled
from shoplake.scratch import materialize, scratch_path
from shoplake.sources.raw_zone import RawZone

CANCELLATION_CLASSIFIER = Classifier(
    "cancelled",
    "risk_score",
    numbers=("log_amount", "buyer_log_odds"),
    categories=("time_of_day", "has_amount"),
)

SETTLING_TIME = timedelta(days=7)
"""Default minimum age of a training order. Many cancellations of newer orders have not happened yet."""

# Smooth each buyer's cancellation rate with this many pseudo-orders at the shop-wide mean rate.
_PRIOR_ORDERS = 4


def order_features(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the first feed row of each order with its features, ``cancelled`` and ``cancelled_by_cutoff``.

    Buyer history covers the buyer's other orders as of the cutoff, excluding the order itself to avoid target leakage.
    """
    is_cancellation = (col("op") != DELETE) & is_cancelled()
    orders = materialize(
        parse_columns(filter_valid_changes(feed, ORDERS), ORDERS)
        .groupBy("order_id")
        .agg(
            min_by(
                struct("op", "file_time", "user_id", "order_date", "total_amount"),
                feed_position(),
            ).alias("first"),
            (count_if(is_cancellation) > 0).alias("cancelled"),
            (count_if(is_cancellation & arrived_before(cutoff)) > 0).alias(
                "cancelled_by_cutoff"
            ),
        )
        .select("order_id", "first.*", "cancelled", "cancelled_by_cutoff")
    )
    arrived_flag = arrived_before(cutoff).cast("int")
    cancelled_flag = col("cancelled_by_cutoff").cast("int")
    buyer_stats = orders.groupBy("user_id").agg(
        F.sum(arrived_flag).alias("buyer_orders"),
        F.sum(cancelled_flag).alias("buyer_cancellations"),
    )
    mean_rate = orders.agg(
        (F.sum(cancelled_flag) + 1) / (F.sum(arrived_flag) + 2)
    ).scalar()
    smoothed_rate = (
        coalesce_zero(col("buyer_cancellations") - cancelled_flag)
        + _PRIOR_ORDERS * mean_rate
    ) / (coalesce_zero(col("buyer_orders") - arrived_flag) + _PRIOR_ORDERS)
    log_amount = log(when(col("total_amount") > 0, col("total_amount") / 100))
    return salted_lookup(
        orders, buyer_stats, "user_id", census=orders, spread_by="order_id"
    ).withColumns(
        {
            "log_amount": log_amount,
            "has_amount": log_amount.isNotNull(),
            "time_of_day": floor(hour("order_date") / 2).cast("string"),
            "buyer_log_odds": -log(1 / smoothed_rate - 1),
        }
    )


def predict_cancellations(
    raw: RawZone,
    cutoff: datetime,
    model_path: str,
    settling_time: timedelta = SETTLING_TIME,
) -> DataFrame:
    """Train on the orders that had settled by ``cutoff``, save the model, and score the orders placed since."""
    orders = order_features(raw.feed(ORDERS), cutoff).filter(col("op") == INSERT)
    settled_orders = orders.filter(arrived_before(cutoff - settling_time))
    train_df = settled_orders.withColumn("cancelled", col("cancelled_by_cutoff"))
    return CANCELLATION_CLASSIFIER.backtest(
        train_df, orders.filter(~arrived_before(cutoff)), "order_id", model_path
    )


def order_cancellation_risk(
    spark: SparkSession,
    raw_dir: str,
    cutoff: datetime = LAST_MONTH_END,
    settling_time: timedelta = SETTLING_TIME,
) -> DataFrame:
    """Return the risk score and cancellation label of each order placed at or after the cutoff.

    Scores use only the order as inserted and data that arrived before the cutoff. Orders within ``settling_time``
    before the cutoff count towards buyer history but are excluded from training, since their labels are not yet final.
    """
    model_path = scratch_path(spark, "cancellation_model")
    return predict_cancellations(
        RawZone(spark, raw_dir), cutoff, model_path, settling_time
    )
