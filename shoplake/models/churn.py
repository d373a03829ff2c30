"""Churn prediction for engaged users, based on the recency of their activity."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
)

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import coalesce_zero
from shoplake.layouts import (
    CHURNED_STATUSES,
    ENGAGED_STATUSES,
    INSERT,
    ORDERS,
    UPDATE,
    USERS,
)
from shoplake.models.classifier import Classifier
from shoplake.operators.feed import arrived_before, current_snapshot, parse_columns
from shoplake.scratch import scratch_path
from shoplake.sources.raw_zone import RawZone

CHURN_CLASSIFIER = Classifier(
    "churned",
    "churn_score",
    numbers=(
        "tenure",
        "since_order",
        "since_visit",
        "orders",
        "recent_orders",
        "recent_events",
    ),
    categories=("status",),
)

HORIZON = timedelta(days=30)
"""Training features are computed this long before the cutoff; labels cover the period from then to the cutoff."""

_RECENT_WINDOW = timedelta(days=28)


def engaged_users(
    user_feed: DataFrame, order_feed: DataFrame, raw_events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return point-in-time features for users engaged at ``as_of``, ignoring data that arrived later."""
    users = current_snapshot(user_feed.filter(arrived_before(as_of)), USERS).filter(
        col("status").isin(*ENGAGED_STATUSES)
    )
    order_stats = (
        parse_columns(
            order_feed.filter(arrived_before(as_of) & (col("op") == INSERT)), ORDERS
        )
        .filter(col("order_date") < as_of)
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            count_if(col("order_date") >= as_of - _RECENT_WINDOW).alias(
                "recent_orders"
            ),
            F.max("order_date").alias("last_order"),
        )
    )
    event_stats = (
        raw_events.filter(col("landed_at") < as_of)
        .groupBy("user_id")
        .agg(
            count_if(col("landed_at") >= as_of - _RECENT_WINDOW).alias("recent_events"),
            F.max("landed_at").alias("last_visit"),
        )
    )

    def log_days_since(timestamp: Column) -> Column:
        """Return log1p of the days since ``timestamp``. Nulls default to the start of the recent window."""
        return log1p(
            greatest(
                datediff(lit(as_of), coalesce(timestamp, lit(as_of - _RECENT_WINDOW))),
                lit(0),
            )
        )

    return (
        users.join(order_stats, "user_id", "left")
        .join(event_stats, "user_id", "left")
        .select(
            "user_id",
            "status",
            log_days_since(col("created_at")).alias("tenure"),
            log_days_since(greatest("last_order", "created_at")).alias("since_order"),
            log_days_since(greatest("last_visit", "last_order", "created_at")).alias(
                "since_visit"
            ),
            *(
                log1p(coalesce_zero(name)).alias(name)
                for name in ("orders", "recent_orders", "recent_events")
            ),
        )
    )


def with_churn_label(users: DataFrame, later_changes: DataFrame) -> DataFrame:
    """Add the ``churned`` label, which is true if any of the changes sets the user to a churned status."""
    churn_changes = later_changes.filter(
        col("op").isin(INSERT, UPDATE) & col("status").isin(*CHURNED_STATUSES)
    )
    churned_users = (
        churn_changes.select("user_id").distinct().withColumn("churned", lit(True))
    )
    return users.join(churned_users, "user_id", "left").fillna({"churned": False})


def predict_churn(raw: RawZone, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on data before ``cutoff``, save the model, and score the users who are engaged at the cutoff."""
    sources = raw.feed(USERS), raw.feed(ORDERS), raw.events()
    changes = raw.changes(USERS)
    train_as_of = cutoff - HORIZON
    horizon_changes = changes.filter(
        ~arrived_before(train_as_of) & arrived_before(cutoff)
    )
    train_df = with_churn_label(engaged_users(*sources, train_as_of), horizon_changes)
    test_df = with_churn_label(
        engaged_users(*sources, cutoff), changes.filter(~arrived_before(cutoff))
    )
    return CHURN_CLASSIFIER.backtest(train_df, test_df, "user_id", model_path)


def churn_prediction(
    spark: SparkSession, raw_dir: str, cutoff: datetime = LAST_MONTH_END
) -> DataFrame:
    """Return each engaged user's churn score at the cutoff and whether they churned afterwards.

    Data that arrived at or after the cutoff is used only for the ``churned`` label, never for training or scoring.
    """
    return predict_churn(
        RawZone(spark, raw_dir), cutoff, scratch_path(spark, "churn_model")
    )
