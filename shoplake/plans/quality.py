"""Data quality checks on the curated tables, with stored results for every run and an alert for every failed rule."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from shoplake.defaults import RUN_TIME
from shoplake.functions.measures import to_money, coalesce_zero
from shoplake.joblog import log
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.orders import USER_DETAILS
from shoplake.operators.quality import (
    QualityRule,
    find_mismatches,
    evaluate,
    profile_columns,
)
from shoplake.plans.fact_orders import fact_rows
from shoplake.plans.user_dimension import build_dimension_rows
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

ALERTS = "alerts"
"""The part of a results table that holds one record per failed rule per run, for a notifier to consume."""

FACT_RULES = (
    *(
        QualityRule("completeness", column)
        for column in (*ORDERS.columns, *USER_DETAILS)
    ),
    QualityRule("uniqueness", "order_id"),
    QualityRule("row_count"),
)


class QualityGateError(RuntimeError):
    """Raised when a rule fails and the quality gate is enabled."""


def check_quality(
    df: DataFrame,
    rules: Sequence[QualityRule],
    results_table: Table,
    run_time: datetime,
    *,
    gate: bool = False
) -> DataFrame:
    """Evaluate the rules, store the results and alerts under ``run_time``, and return the results.

    Rerunning with the same ``run_time`` overwrites that run's results. With ``gate``, a failed rule raises
    ``QualityGateError`` after the results and alerts have been stored.
    """
    is_current_run = col("run_time") == run_time
    with results_table.commit() as commit:
        results = evaluate(df, rules).withColumn("run_time", lit(run_time))
        commit.replace(
            results.unionByName(commit.read().filter(~is_current_run))
            if commit.has()
            else results
        )
        message = format_string(
            "%s of %s is %s, threshold %s",
            "rule",
            "column_name",
            "observed",
            "threshold",
        )
        failed = commit.read().filter(~col("passed"))
        commit.replace(
            failed.select("run_time", "rule", "column_name", message.alias("message")),
            ALERTS,
        )

    messages = [
        alert.message
        for alert in results_table.read(ALERTS).filter(is_current_run).take(len(rules))
    ]
    for message in messages:
        log.warning("Quality rule failed: %s", message)
    if gate and messages:
        raise QualityGateError("; ".join(messages))
    return results_table.read().filter(is_current_run).drop("run_time")


def find_order_drift(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders that differ between the fact table and the live ``orders``, with their excess revenue."""

    def completed_revenue(order: Column) -> Column:
        return coalesce_zero(
            when(order["order_status"] == "completed", order["total_amount"])
        )

    excess_revenue = col("rows") * completed_revenue(col("copied")) - completed_revenue(
        col("live")
    )
    return find_mismatches(fact, orders, ORDERS).select(
        "order_id",
        "finding",
        col("rows").alias("fact_rows"),
        to_money(excess_revenue).alias("excess_revenue"),
    )


def fact_orders_quality(
    spark: SparkSession, raw_dir: str, rules: Sequence[QualityRule] = FACT_RULES
) -> DataFrame:
    """Return the result of each rule on the fact table, whether it passes or fails.

    The default rules require no missing values in any column, a unique ``order_id`` and a non-empty table.
    """
    fact = materialize(fact_rows(RawZone(spark, raw_dir)))
    return check_quality(
        fact, rules, Table(spark, scratch_path(spark, "quality_results")), RUN_TIME
    )


def fact_orders_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every column of the fact table to help choose rules and thresholds.

    Counts are exact. The min, max and mode are computed in the column's native type and returned as strings.
    """
    return profile_columns(materialize(fact_rows(RawZone(spark, raw_dir))))


def fact_orders_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile the rebuilt fact table against the source orders table and return the mismatches.

    A rebuild retains deleted orders (``not_live``), picks the latest order date over the latest change
    (``other_version``) and duplicates the orders of duplicated users (``repeated``).
    """
    raw = RawZone(spark, raw_dir)
    return find_order_drift(fact_rows(raw), raw.live(ORDERS))


def users_scd2_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile the user dimension's current versions against the source users table and return the mismatches.

    A batch applies deletes last and appends every insert, so it drops users re-created after a delete (``missing``),
    can leave stale values (``other_version``), and duplicates users who were inserted twice (``repeated``).
    """
    raw = RawZone(spark, raw_dir)
    return find_mismatches(
        build_dimension_rows(raw).filter("is_current"), raw.live(USERS), USERS
    ).select(
        "user_id",
        "finding",
        col("rows").alias("current_versions"),
        col("copied.status").alias("dimension_status"),
        col("live.status").alias("live_status"),
    )
