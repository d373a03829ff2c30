"""Validate raw rows before casting, so that bad values are quarantined instead of silently becoming null.

A single write partitions the rows by verdict, and both partitions are committed atomically. If the target table is
named, they are exposed to SQL readers as separate views: ``<name>_valid`` and ``<name>_quarantined``.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    nullif,
    split,
    when,
)

from shoplake.functions.parsing import parse_amount, parse_time
from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.layouts import DELETE, DEVICES, EVENT_TYPES, OPS, ORDER_STATUSES, ORDERS
from shoplake.operators.events import CLOCK_TOLERANCE, with_event_time
from shoplake.operators.feed import FEED_ORDER
from shoplake.scratch import scratch_path
from shoplake.sinks.catalog import publish_view
from shoplake.sinks.partitioning import Partitioning
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone


@dataclass(frozen=True)
class ValidationResult:
    valid: DataFrame
    quarantined: DataFrame
    reasons: Metrics
    """The number of quarantined rows per failure reason."""


def _is_null_or_not_in(column: str, allowed_values: Collection[str]) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed_values)


def event_error_conditions() -> dict[str, Column]:
    """Return the error conditions for events with a parsed timestamp, most severe first."""
    event_time = col("event_time")
    return {
        "missing_event_id": col("event_id").isNull(),
        "bad_timestamp": event_time.isNull(),
        "future_timestamp": event_time > col("landed_at") + CLOCK_TOLERANCE,
        "unknown_event_type": _is_null_or_not_in("event_type", EVENT_TYPES),
        "missing_session_id": col("session_id").isNull(),
        "unknown_device": _is_null_or_not_in("device", DEVICES),
    }


def order_error_conditions() -> dict[str, Column]:
    """Return the error conditions for inserts and updates in the order feed."""
    amount = parse_amount("total_amount")
    return {
        "bad_op": _is_null_or_not_in("op", OPS),
        "missing_user": col("user_id").isNull(),
        "bad_date": parse_time("order_date").isNull(),
        "bad_amount": amount.isNull(),
        "negative_amount": amount < 0,
        "bad_status": _is_null_or_not_in("order_status", ORDER_STATUSES),
    }


def validate_events(raw_events: DataFrame, target: str) -> ValidationResult:
    """Split events into valid and quarantined rows. Quarantined rows get the first matching ``reason``."""
    checks = event_error_conditions()
    reason = coalesce(*(when(condition, name) for name, condition in checks.items()))
    checked = with_event_time(raw_events).select(
        *raw_events.columns, reason.alias("reason")
    )
    valid, quarantined = _split_valid_and_quarantined(
        checked, "reason", target, raw_events.columns, checked.columns
    )
    return ValidationResult(
        valid,
        quarantined,
        log_metrics(
            "event validation", **_count_reasons(quarantined, "reason", checks)
        ),
    )


def validate_orders(feed: DataFrame, target: str) -> ValidationResult:
    """Split an order feed into typed valid rows and quarantined rows with their raw strings and all ``reasons``.

    Deletes need only their key and always pass.
    """
    checks = order_error_conditions()
    columns = ["op", *ORDERS.columns, *FEED_ORDER]
    reasons = nullif(
        concat_ws(",", *(when(condition, name) for name, condition in checks.items())),
        lit(""),
    )
    parsed = {
        "order_date": parse_time("order_date"),
        "total_amount": parse_amount("total_amount"),
    }
    checked = feed.select(
        *columns,
        *(value.alias(f"parsed_{name}") for name, value in parsed.items()),
        when(~col("op").eqNullSafe(DELETE), reasons).alias("reasons"),
    )
    typed_exprs = [
        f"parsed_{name} AS {name}" if name in parsed else name for name in columns
    ]
    valid, quarantined = _split_valid_and_quarantined(
        checked, "reasons", target, typed_exprs, [*columns, "reasons"]
    )
    return ValidationResult(
        valid,
        quarantined,
        log_metrics(
            "order validation", **_count_reasons(quarantined, "reasons", checks)
        ),
    )


def _split_valid_and_quarantined(
    df: DataFrame,
    reason_column: str,
    target: str,
    valid_exprs: Sequence[str],
    quarantined_exprs: Sequence[str],
) -> list[DataFrame]:
    """Write rows partitioned by whether ``reason_column`` is null, and return each split with its own projection."""
    partitioning = Partitioning(
        {"verdict": f"IF({reason_column} IS NULL, 'valid', 'quarantined')"}
    )
    table = Table(df.sparkSession, target, partitioning).replace(df)
    splits = []
    for verdict, exprs in {
        "valid": valid_exprs,
        "quarantined": quarantined_exprs,
    }.items():
        splits.append(table.read(where=col("verdict") == verdict).selectExpr(*exprs))
        if name := table.name:
            query = f"SELECT {', '.join(exprs)} FROM {name} WHERE verdict = '{verdict}'"
            publish_view(table.spark, f"{name}_{verdict}", query)
    return splits


def _count_reasons(
    quarantined: DataFrame, reason_column: str, reason_names: Iterable[str]
) -> Metrics:
    reasons = split(reason_column, ",")
    return collect_metrics(
        quarantined,
        **{name: count_if(array_contains(reasons, name)) for name in reason_names},
    )


def events_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the clickstream events that fail validation, each with its failure reason.

    Duplicates are validated like any other row. Guest events, late arrivals and events without a product or referrer
    are valid.
    """
    return validate_events(
        RawZone(spark, raw_dir).events(), scratch_path(spark, "checked_events")
    ).quarantined


def orders_feed_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order feed rows that fail validation, each with all its failure reasons.

    Values are kept as raw strings, and ``reasons`` is a comma-separated list.
    """
    return validate_orders(
        RawZone(spark, raw_dir).feed(ORDERS), scratch_path(spark, "checked_orders")
    ).quarantined
