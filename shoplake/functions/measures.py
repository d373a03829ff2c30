"""Aggregates and ratios with one convention for missing data: totals are 0, ratios are null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

# Maps each count column to the event type it counts.
EVENT_COUNTS = {
    "clicks": "click",
    "add_to_carts": "add_to_cart",
    "purchases": "purchase",
    "views": "view",
}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(value: Column | str, precision: int = 20) -> Column:
    """Cast an amount to a decimal with scale 2, replacing null with 0."""
    return coalesce_zero(value).cast(f"decimal({precision},2)")


def money_sum(value: Column | str, precision: int = 20) -> Column:
    return to_money(F.sum(value), precision)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def line_value() -> Column:
    """Return the order line total: quantity times unit price."""
    return col("quantity") * col("price_at_time")


def is_event(event_type: str) -> Column:
    """Check whether a row has this event type. Null-safe: a null type yields false."""
    return col("event_type").eqNullSafe(event_type)


def event_counts(names: Sequence[str] = tuple(EVENT_COUNTS)) -> list[Column]:
    """Return the total ``event_count`` aggregate, followed by the per-type counts in ``names``."""
    counts_by_type = (
        count_if(is_event(EVENT_COUNTS[name])).alias(name) for name in names
    )
    return [count("*").alias("event_count"), *counts_by_type]
