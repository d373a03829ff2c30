"""Daily order value forecast per category: the product of recent level, linear trend and weekday seasonality.

The model is fitted to all prior weeks by weighted least squares, with weights that halve every half-life. A small
category's trend and seasonality are mostly noise, so both are shrunk towards the shop-wide estimates, more strongly
the fewer order lines it has. Fitting needs only sums, so it runs as a single aggregation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from shoplake.defaults import LAST_MONTH_END
from shoplake.functions.measures import line_value, to_money, coalesce_zero, safe_divide
from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.layouts import ORDERS
from shoplake.operators.orders import join_order_lines
from shoplake.scratch import materialize
from shoplake.sources.raw_zone import RawZone

HALF_LIFE_WEEKS = 8.0

# Number of order lines at which the category and shop-wide estimates get equal weight.
_SHRINKAGE_PRIOR_LINES = 20_000


def forecast_categories(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    days: int,
    half_life: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``last_week`` for ``days`` days from ``start``, fitted on prior weeks.

    ``last_week`` is the seasonal naive baseline: the value on the same weekday in the week before ``start``.
    """
    history = materialize(
        _category_history(orders, items, products, start, days, half_life)
    )
    shares = {
        name: coalesce_zero(safe_divide(F.sum(name), F.sum("total")))
        for name in _shape_sums(half_life)
    }
    shop_stats = collect_metrics(
        history, first_day=least(F.min("first_day"), lit(-7)), **shares
    )
    weeks = np.arange(shop_stats["first_day"], 0) // 7
    weights = 0.5 ** (-weeks / half_life) / 7
    mean_week = float(np.average(weeks, weights=weights))
    variance = float(np.average((weeks - mean_week) ** 2, weights=weights))
    category_weight = col("lines") / (col("lines") + _SHRINKAGE_PRIOR_LINES)

    def shrink_estimate(name: str) -> Column:
        return coalesce(
            category_weight * safe_divide(name, "total")
            + (1 - category_weight) * shop_stats[name],
            lit(shop_stats[name]),
        )

    day = col("day")
    trend = 1 + (shrink_estimate("moment") - mean_week) / max(variance, 1) * (
        floor(day / 7) - mean_week
    )
    weekday_share = array(*(shrink_estimate(f"weekday_{n}") for n in range(7)))[day % 7]
    return history.withColumn("day", explode(sequence(lit(0), lit(days - 1)))).select(
        "category",
        date_add(lit(start), day).alias("forecast_day"),
        to_money(try_element_at("values", day), 28).alias("actual"),
        greatest(
            col("total") / float(weights.sum()) * trend * weekday_share, lit(0.0)
        ).alias("forecast"),
        to_money(try_element_at("values", day % 7 - 7), 28).alias("last_week"),
    )


def evaluate_forecast(forecast: DataFrame) -> Metrics:
    """Log and return the total absolute error of the forecast and of the seasonal naive baseline."""
    actual = col("actual").cast("double")
    metrics = collect_metrics(
        forecast,
        actual=F.sum(actual),
        error=F.sum(F.abs(col("forecast") - actual)),
        last_week_error=F.sum(F.abs(col("last_week") - actual)),
    )
    return log_metrics("forecast", **metrics)


def _decayed_past_value(half_life: float) -> Column:
    weight = F.pow(0.5, -floor(col("day") / 7) / half_life)
    return when(col("day") < 0, weight * col("value").cast("double")).otherwise(0.0)


def _shape_sums(half_life: float) -> dict[str, Column]:
    """Return aggregates that, divided by the total, give the value-weighted mean week and each weekday's share."""
    value = _decayed_past_value(half_life)
    sums = {
        f"weekday_{n}": F.sum(when(pmod("day", lit(7)) == n, value).otherwise(0.0))
        for n in range(7)
    }
    return {"moment": F.sum(value * floor(col("day") / 7)), **sums}


def _category_history(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    days: int,
    half_life: float,
) -> DataFrame:
    """Return one row per category with daily ``values`` keyed by day offset from ``start`` and sums over prior days."""
    order_days = orders.select(
        "order_id", datediff("order_date", lit(start)).alias("day")
    )
    daily_sales = (
        join_order_lines(order_days.filter(col("day") < days), items)
        .groupBy("product_id", "day")
        .agg(F.sum(line_value()).alias("value"), count("*").alias("lines"))
    )
    return (
        products.filter(col("category").isNotNull())
        .join(daily_sales, "product_id", "left")
        .groupBy("category", "day")
        .agg(F.sum("value").alias("value"), F.sum("lines").alias("lines"))
        .groupBy("category")
        .agg(
            map_from_entries(
                collect_list(when(isnotnull("day"), struct("day", "value")))
            ).alias("values"),
            coalesce_zero(F.sum(when(col("day") < 0, col("lines")))).alias("lines"),
            F.min("day").alias("first_day"),
            F.sum(_decayed_past_value(half_life)).alias("total"),
            *(column.alias(name) for name, column in _shape_sums(half_life).items()),
        )
    )


def revenue_forecast(
    spark: SparkSession,
    raw_dir: str,
    start: date = LAST_MONTH_END.date(),
    days: int = 14,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the forecast and actual order value for each category and day in the forecast horizon.

    Order value is summed over the lines of live orders in any status. The model is fitted on all days before ``start``
    and no others.
    """
    raw = RawZone(spark, raw_dir)
    forecast = forecast_categories(
        raw.live(ORDERS), raw.items(), raw.products(), start, days, half_life_weeks
    )
    evaluate_forecast(forecast)
    return forecast.drop("last_week")
