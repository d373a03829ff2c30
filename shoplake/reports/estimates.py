"""Approximate aggregations using bounded-size sketches, for queries where exact results would shuffle every id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
)

from shoplake.functions.calendar import period_start
from shoplake.functions.rows import record
from shoplake.layouts import ORDERS
from shoplake.operators.events import with_event_time
from shoplake.scratch import scratch_path
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

# Sketches keep 2**14 registers or hashes, for a standard error of about 0.8 %.
_SKETCH_LOG_SIZE = 14
# Maximum rank error of a quantile, as a fraction of the row count.
_QUANTILE_ERROR = 1e-4

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SHARD_KEYS = ("user_id", "session_id", "product_id")


def _to_sketch_input(column: str) -> Column:
    """Prefix ids so that empty strings, which sketches skip, are counted like any other id."""
    return concat(lit(":"), column)


def daily_sketches(raw_events: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of users and sessions per event day.

    Sketches of new events can be appended to the same table, even for days it already contains.
    """
    return (
        with_event_time(raw_events)
        .groupBy(to_date("event_time").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_to_sketch_input("user_id"), _SKETCH_LOG_SIZE).alias(
                "users"
            ),
            hll_sketch_agg(_to_sketch_input("session_id"), _SKETCH_LOG_SIZE).alias(
                "sessions"
            ),
        )
        .filter(col("day").isNotNull())
    )


def estimate_distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per day, week, month and overall by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "week": period_start("day", "week"),
        "month": period_start("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        record(grain=grain, period_start=start)
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("session_estimate"),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    quantiles = percentile_approx(
        "total_amount", list(_QUANTILES.values()), round(1 / _QUANTILE_ERROR)
    )
    return (
        orders.dropna(subset=["order_date", "total_amount"])
        .groupBy(
            period_start("order_date", "month").alias("order_month"), "order_status"
        )
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float
) -> DataFrame:
    """Return the values of each of the string ``columns`` that occur in at least ``min_share`` of rows, with counts.

    A first pass finds at most ``2 / min_share`` candidates per column in bounded memory; a second counts only those.
    """
    frequent_items = df.stat.freqItems(list(columns), min_share / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "key_column", "values"
    ).select("key_column", explode("values").alias("key_value"))
    return (
        df.unpivot([], list(columns), "key_column", "key_value")
        .join(broadcast(candidates), ["key_column", "key_value"], "left_semi")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("row_estimate"))
        .filter(col("row_estimate") / df.agg(count("*")).scalar() >= min_share)
    )


def referrer_overlap(raw_events: DataFrame, top_n: int) -> DataFrame:
    """Estimate both audience sizes, their union and their intersection for each pair of the ``top_n`` referrers."""
    visits = raw_events.select("user_id", "referrer").dropna()
    top_referrers = (
        visits.groupBy("referrer")
        .count()
        .orderBy(desc("count"), "referrer")
        .limit(top_n)
    )
    audience_sketches = (
        visits.join(broadcast(top_referrers), "referrer", "left_semi")
        .groupBy("referrer")
        .agg(
            theta_sketch_agg(_to_sketch_input("user_id"), _SKETCH_LOG_SIZE).alias(
                "users"
            )
        )
    )
    # Collecting into a single row is safe: it holds at most ``top_n`` fixed-size sketches.
    return (
        audience_sketches.agg(collect_list(struct("referrer", "users")).alias("main"))
        .select(explode("main").alias("a"), "main")
        .select("a", explode("main").alias("b"))
        .filter(col("a.referrer") < col("b.referrer"))
        .select(
            col("a.referrer").alias("referrer_a"),
            col("b.referrer").alias("referrer_b"),
            theta_sketch_estimate("a.users").alias("users_a"),
            theta_sketch_estimate("b.users").alias("users_b"),
            theta_sketch_estimate(
                theta_union("a.users", "b.users", _SKETCH_LOG_SIZE)
            ).alias("users_either"),
            theta_sketch_estimate(theta_intersection("a.users", "b.users")).alias(
                "users_both"
            ),
        )
    )


def approx_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write daily sketches to a table and use them to estimate active users and sessions for every period.

    ``grain`` is day, week, month or all. ``row_count`` is exact; the estimates have a standard error of about 1 %.
    """
    sketches = daily_sketches(RawZone(spark, raw_dir).events())
    return estimate_distinct_counts_by_period(
        Table(spark, scratch_path(spark, "daily_sketches")).replace(sketches).read()
    )


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and status.

    Each quantile is the amount of a non-deleted order, with a relative rank error of at most 1e-4. Orders without a
    date or amount are excluded.
    """
    return order_value_quantiles(RawZone(spark, raw_dir).live(ORDERS))


def approx_heavy_keys(
    spark: SparkSession, raw_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the hot user, session and product keys that skew the event stream and overload its shards.

    A value is returned if it occurs in at least ``min_share`` of all raw rows. Despite its name, ``row_estimate`` is
    exact.
    """
    return find_heavy_hitters(RawZone(spark, raw_dir).events(), _SHARD_KEYS, min_share)


def approx_referrer_overlap(
    spark: SparkSession, raw_dir: str, size: int = 10
) -> DataFrame:
    """Estimate the audience overlap between the top referrers.

    There is one row per pair of the top ``size`` referrers by event count. The error of ``users_both`` scales with the
    size of the union, so estimates of small overlaps are imprecise.
    """
    return referrer_overlap(RawZone(spark, raw_dir).events(), size)
