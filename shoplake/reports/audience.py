"""User activity reports: exact rolling active user counts and rate-based bot detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from shoplake.defaults import FIRST_DAY, LAST_DAY
from shoplake.functions.calendar import day_range, micros, time_bucket
from shoplake.functions.measures import coalesce_zero, safe_divide
from shoplake.operators.events import timed_events
from shoplake.operators.joins import union_all
from shoplake.sources.raw_zone import RawZone

_LOOK_BACK_DAYS = (1, 7, 30)
_WINDOWS_PER_SLOT = 10


def _get_user_events(raw_events: DataFrame) -> DataFrame:
    return timed_events(raw_events, "user_id").filter(col("user_id").isNotNull())


def rolling_active_users(
    raw_events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct users in the trailing 1-, 7- and 30-day windows ending on each day.

    On each report day a user is counted only by their most recent active day. Each active day therefore covers the
    days until the next one, which turns the distinct counts into sums.
    """
    max_days = max(_LOOK_BACK_DAYS)
    active_days = (
        _get_user_events(raw_events)
        .select("user_id", to_date("event_time").alias("day"))
        .filter(col("day").between(first_day - timedelta(days=max_days - 1), last_day))
        .distinct()
    )
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    recency_counts = (
        active_days.withColumn(
            "reach", least(datediff(next_active_day, "day"), lit(max_days))
        )
        .groupBy("day", "reach")
        .count()
        .withColumn("idle_days", explode(sequence(lit(0), col("reach") - 1)))
        .withColumn("report_day", date_add("day", "idle_days"))
        .filter(col("report_day").between(first_day, last_day))
    )
    count_exprs = (
        coalesce_zero(F.sum(when(col("idle_days") < days, col("count")))).alias(
            f"users_{days}d"
        )
        for days in _LOOK_BACK_DAYS
    )
    return (
        union_all(
            [
                recency_counts,
                day_range(raw_events.sparkSession, first_day, last_day, "report_day"),
            ]
        )
        .groupBy("report_day")
        .agg(*count_exprs)
        .withColumn("stickiness", safe_divide("users_1d", f"users_{max_days}d"))
    )


def detect_bursts(
    raw_events: DataFrame, min_events: int, window: timedelta
) -> DataFrame:
    """Return users with at least ``min_events`` events in any sliding ``window``, with their peak event count.

    Each user's events are partitioned into time buckets that are counted independently. Events near the end of a
    bucket are replicated into the next. The sliding count is the difference of two running counts, because Spark
    would recompute a sliding frame for every row.
    """
    events = _get_user_events(raw_events)
    width = window * _WINDOWS_PER_SLOT
    event_time = col("event_time")
    buckets = array_distinct(
        array(time_bucket(event_time, width), time_bucket(event_time + window, width))
    )
    bucket_window = Window.partitionBy("user_id", "slot").orderBy("micros")
    running_count, count_before_window = (
        count("*").over(bucket_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -micros(window))
    )
    return (
        events.select(
            "user_id",
            unix_micros(event_time).alias("micros"),
            posexplode(buckets).alias("lent", "slot"),
        )
        .withColumn("in_window", running_count - count_before_window)
        .filter(col("lent") == 0)
        .groupBy("user_id")
        .agg(
            F.max("in_window").alias("peak_events"),
            timestamp_micros(
                min_by("micros", struct(-col("in_window"), "micros"))
            ).alias("peak_time"),
            count("*").alias("event_count"),
        )
        .filter(col("peak_events") >= min_events)
        .withColumn(
            "traffic_share", safe_divide("event_count", events.agg(count("*")).scalar())
        )
    )


def active_users_rolling(
    spark: SparkSession,
    raw_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return exact daily, weekly and monthly active users for every day, with stickiness.

    A user is active on any day with an event carrying their user id. Stickiness is DAU/MAU: daily active users divided
    by active users in the last 30 days.
    """
    return rolling_active_users(RawZone(spark, raw_dir).events(), first_day, last_day)


def burst_users(
    spark: SparkSession,
    raw_dir: str,
    min_events: int = 20,
    window: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find likely scrapers and bots, which distort session and funnel metrics.

    Users with at least ``min_events`` events in a sliding ``window`` are returned with the time they first reached
    their peak and their share of all events that have a user id.
    """
    return detect_bursts(RawZone(spark, raw_dir).events(), min_events, window)
