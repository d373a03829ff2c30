"""Anomaly detection for hourly event and order volumes, without fixed thresholds.

Each hour is compared with a trailing four-week window, as in live monitoring. The window provides a seasonal baseline
by hour of day and weekday, using medians to be robust to past incidents, and the typical deviation from that baseline.
"""

from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_trunc,
    explode,
    floor,
    greatest,
    hour,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    timestamp_add,
    timestamp_diff,
    unix_seconds,
    weekday,
    when,
)

from shoplake.joblog import collect_metrics, log_metrics
from shoplake.layouts import INSERT, ORDERS
from shoplake.operators.events import drop_missing_event_ids
from shoplake.operators.feed import parse_columns
from shoplake.operators.joins import union_all
from shoplake.scratch import scratch_path
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

FALSE_ALARM_RATE = 1 / (24 * 365)
"""The fraction of normal hours that may raise an alarm."""

_MEMORY_HOURS = 28 * 24
_WARM_UP_HOURS = 14 * 24
# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_MEAN_ABS_DEV_TO_STDDEV = 1.2533


def hourly_volumes(raw_events: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Return ``observed`` counts per ``series`` and ``hour``: events by first landing time, orders by order time.

    An order dated after its arrival, or more than a day before its change file, is counted at its arrival time. Empty
    hours are zero-filled up to the last hour of either series, so an ongoing outage is visible. The only gaps left
    unfilled follow outlier timestamps before the start of a series, more than four weeks from the next timestamp.
    """
    inserts = parse_columns(order_feed.filter(col("op") == INSERT), ORDERS).filter(
        col("order_date").isNotNull()
    )
    is_stale = col("order_date") < col("file_time") - timedelta(days=1)
    placed_at = when(is_stale, col("file_time")).otherwise(
        least("order_date", "changed_at")
    )
    times_by_series = {
        "events": drop_missing_event_ids(raw_events)
        .groupBy("event_id")
        .agg(F.min("landed_at").alias("time")),
        "orders": inserts.groupBy("order_id")
        .agg(F.min(placed_at).alias("time"))
        .dropna(),
    }
    counts = union_all(
        df.groupBy(
            lit(series).alias("series"), date_trunc("hour", "time").alias("hour")
        ).count()
        for series, df in times_by_series.items()
    )
    series_window = Window.partitionBy("series").orderBy("hour")
    last_hour = F.max("hour").over(Window.partitionBy())
    gap = (
        timestamp_diff(
            "HOUR",
            "hour",
            coalesce(lead("hour").over(series_window), last_hour + timedelta(hours=1)),
        )
        - 1
    )
    has_started = F.min("gap").over(series_window) <= _MEMORY_HOURS
    return (
        counts.withColumn("gap", gap)
        .withColumn("silent", when(has_started, col("gap")).otherwise(0))
        .withColumn("later", explode(sequence(lit(0), col("silent").cast("int"))))
        .select(
            "series",
            timestamp_add("HOUR", "later", "hour").alias("hour"),
            when(col("later") == 0, col("count")).otherwise(0).alias("observed"),
        )
    )


def flag_anomalies(
    volumes: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Add ``expected``, ``score`` (a z-score) and ``alarm`` (spike, drop or null).

    The first two weeks of a series have too little history, so they use a centred window instead of a trailing one.
    Consecutive empty hours are scored cumulatively, so an outage is detected even where a single hour is often empty.
    The windows run on hourly aggregates, so their size is bounded by the date range.
    """

    def rolling(statistic: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("series", *partition_cols).orderBy("hour_no")
        trailing, centred = (
            statistic.over(window.rangeBetween(-_MEMORY_HOURS, end))
            for end in (-1, _MEMORY_HOURS)
        )
        return coalesce(when(col("is_warm"), trailing), centred)

    def stabilise_variance(count: Column) -> Column:
        """Apply the Anscombe transform, which gives Poisson counts a variance of about 1 regardless of their mean."""
        return 2 * sqrt(count + 3 / 8)

    level = col("level")
    baseline = col("usual")
    observed = col("observed")
    series_window = Window.partitionBy("series").orderBy("hour_no")
    gap_window = Window.partitionBy("series", "busy_hours", observed == 0).orderBy(
        "hour_no"
    )
    expected_level = when(
        observed == 0, stabilise_variance(F.sum("expected").over(gap_window))
    ).otherwise(baseline)
    stddev = greatest(
        _MEAN_ABS_DEV_TO_STDDEV * rolling(avg(F.abs(level - baseline))), lit(1.0)
    )
    threshold = NormalDist().inv_cdf(1 - false_alarm_rate / 2)
    return (
        volumes.withColumns(
            {
                "hour_no": floor(unix_seconds("hour") / 3600),
                "level": stabilise_variance(observed),
            }
        )
        .withColumn("is_warm", row_number().over(series_window) > _WARM_UP_HOURS)
        .withColumn("busy_hours", count_if(observed > 0).over(series_window))
        .withColumn("usual", rolling(percentile(level, 0.5), hour("hour")))
        .withColumn(
            "usual",
            baseline * rolling(percentile(level / baseline, 0.5), weekday("hour")),
        )
        .withColumn("expected", greatest(baseline * baseline / 4 - 3 / 8, lit(0.0)))
        .withColumn("score", (level - expected_level) / stddev)
        .select(
            *volumes.columns,
            "expected",
            "score",
            when(col("score") > threshold, "spike")
            .when(col("score") < -threshold, "drop")
            .alias("alarm"),
        )
    )


def traffic_anomalies(
    spark: SparkSession, raw_dir: str, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return every hour of the event and order series with its expected volume and an alarm if it is anomalous.

    ``score`` is the distance from the expected volume in standard deviations, and ``alarm`` is ``spike`` or ``drop``.
    """
    raw = RawZone(spark, raw_dir)
    scored = flag_anomalies(
        hourly_volumes(raw.events(), raw.feed(ORDERS)), false_alarm_rate
    )
    scored = (
        Table(spark, scratch_path(spark, "traffic_anomalies")).replace(scored).read()
    )
    alarm = col("alarm")
    log_metrics(
        "traffic",
        **collect_metrics(
            scored, spikes=count_if(alarm == "spike"), drops=count_if(alarm == "drop")
        ),
    )
    return scored
