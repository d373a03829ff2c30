"""Hourly completeness monitoring for incoming events, with alerts when completeness drops and when it recovers."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_trunc, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import REPLAY_CUTOFFS
from shoplake.functions.measures import safe_divide
from shoplake.operators.events import with_event_time
from shoplake.scratch import scratch_path
from shoplake.sinks.table import Commit, Table
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.runner import CATCH_UP, EVERY_MINUTE, replay, stream_into

ALERTS = "alerts"
"""The part of the hourly table that stores one record per alarm transition, for a notifier to consume."""

MAX_INCOMPLETE = 0.01

_COUNT_COLUMNS = ("row_count", "incomplete_rows")


def start_alarms(
    raw_events: DataFrame,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
    max_incomplete: float = MAX_INCOMPLETE,
) -> list[StreamingQuery]:
    """Maintain row counts per landing hour, flagging hours whose ratio of incomplete rows exceeds ``max_incomplete``.

    The alarm status of the latest hour can still change, so its alert is deferred until a later hour has begun. The
    table has one row per hour and is the stream's only state.
    """

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        is_incomplete = (
            col("event_id").isNull()
            | col("session_id").isNull()
            | col("event_time").isNull()
        )
        counts = with_event_time(batch).select(
            date_trunc("hour", "landed_at").alias("landing_hour"),
            lit(1).alias("row_count"),
            is_incomplete.cast("int").alias("incomplete_rows"),
        )
        if commit.has():
            counts = counts.unionByName(commit.read().select(*counts.columns))
        commit.replace(_evaluate_hourly_alarms(counts, max_incomplete))
        metrics = commit.read()
        _append_alerts(
            commit,
            metrics.filter(
                col("landing_hour") < metrics.agg(F.max("landing_hour")).scalar()
            ),
        )

    return [
        stream_into(
            Table(raw_events.sparkSession, target_path),
            raw_events,
            apply_batch,
            interval,
        )
    ]


def finish_alarms(spark: SparkSession, target_path: str) -> None:
    """Write the final hour's alert, if any. Call only after the stream has stopped permanently."""
    with Table(spark, target_path).commit() as commit:
        _append_alerts(commit, commit.read())


def _evaluate_hourly_alarms(counts: DataFrame, max_incomplete: float) -> DataFrame:
    """Aggregate counts by hour and derive each hour's alarm status and transition.

    The unpartitioned window runs over hourly totals, so its size is bounded by the number of hours.
    """
    in_alarm = col("in_alarm")
    was_in_alarm = lag(in_alarm, default=False).over(Window.orderBy("landing_hour"))
    transition = when(in_alarm & ~was_in_alarm, "raised").when(
        was_in_alarm & ~in_alarm, "recovered"
    )
    return (
        counts.groupBy("landing_hour")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "in_alarm", safe_divide("incomplete_rows", "row_count") > max_incomplete
        )
        .withColumn("transition", transition)
    )


def _append_alerts(commit: Commit, closed_hours: DataFrame) -> None:
    alerts = closed_hours.filter(col("transition").isNotNull()).select(
        "landing_hour", "transition", *_COUNT_COLUMNS
    )
    if commit.has(ALERTS):
        alerts = alerts.join(
            commit.read(ALERTS), ["landing_hour", "transition"], "left_anti"
        )
        if alerts.isEmpty():
            return
    commit.append(alerts.withColumn("written_at", current_timestamp()), ALERTS)


def stream_quality_alarms(
    spark: SparkSession,
    raw_dir: str,
    cuts: Sequence[datetime] = REPLAY_CUTOFFS,
    max_incomplete: float = MAX_INCOMPLETE,
) -> DataFrame:
    """Replay the event stream and return the hourly metrics and alarm transitions.

    A row is incomplete if it lacks an event ID, a session ID or a parseable timestamp. ``transition`` compares each
    hour with the previous hour that had rows.
    """
    path = scratch_path(spark, "event_completeness")
    events = (
        RawZone(spark, raw_dir)
        .events()
        .select("event_id", "session_id", "event_timestamp", "landed_at")
    )
    replay(
        lambda stream: start_alarms(stream, path, CATCH_UP, max_incomplete),
        (events, "landed_at"),
        cuts=cuts,
    )
    finish_alarms(spark, path)
    return Table(spark, path).read()
