"""Streaming aggregations over event-time windows: hourly session counts and a sliding one-hour funnel.

Both jobs run in update mode and upsert their results, so the tables include open windows and need no final flush.
The watermark evicts a window's state once no on-time event can fall into it. New tables are partitioned by hour, so a
batch rewrites only the few open hours. For backfills, where batches span days, pass ``hourly=False``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import REPLAY_CUTOFFS
from shoplake.functions.measures import event_counts, safe_divide
from shoplake.layouts import EVENT_FIELDS
from shoplake.operators.events import (
    SESSION_COUNTS,
    SESSION_KEY,
    drop_missing_event_ids,
    with_event_time,
)
from shoplake.plans.sessions import sessions_table
from shoplake.scratch import scratch_path
from shoplake.session import overriding
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import Commit, Table
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.runner import (
    CATCH_UP,
    EVERY_MINUTE,
    replay_in_order,
    state_store_settings,
    stream_into,
)
from shoplake.streaming.timeliness import deduplicate_on_time_rows, is_on_time


def _get_countable_events(raw_events: DataFrame) -> DataFrame:
    return deduplicate_on_time_rows(
        with_event_time(drop_missing_event_ids(raw_events)),
        "event_time",
        "landed_at",
        *EVENT_FIELDS
    )


def _merge_counts(commit: Commit, counts: DataFrame) -> None:
    """Upsert the counts without broadcasting.

    Every table row arrives in some batch, so broadcasts would eventually collect all of the table's keys on one node.
    """
    commit.merge(counts, broadcast=False, advancing=True)


def start_sessions(
    raw_events: DataFrame,
    target_path: str,
    quarantine_path: str,
    interval: timedelta | None = EVERY_MINUTE,
    *,
    hourly: bool = True
) -> list[StreamingQuery]:
    """Maintain event counts per session and hour, and quarantine rows that are not on time or have no event ID."""
    spark = raw_events.sparkSession
    counts = (
        _get_countable_events(raw_events)
        .groupBy(
            window("event_time", "1 hour"),
            *(name for name in SESSION_KEY if name != "session_hour")
        )
        .agg(*event_counts())
        .withColumn("session_hour", col("window.start"))
        .select(*SESSION_KEY, *SESSION_COUNTS)
    )
    is_valid = col("event_id").isNotNull() & is_on_time("event_time", "landed_at")
    quarantined = with_event_time(raw_events).filter(~is_valid).drop("event_time")
    with overriding(spark, state_store_settings(interval)):
        return [
            stream_into(
                sessions_table(spark, target_path, hourly=hourly),
                counts,
                _merge_counts,
                interval,
                "update",
            ),
            stream_into(
                Table(
                    spark, quarantine_path, partition_by_day("landing_day", "landed_at")
                ),
                quarantined,
                Commit.append,
                interval,
            ),
        ]


def start_funnel(
    raw_events: DataFrame,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
    *,
    hourly: bool = True
) -> list[StreamingQuery]:
    """Maintain funnel metrics per referrer over one-hour windows that slide every 15 minutes."""
    counts = (
        _get_countable_events(raw_events)
        .groupBy(window("event_time", "1 hour", "15 minutes"), "referrer")
        .agg(*event_counts(("views", "clicks", "add_to_carts", "purchases")))
        .select(
            col("window.start").alias("window_start"),
            "*",
            safe_divide("purchases", "views").alias("conversion"),
        )
        .drop("window")
    )
    partitioning = partition_by_day(
        "window_day", "window_start", ("window_start", "referrer"), hourly=hourly
    )
    return [
        stream_into(
            Table(raw_events.sparkSession, target_path, partitioning),
            counts,
            _merge_counts,
            interval,
            "update",
        )
    ]


def stream_sessions(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay the event stream and return the live sessions table.

    Only on-time events are counted; see :mod:`shoplake.streaming.timeliness`. Unlike in the batch job, rows are
    duplicates only if all their event fields match.
    """
    path = scratch_path(spark, "live_sessions")
    quarantine_path = scratch_path(spark, "events_set_aside")
    events = (RawZone(spark, raw_dir).events(), "landed_at")
    replay_in_order(
        lambda stream: start_sessions(
            stream, path, quarantine_path, CATCH_UP, hourly=False
        ),
        events,
        cuts=cuts,
    )
    return Table(spark, path).read()


def stream_funnel_windows(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay the event stream and return the live funnel table.

    Each on-time event is counted once in each of the four windows containing it. ``conversion`` is purchases per view.
    """
    path = scratch_path(spark, "live_funnel")
    events = (RawZone(spark, raw_dir).events(), "landed_at")
    replay_in_order(
        lambda stream: start_funnel(stream, path, CATCH_UP, hourly=False),
        events,
        cuts=cuts,
    )
    return Table(spark, path).read()
