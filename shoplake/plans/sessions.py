"""The ``sessions`` table: deduplicated clickstream events aggregated by session and hour."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shoplake.defaults import MONTH_ENDS
from shoplake.functions.calendar import increment_filters
from shoplake.functions.measures import coalesce_zero
from shoplake.joblog import Metrics, log_preview, log_metrics
from shoplake.operators.events import (
    SESSION_COUNTS,
    SESSION_INPUT_COLUMNS,
    SESSION_KEY,
    count_sessions,
    first_arrivals,
    sifted_first_arrivals,
)
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.seen_ids import register_unseen_ids
from shoplake.sinks.table import Table
from shoplake.sources.event_files import read_events
from shoplake.sources.raw_zone import RawZone


def sessions_table(
    spark: SparkSession, place: str, name: str | None = None, *, hourly: bool = False
) -> Table:
    return Table(
        spark,
        place,
        partition_by_day("session_day", "session_hour", SESSION_KEY, hourly=hourly),
        name=name,
    )


def run_sessions_job(spark: SparkSession, events_dir: str, target: str) -> Metrics:
    """Rebuild ``target`` (a table name or path) from the JSON event files under ``events_dir``."""
    return rebuild_sessions(
        read_events(spark, events_dir), sessions_table(spark, target)
    )


def rebuild_sessions(
    raw_events: DataFrame, table: Table, *, landed: bool = False
) -> Metrics:
    """Overwrite the table with session counts for all events, collecting job metrics in the same pass.

    Events ``landed`` as Parquet are cheaper to rescan than to shuffle. In that case, events with no duplicates are
    aggregated map-side, where a session's events are still co-located.
    """
    observation = Observation()
    deduplicate = sifted_first_arrivals if landed else first_arrivals

    def observe_metrics(sessions: DataFrame) -> DataFrame:
        return sessions.observe(
            observation,
            coalesce_zero(F.sum("copies")).alias("raw_events"),
            coalesce_zero(F.sum("event_count")).alias("deduplicated_events"),
            count("*").alias("session_rows"),
        ).drop("copies")

    with table.commit() as commit:
        commit.replace(
            count_sessions(deduplicate(raw_events, *SESSION_INPUT_COLUMNS)),
            last_step=observe_metrics,
        )
    log_preview("sessions", "session", table.read, 10)
    return log_metrics("sessions", **observation.get)


def add_to_sessions(raw_events: DataFrame, table: Table, run_number: int) -> None:
    """Merge new events into the table, however late they arrive, setting ``last_run`` on the affected rows.

    Events counted by an earlier run are ignored, so increments can overlap or be replayed. Only day partitions with
    new events are rewritten.
    """
    with table.commit() as commit:
        new_events, partitions = (
            register_unseen_ids(
                commit,
                materialize(first_arrivals(raw_events, *SESSION_INPUT_COLUMNS)),
                "event_id",
            ),
            (),
        )
        if commit.has() and not (
            partitions := commit.partitions_of(
                new_events.withColumnRenamed("event_time", "session_hour")
            )
        ):
            return
        counts = (
            count_sessions(new_events)
            .drop("copies")
            .withColumn("last_run", lit(run_number))
        )
        if partitions:
            counts = (
                counts.unionByName(commit.read(partitions=partitions))
                .groupBy(*SESSION_KEY)
                .agg(
                    *(F.sum(name).alias(name) for name in SESSION_COUNTS),
                    F.max("last_run").alias("last_run"),
                )
            )
        commit.replace(counts, partitions=partitions)


def session_rows(raw: RawZone) -> DataFrame:
    """Return the rows that the sessions job would write for a raw zone."""
    return count_sessions(first_arrivals(raw.events(), *SESSION_INPUT_COLUMNS)).drop(
        "copies"
    )


def clickstream_sessions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count events of each type per user, session, hour, device and referrer.

    Events are deduplicated by ID, keeping the first arrival; all rows with a null ID count as one event. A session that
    spans several hours gets one row per hour. Unknown event types count only towards ``event_count``.
    """
    table = sessions_table(spark, scratch_path(spark, "sessions"))
    rebuild_sessions(RawZone(spark, raw_dir).events(), table)
    return table.read()


def sessions_incremental(
    spark: SparkSession, raw_dir: str, cutoffs: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Build the sessions table incrementally, splitting events by landing time at ``cutoffs``.

    The counts match those of a full rebuild. ``last_run`` is the last increment that added an event to a row.
    """
    events = RawZone(spark, raw_dir).events()
    table = sessions_table(spark, scratch_path(spark, "sessions"))
    for run_number, increment_filter in enumerate(
        increment_filters("landed_at", cutoffs), 1
    ):
        add_to_sessions(events.filter(increment_filter), table, run_number)
    return table.read()
