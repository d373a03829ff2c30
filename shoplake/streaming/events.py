"""Streaming jobs that land raw events as files and deduplicate them for exactly-once output."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import REPLAY_CUTOFFS
from shoplake.operators.events import (
    CLEAN_COLUMNS,
    drop_missing_event_ids,
    materialize_first_arrivals,
)
from shoplake.scratch import scratch_path
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.seen_ids import register_unseen_ids
from shoplake.sinks.table import Commit, Table
from shoplake.sources.event_files import LANDED_AT_FORMAT, read_events
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.runner import (
    CATCH_UP,
    EVERY_MINUTE,
    replay,
    stream_into,
    with_trigger,
)

# Gzip files are not splittable and are read by a single task, so cap their size regardless of the batch size.
_EVENTS_PER_FILE = 1_000_000


def start_landing(
    raw_events: DataFrame, folder: str, interval: timedelta | None = EVERY_MINUTE
) -> list[StreamingQuery]:
    """Write all rows to gzipped JSON files partitioned by landing day, triggering every ``interval``.

    Spark's file sink records committed batches in a metadata log inside ``folder``, and readers see only those batches.
    """
    writer = (
        raw_events.withColumnRenamed("event_timestamp", "timestamp")
        .withColumn("landing_day", to_date("landed_at"))
        .writeStream.format("json")
        .partitionBy("landing_day")
        .option("maxRecordsPerFile", _EVENTS_PER_FILE)
        .options(
            compression="gzip",
            timestampFormat=LANDED_AT_FORMAT,
            checkpointLocation=f"{folder}/_checkpoint",
        )
    )
    return [with_trigger(writer, interval).start(folder)]


def start_deduplication(
    raw_events: DataFrame, target_path: str, interval: timedelta | None = EVERY_MINUTE
) -> list[StreamingQuery]:
    """Deduplicate events by ID and append the first arrival of each to a table.

    Duplicates can arrive days late, beyond any watermark that would keep state small. The stream is therefore
    stateless, and each batch is checked against the table's bucketed set of seen IDs.
    """

    def append_new_events(commit: Commit, batch: DataFrame) -> None:
        first_arrivals = materialize_first_arrivals(
            drop_missing_event_ids(batch), *CLEAN_COLUMNS
        ).drop("copies")
        commit.append(register_unseen_ids(commit, first_arrivals, "event_id"))

    table = Table(
        raw_events.sparkSession,
        target_path,
        partition_by_day("landing_day", "landed_at"),
    )
    return [stream_into(table, raw_events, append_new_events, interval)]


def stream_clickstream_landing(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay events through the landing job and read its output back as the sessions job would.

    All input rows are preserved, including duplicates and corrupt rows, each with the ``landing_day`` of its partition.
    """
    folder = scratch_path(spark, "clickstream")
    events = RawZone(spark, raw_dir).events()
    replay(
        lambda stream: start_landing(stream, folder, CATCH_UP),
        (events, "landed_at"),
        cuts=cuts,
    )
    return read_events(spark, folder).withColumn("landing_day", to_date("landed_at"))


def stream_events_dedup(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay the event stream and return the deduplicated events.

    The first arrival of each event is kept. Late events are never dropped, but rows without an event ID are.
    """
    path = scratch_path(spark, "events")
    events = RawZone(spark, raw_dir).events()
    replay(
        lambda stream: start_deduplication(stream, path, CATCH_UP),
        (events, "landed_at"),
        cuts=cuts,
    )
    return Table(spark, path).read()
