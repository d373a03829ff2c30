"""Deduplication, ordering and session aggregation of clickstream events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc, lit, struct, xxhash64

from shoplake.functions.measures import EVENT_COUNTS, event_counts
from shoplake.functions.parsing import parse_time
from shoplake.functions.rows import prevent_inlining
from shoplake.operators.joins import split_by_hash_filter
from shoplake.operators.timeline import Timeline
from shoplake.scratch import materialize

EVENT_ORDER = ("event_time", "event_id")
CLEAN_COLUMNS = (
    "user_id",
    "event_type",
    "product_id",
    "event_time",
    "session_id",
    "device",
    "referrer",
    "landed_at",
)

SESSION_KEY = ("user_id", "session_id", "session_hour", "device", "referrer")
SESSION_COUNTS = ("event_count", *EVENT_COUNTS)
SESSION_INPUT_COLUMNS = (
    "user_id",
    "session_id",
    "event_time",
    "device",
    "referrer",
    "event_type",
)

CLOCK_TOLERANCE = timedelta(minutes=5)
"""Allowed clock skew: how far a producer's clock may run ahead before its timestamps are considered invalid."""


def with_event_time(raw_events: DataFrame) -> DataFrame:
    """Add ``event_time``, the parsed ``event_timestamp``."""
    return raw_events.withColumn(
        "event_time", prevent_inlining(parse_time("event_timestamp"))
    )


def first_arrivals(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``event_id``, keeping ``columns`` from the earliest-landed row and the row count in ``copies``.

    Rows with a null id form one group. Ties on ``landed_at`` are broken by column values, so the result is
    deterministic across runs and task retries. Duplicates are partially aggregated before the shuffle, only the
    requested columns are read, and multiple uses of the result in one query reuse that shuffle.
    """
    earliest = F.min(struct(col("landed_at").alias("_landed"), *columns))
    return (
        with_event_time(raw_events)
        .groupBy("event_id")
        .agg(earliest.alias("first"), count("*").alias("copies"))
        .select("event_id", *(f"first.{name}" for name in columns), "copies")
    )


def sifted_first_arrivals(events: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as :func:`first_arrivals`, optimized for input that is cheap to rescan.

    Most events are unique, so id hashes are counted first and only potential duplicates are shuffled.
    """
    candidates, unique_events = _split_duplicate_candidates(events, *columns)
    return first_arrivals(candidates, *columns).unionByName(unique_events)


def materialize_first_arrivals(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`sifted_first_arrivals`, but the input is scanned once and the result is cheap to reuse."""
    candidates, unique_events = _split_duplicate_candidates(
        materialize(raw_events), *columns
    )
    return materialize(first_arrivals(candidates, *columns)).unionByName(unique_events)


def _split_duplicate_candidates(
    events: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split events into potential duplicates (raw schema) and unique events (:func:`first_arrivals` schema)."""
    id_hash = xxhash64("event_id")
    duplicate_hashes = (
        events.groupBy(id_hash).count().filter(col("count") > 1).drop("count")
    )
    candidates, unique_events = split_by_hash_filter(events, id_hash, duplicate_hashes)
    return candidates, with_event_time(unique_events).select(
        "event_id", *columns, lit(1).alias("copies")
    )


def drop_missing_event_ids(raw_events: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_id``, which includes corrupt records."""
    return raw_events.filter(col("event_id").isNotNull())


def timed_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated events for analysis, with non-null ``event_id`` and ``event_time`` plus ``columns``."""
    events = first_arrivals(drop_missing_event_ids(raw_events), "event_time", *columns)
    return events.filter(col("event_time").isNotNull()).drop("copies")


def event_timeline(key: str) -> Timeline:
    """Return a timeline that orders each user's or session's events by event time."""
    return Timeline(key, EVENT_ORDER)


def count_sessions(deduplicated_events: DataFrame) -> DataFrame:
    """Count deduplicated events per user, session, hour, device and referrer; ``copies`` is the raw row count."""
    return (
        deduplicated_events.withColumn("session_hour", date_trunc("hour", "event_time"))
        .groupBy(*SESSION_KEY)
        .agg(*event_counts(), F.sum("copies").alias("copies"))
    )
