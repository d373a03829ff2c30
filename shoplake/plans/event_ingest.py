"""Ingest raw event files and rows into parsed, compacted or deduplicated event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, when

from shoplake.layouts import EVENT_FIELDS
from shoplake.operators.events import (
    CLEAN_COLUMNS,
    first_arrivals,
    drop_missing_event_ids,
    with_event_time,
)
from shoplake.operators.ranking import first_per_key
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.seen_ids import register_unseen_ids
from shoplake.sinks.table import Table
from shoplake.sources.event_files import read_contents, split_records
from shoplake.sources.raw_zone import RawZone

QUARANTINE = "quarantine"
"""The part of an event table that holds rejected input records."""


def run_event_ingest(spark: SparkSession, folder: str, target: str) -> Table:
    """Parse the plain or gzipped event files under a folder; see :func:`ingest_events`."""
    return ingest_events(read_contents(spark, folder), target)


def ingest_events(files: DataFrame, target: str) -> Table:
    """Overwrite the table with all parsed events, and its quarantine with the corrupt records and their raw text."""
    parsed = split_records(files)
    records = materialize(
        parsed.withColumn("record", when(col("is_corrupt"), col("record")))
    )
    table = Table(files.sparkSession, target)
    with table.commit() as commit:
        commit.replace(
            records.filter(~col("is_corrupt")).select(
                "file_path", "record_no", *EVENT_FIELDS
            )
        )
        commit.replace(
            records.filter("is_corrupt").select("file_path", "record_no", "record"),
            QUARANTINE,
        )
    return table


def compact_events(files: DataFrame, target: str) -> Table:
    """Compact small event files by appending them to a table partitioned by event day, deduplicating on event id.

    Among duplicates, the first by file path and record number is kept. Events already in the table are unchanged.
    """
    events = drop_missing_event_ids(split_records(files))
    deduplicated = with_event_time(
        first_per_key(events, ["event_id"], ["file_path", "record_no"])
    )
    deduplicated = materialize(
        deduplicated.select(*EVENT_FIELDS, "event_time", "file_path")
    )
    table = Table(
        files.sparkSession, target, partition_by_day("event_day", "event_time")
    )
    with table.commit() as commit:
        commit.append(register_unseen_ids(commit, deduplicated, "event_id"))
    return table


def clean_events(raw_events: DataFrame, target: str) -> Table:
    """Overwrite the table with the typed first arrival of each event id, and its quarantine with rows missing an id."""
    table = Table(
        raw_events.sparkSession, target, partition_by_day("event_day", "event_time")
    )
    with table.commit() as commit:
        commit.replace(
            first_arrivals(drop_missing_event_ids(raw_events), *CLEAN_COLUMNS)
        )
        commit.replace(raw_events.filter(col("event_id").isNull()), QUARANTINE)
    return table


def events_json_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every JSON object and corrupt record in the raw event files, numbered within its file.

    No deduplication or type casting is applied. A corrupt record has null event fields and ``is_corrupt`` set; its raw
    text is in the table's quarantine.
    """
    table = ingest_events(
        RawZone(spark, raw_dir).table("event_files"), scratch_path(spark, "events")
    )
    corrupt = table.read(QUARANTINE).select(
        "file_path", "record_no", lit(True).alias("is_corrupt")
    )
    return (
        table.read()
        .withColumn("is_corrupt", lit(False))
        .unionByName(corrupt, allowMissingColumns=True)
    )


def clickstream_compaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the event count, source file count and time range for each day of the compacted table.

    Events are partitioned by event time, not by the date of their source folder; unparseable timestamps go to the null
    partition. Corrupt records and events without an id are excluded.
    """
    table = compact_events(
        RawZone(spark, raw_dir).table("event_files"), scratch_path(spark, "events")
    )
    return (
        table.read()
        .groupBy(to_date("event_time").alias("event_day"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("file_path").alias("source_files"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def events_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one typed row per event id, taken from its earliest arrival, with the number of occurrences.

    Events with an unparseable timestamp are kept with a null ``event_time``. Rows without an id are quarantined.
    """
    return clean_events(
        RawZone(spark, raw_dir).events(), scratch_path(spark, "events")
    ).read()
