"""Streaming file sources for the event and CDC landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from shoplake.layouts import FeedLayout
from shoplake.session import configure
from shoplake.sources import change_files
from shoplake.sources.event_files import scan_events

MAX_BATCH_BYTES = 64 * 2**30
"""Maximum micro-batch size, in bytes, when processing a backlog."""


def _reader(spark: SparkSession) -> DataStreamReader:
    return configure(spark).readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw events from the JSON files that arrive under ``folder``."""
    return scan_events(_reader(spark), folder)


def change_stream(
    spark: SparkSession, layout: FeedLayout, changes_path: str
) -> DataFrame:
    """Stream change feed rows from the CSV files at a path or glob. A file not matching ``layout`` fails the stream."""
    files = _reader(spark).text(changes_path, wholetext=True)
    contents = files.select(
        change_files.source_name(layout).alias("file_path"),
        col("value").alias("content"),
    )
    error_msg = format_string(
        f"The first record of %s does not fit the columns of {layout.name}.",
        "file_path",
    )
    is_valid = change_files.is_accepted(change_files.expected_field_count(layout))
    validated = contents.withColumn(
        "content", when(is_valid, col("content")).otherwise(raise_error(error_msg))
    )
    return change_files.to_feed(
        change_files.parse_files(validated, layout).records, layout
    )
