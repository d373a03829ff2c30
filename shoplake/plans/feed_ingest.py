"""Ingest raw CSV load and change files into typed tables, rejecting files that do not match the expected layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shoplake.joblog import log
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.operators.feed import parse_columns
from shoplake.operators.joins import lookup
from shoplake.operators.ranking import add_cumulative_counts
from shoplake.scratch import scratch_path
from shoplake.sinks.table import Table
from shoplake.sources.change_files import (
    CHANGE_FILES,
    LOAD_FILES,
    ParsedFiles,
    filter_feed_files,
    parse_files,
    read_files,
)
from shoplake.sources.raw_zone import RawZone

FILES = "files"
"""The part of a feed table that lists the input files and whether each was accepted."""

# After a schema change, every subsequent file is rejected. The table lists them all, so cap how many are logged.
_MAX_LOGGED_REJECTIONS = 1_000


def run_feed_ingest(
    spark: SparkSession,
    layout: FeedLayout,
    folder: str,
    target: str,
    change_files: str = CHANGE_FILES,
) -> Table:
    """Ingest a folder's load files and any change files that match the ``change_files`` pattern."""
    parsed = read_files(
        spark, layout, f"{folder}/{LOAD_FILES}", f"{folder}/{change_files}"
    )
    return write_feed(parsed, layout, Table(spark, target))


def write_feed(
    parsed: ParsedFiles, layout: FeedLayout, table: Table, *, numbered: bool = True
) -> Table:
    """Overwrite the table with the typed records, and its ``FILES`` part with each file's validation result.

    If ``numbered``, add a ``seq`` column that numbers all records in feed order. Rejected files are also logged.
    """
    with table.commit() as commit:
        commit.replace(parsed.files, FILES)
        files = commit.read(FILES)
        records = parse_columns(parsed.records, layout).drop("is_load")
        commit.replace(
            _add_sequence_numbers(records, files.filter("accepted"))
            if numbered
            else records
        )
    rejected = files.filter(~col("accepted"))
    if rejected_sample := rejected.take(_MAX_LOGGED_REJECTIONS):
        for row in rejected_sample:
            log.warning(
                "Rejected %s with %d records: wrong number of fields",
                row.file_path,
                row.record_count,
            )
        summary = "%d files rejected in all, %d of them named above; the part '%s' of %s lists every one"
        log.warning(summary, rejected.count(), len(rejected_sample), FILES, table.path)
    return table


def _add_sequence_numbers(records: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``seq`` as ``record_no`` plus the record count of earlier files. Only files are sorted, load files first."""
    file_offsets = add_cumulative_counts(
        files.withColumnRenamed("record_count", "count"),
        [],
        [desc("is_load"), "file_path"],
    )
    position_cols = ["file_path", "record_no"]
    return lookup(records, file_offsets, "file_path", "inner").select(
        *position_cols,
        (col("below") + col("record_no")).alias("seq"),
        *records.drop(*position_cols).columns,
    )


def _ingest(
    spark: SparkSession,
    raw_dir: str,
    layout: FeedLayout,
    change_files: str,
    *,
    numbered: bool,
) -> DataFrame:
    contents = filter_feed_files(
        RawZone(spark, raw_dir).table("cdc_files"), f"cdc/{layout.name}/", change_files
    )
    table = Table(spark, scratch_path(spark, f"{layout.name}_feed"))
    return write_feed(
        parse_files(contents, layout), layout, table, numbered=numbered
    ).read()


def users_csv_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every record in the raw user files, typed and numbered in feed order.

    ``record_no`` is the position within a file and ``seq`` the position across all files, load files first. Files with
    a mismatched layout are rejected; records with an unknown operation are kept.
    """
    return _ingest(spark, raw_dir, USERS, "*.csv", numbered=True)


def orders_csv_ingest(
    spark: SparkSession, raw_dir: str, change_files: str = "2026*.csv"
) -> DataFrame:
    """Return the typed records from the order load files and the change files that match ``change_files``.

    ``record_no`` is the position within a file. Files with a mismatched layout are rejected; deletes and duplicates
    are kept.
    """
    return _ingest(spark, raw_dir, ORDERS, change_files, numbered=False)
