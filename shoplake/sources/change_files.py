"""Read headerless CDC CSV files: ``LOAD<number>.csv`` loads, and ``<yyyyMMdd-HHmmssSSS>.csv`` changes with ``op`` first.

If the first record has the wrong number of fields, the file does not match the layout and is rejected entirely.
Later records are padded with nulls or truncated to fit. Empty fields are read as null; whitespace is not trimmed.
"""

import fnmatch
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    size,
    substring_index,
    try_to_timestamp,
    when,
)

from shoplake.defaults import LOAD_TIME
from shoplake.functions import csv_text
from shoplake.joblog import log
from shoplake.layouts import INSERT, FeedLayout, string_schema
from shoplake.operators.joins import lookup, union_all
from shoplake.scratch import materialize
from shoplake.session import configure

CSV_DIALECT = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n"}
LOAD_FILES = "LOAD*.csv"
CHANGE_FILES = "[0-9]*.csv"

_FILE_TIME_PATTERN = r"(\d{8}-\d{9})"
_FILE_TIME_FORMAT = "yyyyMMdd-HHmmssSSS"
# Matches the file name at the end of a path, including the parent ``.csv`` folder for part files.
_FILE_NAME_PATTERN = r"([^/]+\.csv/[^/]+|[^/]+)\z"


class LayoutError(ValueError):
    """A file does not match its table's column layout."""


class ParsedFiles(NamedTuple):
    files: DataFrame
    """One row per file: ``file_path``, ``is_load``, ``record_count`` and ``accepted``."""
    records: DataFrame
    """Records of accepted files: ``file_path``, ``is_load``, ``record_no``, ``op`` and the layout's columns as strings."""


def feed_paths(raw_folder: str, layout: FeedLayout) -> tuple[str, str]:
    """Return the glob patterns for a table's load files and change files in the raw zone."""
    return (
        f"{raw_folder}/cdc/{layout.name}/{LOAD_FILES}",
        f"{raw_folder}/cdc/{layout.name}/{CHANGE_FILES}",
    )


def read_files(
    spark: SparkSession,
    layout: FeedLayout,
    load_path: str,
    changes_path: str | None,
    applied: DataFrame | None = None,
) -> ParsedFiles:
    """Read load and change files from paths or glob patterns. Change files are optional; a missing load is an error.

    For each path, files that sort before the first one missing from the ``applied`` ledger are not opened.
    """
    configure(spark)
    scans = [_scan(spark, layout, load_path, True, applied)]
    try:
        if changes_path is not None:
            scans.append(_scan(spark, layout, changes_path, False, applied))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.info("No change files at %s; going on with the load alone", changes_path)

    # Multiline CSV files are not splittable, so read them once and materialize a splittable copy.
    raw_df = materialize(union_all(scans))
    files = raw_df.groupBy("file_path", "is_load").agg(
        count("*").alias("record_count"),
        min_by("complete", "ordinal").alias("accepted"),
        F.min("ordinal").alias("first_ordinal"),
    )
    records = lookup(
        raw_df, files.filter("accepted"), ["file_path", "is_load"], "inner"
    ).select(
        "file_path",
        "is_load",
        (col("ordinal") - col("first_ordinal") + 1).alias("record_no"),
        "op",
        *layout.columns,
    )
    return ParsedFiles(files.drop("first_ordinal"), records)


def read_feed(
    spark: SparkSession,
    layout: FeedLayout,
    load_path: str,
    changes_path: str | None,
    *,
    load_time: datetime = LOAD_TIME,
    applied: DataFrame | None = None,
) -> DataFrame:
    """Read a feed using :func:`read_files`. Raise ``LayoutError`` if a file is rejected, as that would leave a gap."""
    parsed = read_files(spark, layout, load_path, changes_path, applied)
    if rejected := parsed.files.filter(~col("accepted")).first():
        raise LayoutError(
            f"The first record of {rejected.file_path} does not fit the columns of {layout.name}."
        )
    return to_feed(parsed.records, layout, load_time)


def to_feed(
    records: DataFrame, layout: FeedLayout, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Convert parsed records to feed rows.

    A change file's name is the only source of its timestamp, so a name without one fails the job.
    """
    parsed_time = try_to_timestamp(
        regexp_extract("file_path", _FILE_TIME_PATTERN, 1), lit(_FILE_TIME_FORMAT)
    )
    missing_time_error = raise_error(
        concat(lit("No time in the name of change file "), "file_path")
    )
    file_time = when(~col("is_load"), coalesce(parsed_time, missing_time_error))
    return records.select(
        "op",
        *layout.columns,
        col("file_path").alias("source_file"),
        file_time.alias("file_time"),
        col("record_no").alias("row_no"),
        coalesce(file_time, lit(load_time)).alias("changed_at"),
    )


def source_name(layout: FeedLayout) -> Column:
    """Return a location-independent name for the scanned file, so the ledger stays valid if the folder moves."""
    return concat(
        lit(f"{layout.name}/"),
        regexp_extract("_metadata.file_path", _FILE_NAME_PATTERN, 1),
    )


def _scan(
    spark: SparkSession,
    layout: FeedLayout,
    path: str,
    is_load: bool,
    applied: DataFrame | None,
) -> DataFrame:
    columns = layout.columns if is_load else ("op", *layout.columns)
    reader = spark.read.schema(string_schema(*columns, "_ragged")).options(
        **CSV_DIALECT
    )
    df = reader.csv(path, multiLine=True, columnNameOfCorruptRecord="_ragged")
    if applied is not None:
        listing = spark.read.format("binaryFile").load(path)
        listing = listing.select(
            source_name(layout).alias("source_file"), "_metadata.file_path"
        )
        (first_unapplied_path,) = (
            listing.join(applied, "source_file", "left_anti")
            .agg(F.min("file_path"))
            .first()
        )
        df = df.filter(col("_metadata.file_path") >= first_unapplied_path)
    return df.select(
        source_name(layout).alias("file_path"),
        lit(is_load).alias("is_load"),
        # Each file is read sequentially by a single task, so these IDs are consecutive within a file.
        monotonically_increasing_id().alias("ordinal"),
        col("_ragged").isNull().alias("complete"),
        (lit(INSERT) if is_load else col("op")).alias("op"),
        *layout.columns,
    )


def is_load_file() -> Column:
    return _file_name().startswith("LOAD")


def filter_feed_files(
    contents: DataFrame, folder: str, change_files: str = "*.csv"
) -> DataFrame:
    """Filter a DataFrame of ``file_path`` and ``content`` to the load files and matching change files in ``folder``."""
    name_regex = "|".join(
        fnmatch.translate(pattern) for pattern in (LOAD_FILES, change_files)
    )
    return contents.filter(
        col("file_path").startswith(folder) & _file_name().rlike(rf"\A(?:{name_regex})")
    )


def expected_field_count(layout: FeedLayout) -> Column:
    return when(is_load_file(), len(layout.columns)).otherwise(len(layout.columns) + 1)


def is_accepted(expected_count: Column) -> Column:
    """Check that the first record in ``content``, if any, has the expected number of fields."""
    first_record = csv_text.first_record(col("content"))
    return first_record.isNull() | (
        size(csv_text.fields(first_record)) == expected_count
    )


def parse_files(contents: DataFrame, layout: FeedLayout) -> ParsedFiles:
    """Like :func:`read_files`, but parse a batch or stream of ``file_path`` and ``content`` without a shuffle."""
    contents = contents.withColumns(
        {
            "is_load": is_load_file(),
            "accepted": is_accepted(expected_field_count(layout)),
        }
    )
    raw_records = csv_text.records(col("content"))
    files = contents.select(
        "file_path",
        "is_load",
        size(raw_records).cast("bigint").alias("record_count"),
        "accepted",
    )

    record_with_op = when(
        col("is_load"), concat(lit(f"{INSERT},"), "record")
    ).otherwise(col("record"))
    records = (
        contents.filter("accepted")
        .select(
            "file_path", "is_load", posexplode(raw_records).alias("index", "record")
        )
        .withColumn("fields", csv_text.fields(record_with_op))
        .select(
            "file_path",
            "is_load",
            (col("index").cast("bigint") + 1).alias("record_no"),
            *(
                csv_text.unquote_field(get("fields", i)).alias(name)
                for i, name in enumerate(("op", *layout.columns))
            ),
        )
    )
    return ParsedFiles(files, records)


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)
