"""Read plain or gzipped JSON event files from dated subfolders.

Collectors write either one object per line or several concatenated objects, of which Spark's JSON reader would silently
keep only the first. This module therefore splits lines itself: it parses consecutive complete objects from the start of
each line and treats any remainder as a single corrupt record. All parsing runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    flatten,
    from_json,
    inline,
    instr,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shoplake.functions import json_text
from shoplake.layouts import EVENT_FIELDS, EVENT_JSON_FIELDS, string_schema
from shoplake.session import configure

LANDED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CORRUPT_RECORD_COLUMN = "_invalid"
_PARSED_SCHEMA = string_schema(*EVENT_JSON_FIELDS, "landed_at", _CORRUPT_RECORD_COLUMN)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw events under ``folder``. For corrupt records, every column except ``landed_at`` is null."""
    return scan_events(configure(spark).read, folder)


def scan_events(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Like :func:`read_events`, for a batch or streaming reader. Files are read line by line, so they can be any size.

    ``landed_at`` falls back to the file modification time if the landing job did not set it on the event.
    """
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    records = lines.select(
        "_metadata.file_modification_time", inline(_parse_records(col("value")))
    )
    landed_at = coalesce(
        col("event.landed_at").try_cast("timestamp"), "file_modification_time"
    )
    return records.select(*_event_columns(), landed_at.alias("landed_at"))


def read_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's ``file_path`` and decompressed ``content``. Each file is one buffer flush, so its size is bounded."""
    files = configure(spark).read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", col("value").alias("content"))


def split_records(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into rows of ``record_no`` (1-based), raw ``record``, ``is_corrupt`` and event fields.

    Non-string fields are returned verbatim as JSON text.
    """
    records = flatten(transform(split("content", "\n"), _parse_records))
    return (
        files.select("file_path", posexplode(records))
        .select(
            "file_path", (col("pos") + 1).cast("bigint").alias("record_no"), "col.*"
        )
        .select(
            "file_path",
            "record_no",
            "record",
            col("event").isNull().alias("is_corrupt"),
            *_event_columns(),
        )
    )


def _event_columns() -> list[Column]:
    return [
        col("event")[field].alias(name)
        for field, name in zip(EVENT_JSON_FIELDS, EVENT_FIELDS)
    ]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_records(line: Column) -> Column:
    """Parse a line into an array of structs holding the raw ``record`` and its parsed ``event`` (null if corrupt)."""

    def parse_object(text: Column) -> Column:
        def validate_event(event: Column) -> Column:
            verbatim_event = from_json(
                json_text.quote_values(text), _PARSED_SCHEMA, _STRICT_JSON_OPTIONS
            )
            valid_event = when(
                json_text.has_unquoted_values(text), verbatim_event
            ).otherwise(event)
            return when(event[_CORRUPT_RECORD_COLUMN].isNull(), valid_event)

        return struct(
            text.alias("record"),
            _evaluate_once(
                from_json(text, _PARSED_SCHEMA, _STRICT_JSON_OPTIONS), validate_event
            ).alias("event"),
        )

    def take_while_valid(objects: Column) -> Column:
        first_invalid_pos = array_position(
            transform(objects, lambda obj: obj["event"].isNull()), True
        )
        return when(first_invalid_pos == 0, objects).otherwise(
            F.slice(objects, 1, first_invalid_pos.cast("int") - 1)
        )

    def append_corrupt_remainder(objects: Column) -> Column:
        consumed_bytes = aggregate(
            objects, lit(0), lambda acc, obj: acc + octet_length(obj["record"])
        )
        remainder = ltrim(
            substr(line.cast("binary"), consumed_bytes + 1).cast("string"), lit(" \t\r")
        )
        corrupt_record = struct(
            remainder.alias("record"),
            lit(None).cast(f"struct<{_PARSED_SCHEMA}>").alias("event"),
        )
        return when(remainder == "", objects).otherwise(
            array_append(objects, corrupt_record)
        )

    def build_line_record(event: Column) -> Column:
        return struct(
            line.alias("record"),
            when(event[_CORRUPT_RECORD_COLUMN].isNull(), event).alias("event"),
        )

    # Fast path: a typical line's only closing brace is at the end, so it is one record (valid or not) and needs no split.
    is_simple_record = (
        line.startswith("{")
        & (instr(line, "}") == length(line))
        & ~json_text.has_unquoted_values(line)
    )
    extracted_records = _evaluate_once(
        _evaluate_once(
            transform(json_text.leading_objects(line), parse_object), take_while_valid
        ),
        append_corrupt_remainder,
    )
    return when(
        is_simple_record,
        transform(
            array(from_json(line, _PARSED_SCHEMA, _STRICT_JSON_OPTIONS)),
            build_line_record,
        ),
    ).otherwise(extracted_records)
