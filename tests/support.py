"""Helpers for building raw zones and comparing results."""

import gzip
import io
import json
import logging
import math
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shoplake.joblog import log
from shoplake.plain_sql import with_shared_relations
from shoplake.sinks.table import Commit, Table
from shoplake.sources.raw_zone import SCHEMAS
from shoplake.storage import Storage

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

_FAILING_TABLES: set[str] = set()
_WRITE_PLANS: dict[str, list[str]] = {}

Rows = DataFrame | pa.Table | list[tuple]


def at(text: str) -> datetime:
    """Parse an ISO timestamp in UTC for comparison with :func:`rows_of` output."""
    return datetime.fromisoformat(text)


def read_time(text: str | None) -> datetime | None:
    """Parse a timestamp as naive UTC without Spark, returning None if invalid."""
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d?)(:\d\d:\d\d.*))?", (text or "").strip(" ")
    )
    try:
        timestamp = match and datetime.fromisoformat(
            f"{match[1]} {match[2] or '':0>2}{match[3] or ''}"
        )
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp and timestamp.tzinfo
        else timestamp
    )


def read_amount(text: str) -> Decimal | None:
    """Parse an amount as ``decimal(10,2)`` without Spark, returning None if invalid or out of range."""
    if not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def write_files(folder: Path, contents_by_path: dict[str, str]) -> None:
    """Write each text to its path relative to ``folder``, using gzip for ``.gz`` paths."""
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            gzip.compress(text.encode()) if path.endswith(".gz") else text.encode()
        )


def data_files(table: Table, day: str = "") -> set[str]:
    """Return a table's data files, optionally limited to the partition for the ISO date ``day``."""
    return {path for path in table.read().inputFiles() if not day or f"={day}/" in path}


def get_physical_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)
    rows.toArrow()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def corrupt_files(files: set[str]) -> None:
    """Overwrite test data files with invalid content so that any read fails."""
    assert files
    for uri in files:
        Path(uri.removeprefix("file://")).write_text("made up to be unreadable")


@contextmanager
def storage_that_can_fail() -> Iterator[None]:
    """Patch storage to enable fault injection with :func:`failing_commits`. Other tables are unaffected."""
    original_replace_text = Storage.replace_text

    def replace_text_or_fail(storage: Storage, path: str, text: str) -> None:
        if str(Path(path).parent) in _FAILING_TABLES:
            raise OSError("storage is down")
        original_replace_text(storage, path, text)

    with patch.object(Storage, "replace_text", replace_text_or_fail):
        yield


@contextmanager
def failing_commits(table: Table) -> Iterator[None]:
    """Inject and expect a failure after all data is written but before the table's commit is published."""
    _FAILING_TABLES.add(table.path)
    with pytest.raises(OSError, match="storage is down"):
        yield
    _FAILING_TABLES.remove(table.path)


@contextmanager
def writes_that_can_be_watched() -> Iterator[None]:
    """Patch table writes to enable :func:`capture_write_plans`."""
    original_write = Commit._write

    def record_plan_and_write(commit: Commit, rows: DataFrame, *args: str) -> list[str]:
        if commit.table.path in _WRITE_PLANS:
            _WRITE_PLANS[commit.table.path].append(
                rows._jdf.queryExecution().executedPlan().toString()
            )
        return original_write(commit, rows, *args)

    with patch.object(Commit, "_write", record_plan_and_write):
        yield


def capture_write_plans(table: Table) -> list[str]:
    """Return a list that collects the physical plan of each subsequent write to the table."""
    return _WRITE_PLANS.setdefault(table.path, [])


@contextmanager
def captured_log() -> Iterator[io.StringIO]:
    """Capture job logs from the current thread, excluding output from tests in other threads."""
    handler = logging.StreamHandler(io.StringIO())
    thread_id = threading.get_ident()
    handler.addFilter(lambda record: record.thread == thread_id)
    log.addHandler(handler)
    try:
        yield handler.stream
    finally:
        log.removeHandler(handler)


def format_event_line(
    event_id: str | None, time: str, event_type: str = "view", **fields: str
) -> str:
    """Format an event as a JSON Lines record."""
    defaults = {
        "user_id": "u1",
        "session_id": "s1",
        "device": "mobile",
        "referrer": "direct",
    }
    return (
        json.dumps(
            {
                "event_id": event_id,
                "timestamp": time,
                "event_type": event_type,
                **defaults,
                **fields,
            }
        )
        + "\n"
    )


def write_raw_zone(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as a raw zone, creating empty tables for any that are omitted."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.replace("`", "").split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_sql(raw_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{raw_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def select(raw_dir: str, sql: str) -> list[tuple]:
    """Run SQL that may use the shared relations, such as ``live_orders`` or ``timed_events``."""
    return run_sql(raw_dir, with_shared_relations(sql))


def rows_of(rows: Rows) -> list[tuple]:
    """Return rows as sorted tuples, with timestamps converted to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted((tuple(map(to_naive_utc, row)) for row in rows), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def values_equal(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
