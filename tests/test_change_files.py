"""Tests for reading, auditing and writing full-load and CDC CSV files. User data and malformed records are synthetic."""

import csv
import io
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import AnalysisException, PySparkException

from shoplake.defaults import utc
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.operators.feed import current_snapshot, load_rows, parse_columns
from shoplake.plans.change_capture import capture_changes
from shoplake.plans.feed_ingest import (
    FILES,
    orders_csv_ingest,
    run_feed_ingest,
    users_csv_ingest,
)
from shoplake.reports.deliveries import cdc_file_audit
from shoplake.sources.change_files import LayoutError, read_feed
from shoplake.sources.raw_zone import RawZone
from tests.support import (
    assert_same_rows,
    at,
    captured_log,
    read_amount,
    read_time,
    rows_of,
    run_sql,
    write_files,
)


def read_change_files(
    raw_dir: str, layout: FeedLayout
) -> list[tuple[str, bool, int, list[list[str]]]]:
    """Return each file's path, full-load flag, expected field count and records, in feed order."""
    files = []
    for path, content in run_sql(raw_dir, "SELECT * FROM cdc_files"):
        if fnmatchcase(path, f"cdc/{layout.name}/*.csv"):
            is_load = "/LOAD" in path
            records = [
                record
                for record in csv.reader(io.StringIO(content, newline=""))
                if record
            ]
            files.append((path, is_load, len(layout.columns) + (not is_load), records))
    return sorted(files, key=lambda file: (not file[1], file[0]))


def parse_change_files(raw_dir: str, layout: FeedLayout, pattern: str) -> list[tuple]:
    parsers = {
        **dict.fromkeys(layout.times, read_time),
        **dict.fromkeys(layout.amounts, read_amount),
    }
    rows = []
    for path, is_load, field_count, records in read_change_files(raw_dir, layout):
        if (
            (is_load or fnmatchcase(path, f"*/{pattern}"))
            and records
            and len(records[0]) == field_count
        ):
            for row_number, record in enumerate(records, 1):
                fields = zip(
                    ("op", *layout.columns),
                    ["I"] * is_load + record + [""] * field_count,
                )
                values = (
                    parsers.get(name, str)(text) if text else None
                    for name, text in fields
                )
                rows.append((path, row_number, len(rows) + 1, *values))
    return rows


def test_user_files_are_parsed_with_sequence_numbers(spark, raw_dir):
    assert_same_rows(
        users_csv_ingest(spark, raw_dir), parse_change_files(raw_dir, USERS, "*.csv")
    )


def test_order_files_are_filtered_by_glob_and_parsed(spark, raw_dir):
    expected = [
        (*row[:2], *row[3:]) for row in parse_change_files(raw_dir, ORDERS, "2026*.csv")
    ]
    assert_same_rows(orders_csv_ingest(spark, raw_dir), expected)


def test_audit_counts_records_with_wrong_field_count(spark, raw_dir):
    expected = [
        (
            path,
            layout.name,
            "load" if is_load else "change",
            len(records),
            sum(len(record) < field_count for record in records),
            sum(len(record) > field_count for record in records),
            sum("\n" in "".join(record) for record in records),
            not records or len(records[0]) == field_count,
        )
        for layout in (USERS, ORDERS)
        for path, is_load, field_count, records in read_change_files(raw_dir, layout)
    ]
    assert_same_rows(cdc_file_audit(spark, raw_dir), expected)


@pytest.mark.parametrize("zone", ["sample", "awkward"])
def test_folder_and_table_sources_produce_same_feed(spark, zones, zone, tmp_path):
    write_files(tmp_path, dict(run_sql(zones[zone], "SELECT * FROM cdc_files")))
    table = run_feed_ingest(spark, USERS, f"{tmp_path}/cdc/users", f"{tmp_path}/feed")
    expected = [
        (path.removeprefix("cdc/"), *rest)
        for path, *rest in parse_change_files(zones[zone], USERS, "*.csv")
    ]
    assert_same_rows(table.read(), expected)


def test_rejected_file_is_logged_and_recorded(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "LOAD1.csv": "o1,u1,2026-01-01,5,pending\n",
            "20260301-000000000.csv": "U,o1,u1,,5,new,x",
        },
    )
    with captured_log() as log_output:
        table = run_feed_ingest(spark, ORDERS, str(tmp_path), f"{tmp_path}/feed")
    assert "20260301-000000000.csv" in log_output.getvalue()
    assert rows_of(table.read().select("op", "order_id")) == [("I", "o1")]
    assert rows_of(table.read(FILES).filter("NOT accepted").select("file_path")) == [
        ("orders/20260301-000000000.csv",)
    ]


def test_parses_quoted_fields_and_filename_timestamp(spark, tmp_path):
    files = {
        "LOAD1.csv": 'u1,"A ""Q"" B",a\\b,"1 Row\nTown",,active\nu2, Bo ,"",,,\n',
        "20260301-101500250.csv": "U,u1,A,,,,premium\n\nD,u2",
    }
    write_files(tmp_path, files)
    feed_df = read_feed(spark, USERS, f"{tmp_path}/LOAD*", f"{tmp_path}/2026*")
    file_time = at("2026-03-01 10:15:00.250")
    assert_same_rows(
        feed_df.select(
            "op", "user_id", "name", "email", "address", "file_time", "row_no"
        ),
        [
            ("I", "u1", 'A "Q" B', "a\\b", "1 Row\nTown", None, 1),
            ("I", "u2", " Bo ", None, None, None, 2),
            ("U", "u1", "A", None, None, file_time, 1),
            ("D", "u2", None, None, None, file_time, 2),
        ],
    )


def test_read_feed_allows_missing_changes_but_rejects_missing_load_and_invalid_files(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "LOAD1.csv": "u1,,,,,\n",
            "20260301-000000000.csv": "U,u1\n",
            "7.csv": "U,u1,,,,,\n",
        },
    )
    load_glob = f"{tmp_path}/LOAD*"
    assert read_feed(spark, USERS, load_glob, f"{tmp_path}/2027*").count() == 1
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_feed(spark, USERS, f"{tmp_path}/elsewhere/LOAD*", None)
    with pytest.raises(LayoutError, match="20260301"):
        read_feed(spark, USERS, load_glob, f"{tmp_path}/2026*")
    with pytest.raises(PySparkException, match="No time in the name"):
        read_feed(spark, USERS, load_glob, f"{tmp_path}/7.csv").collect()


def test_applying_captured_changes_reproduces_new_snapshot(spark, zones, tmp_path):
    raw_zone = RawZone(spark, zones["sample"])
    old_df = raw_zone.table("users_load")
    new_df = raw_zone.table("users_reload")
    capture_changes(old_df, new_df, USERS, str(tmp_path), utc("2026-05-08"))
    write_files(tmp_path, {"LOAD1.csv": ""})

    changes_df = read_feed(spark, USERS, f"{tmp_path}/LOAD*", f"{tmp_path}/2026*.csv")
    snapshot_df = current_snapshot(
        load_rows(old_df, USERS, raw_zone.load_time).unionByName(changes_df), USERS
    )
    assert_same_rows(snapshot_df.select(*USERS.columns), parse_columns(new_df, USERS))
    assert capture_changes(
        new_df, new_df, USERS, str(tmp_path), utc("2026-05-09")
    ).isEmpty()
