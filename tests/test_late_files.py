"""Tests for CDC files that arrive out of order. All user records are synthetic test data."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake import cli
from shoplake.sinks.table import ROWS, Table
from shoplake.streaming.changes import DAILY_TOTALS
from tests.support import data_files, rows_of, corrupt_files, write_files

ON_TIME_FILES = {
    "cdc/users/LOAD1.csv": "u1,Ada,,,,active\nu2,Bo,,,,active\nu3,Cy,,,,active\n",
    "cdc/orders/LOAD1.csv": "o1,u1,2026-01-01,10,pending\no2,u2,2026-01-02,20,pending\no3,u3,2026-01-03,30,pending\n",
    "cdc/users/20260302-000000000.csv": "D,u1,,,,,\nU,u2,Bo,,,,inactive\n",
    "cdc/orders/20260302-000000000.csv": "D,o1,,,,\nU,o2,u2,2026-01-02,20,cancelled\n",
}
LATE_FILES = {
    "cdc/users/20260301-000000000.csv": "".join(
        f"U,u{n},,,,,premium\n" for n in (1, 2, 3)
    ),
    "cdc/orders/20260301-000000000.csv": "".join(
        f"U,o{n},u{n},2026-01-0{n},{n}0,completed\n" for n in (1, 2, 3)
    ),
}
USER_FILE_ARGS = "--load ~/cdc/users/LOAD*.csv --changes ~/cdc/users/2026*.csv"
ORDER_FILE_ARGS = "--load ~/cdc/orders/LOAD*.csv --changes ~/cdc/orders/2026*.csv"
USER_HISTORY_COMMAND = f"stream-users {USER_FILE_ARGS} --every catch-up"

# Job command -> (table part, columns to check, rows expected if the files were applied in chronological order).
JOBS = {
    "merge-orders --raw ~ --run 1": (
        ROWS,
        ["order_id", "order_status", "user_status"],
        [("o2", "cancelled", "inactive"), ("o3", "completed", "premium")],
    ),
    f"replicate-users {USER_FILE_ARGS}": (
        ROWS,
        ["user_id", "status"],
        [("u2", "inactive"), ("u3", "premium")],
    ),
    f"stream-orders {ORDER_FILE_ARGS} --users ~/users --every catch-up": (
        ROWS,
        ["order_id", "order_status"],
        [("o2", "cancelled"), ("o3", "completed")],
    ),
    f"stream-revenue {ORDER_FILE_ARGS} --every catch-up": (
        DAILY_TOTALS,
        ["order_count", "revenue"],
        [(1, 30)],
    ),
}


def write_files_and_run(
    spark: SparkSession,
    base_dir: Path,
    files: dict[str, str],
    command: str,
    table_name: str = "table",
) -> int:
    write_files(base_dir, files)
    return cli.main(
        f"{command} --table ~/{table_name}".replace("~", str(base_dir)).split(), spark
    )


@pytest.mark.parametrize("command", JOBS, ids=lambda command: command.split()[0])
def test_late_file_result_matches_in_order_processing(spark, tmp_path, command):
    part, columns, expected = JOBS[command]
    if "--users" in command:
        write_files_and_run(
            spark, tmp_path, ON_TIME_FILES, f"replicate-users {USER_FILE_ARGS}", "users"
        )
    assert (
        write_files_and_run(spark, tmp_path, ON_TIME_FILES, command)
        == write_files_and_run(spark, tmp_path, LATE_FILES, command)
        == 0
    )
    assert (
        rows_of(Table(spark, f"{tmp_path}/table").read(part).select(*columns))
        == expected
    )


def test_user_history_accepts_late_file_only_if_in_order_per_user(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    non_conflicting_files = {
        "cdc/users/20260215-000000000.csv": "U,u3,Cy,,,,suspended\n"
    }
    assert (
        write_files_and_run(spark, tmp_path, ON_TIME_FILES, USER_HISTORY_COMMAND)
        == write_files_and_run(
            spark, tmp_path, non_conflicting_files, USER_HISTORY_COMMAND
        )
        == 0
    )
    snapshot_before = table.current()
    assert (
        write_files_and_run(spark, tmp_path, LATE_FILES, USER_HISTORY_COMMAND) == 1
        and table.current() == snapshot_before
    )
    assert rows_of(table.read(where="is_current").select("status", "version_no")) == [
        ("inactive", 2),
        ("suspended", 2),
    ]


def test_user_history_updates_without_reading_expired_versions(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    assert (
        write_files_and_run(spark, tmp_path, ON_TIME_FILES, USER_HISTORY_COMMAND) == 0
    )
    corrupt_files(data_files(table, "2026-03-02"))
    reactivation_files = {
        "cdc/users/20260303-000000000.csv": "I,u1,Ada,,,,active\nU,u2,Bo,,,,active\n"
    }
    assert (
        write_files_and_run(spark, tmp_path, reactivation_files, USER_HISTORY_COMMAND)
        == 0
    )
    current_versions = table.read(where="expiration_day IS NULL").select(
        "user_id", "version_no"
    )
    assert rows_of(current_versions) == [("u1", 2), ("u2", 3), ("u3", 1)]
