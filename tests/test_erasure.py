"""Tests for erasing users from stored tables. All user data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from shoplake import cli
from shoplake.defaults import RUN_TIME
from shoplake.plans.erasure import erase_users, list_superseded_folders
from shoplake.plans.nightly import NightlyRun
from shoplake.sinks.table import Table
from tests.support import (
    captured_log,
    data_files,
    format_event_line,
    failing_commits,
    rows_of,
    write_files,
)

FILES = {
    "cdc/users/LOAD1.csv": "u1,Ada,ada@mail.invalid,,,active\nu2,Bo,bo@mail.invalid,,,active\n",
    "cdc/users/20260301-000000000.csv": "U,u1,Ada,ada@mail.invalid,,,premium\n",
    "cdc/orders/LOAD1.csv": "o1,u1,2026-01-05,10,completed\no2,u2,2026-01-06,20,completed\no3,,2026-01-05,5,pending\n",
    "clickstream/a.json": "".join(
        format_event_line(f"e{i}", "2026-03-01T10:00:00", user_id=user_id)
        for i, user_id in enumerate(["u1", "u2", None])
    ),
}


def curated(spark: SparkSession, folder: Path) -> tuple[Table, Table, Table]:
    write_files(folder, FILES)
    run = NightlyRun(spark, f"{folder}/curated", RUN_TIME)
    run.from_files(str(folder))
    return run.users, run.sessions, run.fact


def test_erasure_resumes_idempotently_and_lists_folders_with_residual_user_data(
    spark, tmp_path
):
    dimension, sessions, fact = tables = curated(spark, tmp_path)
    revenue_before = rows_of(spark.table("daily_revenue"))
    unaffected_files = data_files(fact, "2026-01-06")
    user_ids_df = spark.sql("VALUES ('u1'), ('u1'), ('U2'), (NULL) AS users(user_id)")
    with failing_commits(sessions):
        erase_users(*tables, user_ids_df)
    assert sessions.read().count() == 3
    assert erase_users(*tables, user_ids_df) == {
        "versions_removed": 2,
        "session_rows_removed": 1,
        "fact_rows_changed": 0,
    }

    assert rows_of(dimension.read().select("user_id")) == [("u2",)]
    assert rows_of(sessions.read().select("user_id")) == [(None,), ("u2",)]
    order_users_df = fact.read().select(
        "order_id", "user_id", "user_name", "user_email", "user_status"
    )
    assert rows_of(order_users_df) == [
        ("o1", *4 * [None]),
        ("o2", "u2", "Bo", "bo@mail.invalid", "active"),
        ("o3", *4 * [None]),
    ]
    assert (
        rows_of(spark.table("daily_revenue")) == revenue_before
        and data_files(fact, "2026-01-06") == unaffected_files
    )

    files = (tmp_path / "curated").rglob("*.parquet")
    folders_with_user_data = {
        str(file.parent)
        for file in files
        if "'u1'" in str(pq.ParquetFile(file).read().to_pylist())
    }
    assert folders_with_user_data and folders_with_user_data <= set(
        list_superseded_folders(*tables)
    )

    snapshots_before = [table.current() for table in tables]
    assert (
        not any(erase_users(*tables, user_ids_df).values())
        and [table.current() for table in tables] == snapshots_before
    )


def test_erase_command_removes_deleted_users_and_retains_reinserted_users(
    spark, tmp_path
):
    dimension, _, _ = curated(spark, tmp_path)
    write_files(
        tmp_path,
        {
            "cdc/users/20260302-000000000.csv": "D,u1,,,,,\nD,u2,,,,,\nI,u2,Bo,,,,active\n"
        },
    )
    table_args = "--users ~/curated/users_scd2 --sessions ~/curated/sessions --fact ~/curated/fact_orders"
    with captured_log() as log_output:
        assert (
            cli.main(
                f"erase --raw ~ {table_args}".replace("~", str(tmp_path)).split(), spark
            )
            == 0
        )
    assert rows_of(dimension.read().select("user_id")) == [("u2",)]
    assert (
        "fact_rows_changed=1" in log_output.getvalue()
        and "not complete until" in log_output.getvalue()
    )
