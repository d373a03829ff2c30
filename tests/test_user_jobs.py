"""Test the jobs that maintain the user dimension, history and replica. All user data is fictional."""

from pathlib import Path

import pytest

from shoplake.defaults import RELOAD_TIME, utc
from shoplake.joblog import Metrics
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.feed import parse_columns
from shoplake.plans.user_dimension import AmbiguousBatchError, run_users_job
from shoplake.plans.user_history import rebuild_history, resync_history
from shoplake.plans.user_replica import (
    deactivate_dormant_users,
    replica_table,
    update_replica,
)
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone
from tests.support import (
    assert_same_rows,
    captured_log,
    data_files,
    failing_commits,
    rows_of,
    write_files,
)

LOAD = {
    "LOAD1.csv": 'u1,Ada,,"1 Row\nTown",2026-01-01,active\nu2,Bo,,,,active\nu3,Cy,,,,active\n'
}
CHANGES = {
    "20260301-120000000.csv": "U,u1,Ada,,,,premium\nD,u2,,,,,\nI,u4,Di,,,,active\nu,u3,Cy,,,,inactive\n"
}


def run(table: Table, day: int, files: dict[str, str], **options) -> Metrics:
    """Write input files to a directory next to the table, then run the users job for the given day of March 2026."""
    raw_dir = Path(table.path).with_name("raw")
    write_files(raw_dir, files)
    paths = f"{raw_dir}/LOAD*.csv", f"{raw_dir}/2026*.csv"
    return run_users_job(
        table.spark, *paths, table.path, utc(f"2026-03-{day:02d}"), **options
    )


def versions(table: Table) -> list[tuple]:
    return rows_of(
        table.read().selectExpr(
            "user_id", "status", "day(effective_date)", "day(expiration_date)"
        )
    )


def test_job_applies_scd2_changes_and_reports_metrics(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD)
    with captured_log() as log_output:
        metrics = run(table, 2, CHANGES)
    assert versions(table) == [
        ("u1", "active", 1, 2),
        ("u1", "premium", 2, None),
        ("u2", "active", 1, 2),
        ("u3", "active", 1, None),
        ("u4", "active", 2, None),
    ]
    input_counts = {
        "load_rows": 0,
        "change_rows": 4,
        "inserts": 1,
        "updates": 1,
        "deletes": 1,
    }
    assert metrics == {**input_counts, "current_versions": 3, "closed_versions": 2}
    assert "user_id=u4" in log_output.getvalue()


def test_job_is_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD)
    with failing_commits(table):
        run(table, 2, CHANGES)
    assert len(versions(table)) == 3
    run(table, 2, {})
    snapshot_before = table.current()
    run(table, 3, {})
    assert table.current() == snapshot_before and len(versions(table)) == 5


def test_late_file_is_applied_without_rewriting_closed_partitions(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD | CHANGES)
    first_day_files = data_files(table, "2026-03-01")
    with captured_log() as log_output:
        run(table, 2, {"20260215-000000000.csv": "I,u5,Ed,,,,active\n"})
    assert ("u5", "active", 2, None) in versions(table) and len(versions(table)) == 6
    assert data_files(table, "2026-03-01") == first_day_files
    assert "older than one it has applied" in log_output.getvalue()


def test_late_file_does_not_override_newer_delete_or_update(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD | CHANGES)
    run(
        table,
        2,
        {
            "20260215-000000000.csv": "".join(
                f"U,u{n},,,,,suspended\n" for n in (1, 2, 3)
            )
        },
    )
    current_df = table.read(where="is_current").select("user_id", "status")
    assert rows_of(current_df) == [
        ("u1", "premium"),
        ("u3", "suspended"),
        ("u4", "active"),
    ]


def test_strict_mode_rejects_multiple_updates_to_existing_user(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD, strict=True)
    conflicting_updates = {
        "20260301-120000000.csv": "U,u1,Ada,,,,premium\nU,u1,Ada,,,,inactive\n"
    }
    with pytest.raises(AmbiguousBatchError, match="u1"):
        run(table, 2, conflicting_updates, strict=True)
    assert table.current().commits == 1
    run(table, 2, {})
    assert ("u1", "inactive", 2, None) in versions(table)


def test_only_tracked_column_changes_create_new_version(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/users")
    run(table, 1, LOAD)
    changes = {"20260301-120000000.csv": "U,u2,Bob,,,,active\nU,u3,Cy,,,,inactive\n"}
    run(table, 2, changes, tracked=["address", "status"])
    assert versions(table)[1:] == [
        ("u2", "active", 1, None),
        ("u3", "active", 1, 2),
        ("u3", "inactive", 2, None),
    ]


def test_resync_aligns_current_versions_with_reload_and_is_idempotent(
    spark, zones, tmp_path
):
    raw = RawZone(spark, zones["awkward"])
    table = rebuild_history(raw.feed(USERS), f"{tmp_path}/history")
    reload_df = raw.table("users_reload")
    current_count_before = table.read().filter("is_current").count()

    metrics = resync_history(reload_df, table, RELOAD_TIME)
    assert_same_rows(
        table.read().filter("is_current").select(*USERS.columns),
        parse_columns(reload_df, USERS),
    )
    assert (
        metrics["changed"] + metrics["removed"] + metrics["unchanged"]
        == current_count_before
    )

    snapshot_before = table.current()
    rerun_metrics = resync_history(reload_df, table, utc("2026-05-09"))
    assert rerun_metrics == {
        "added": 0,
        "changed": 0,
        "removed": 0,
        "unchanged": reload_df.count(),
    }
    assert table.current() == snapshot_before


def test_replayed_changes_do_not_undo_bulk_update(spark, zones, tmp_path):
    raw = RawZone(spark, zones["sample"])
    table = replica_table(spark, f"{tmp_path}/users")
    update_replica(raw.feed(USERS), table)
    with captured_log() as log_output:
        updated_df = deactivate_dormant_users(
            table, raw.live(ORDERS), utc("2026-03-01")
        )
    update_replica(raw.changes(USERS), table)
    assert rows_of(
        table.read().join(updated_df, "user_id").select("status").distinct()
    ) == [("inactive",)]
    assert f"updated_rows={updated_df.count()}" in log_output.getvalue()
