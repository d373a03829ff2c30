"""Tests for the order rebuild, merge, purge and validation jobs. All user records are synthetic test data."""

from decimal import Decimal

import pytest

from shoplake.defaults import LAST_MONTH_END, RUN_TIME
from shoplake.layouts import ORDERS, USERS
from shoplake.plans.fact_orders import BUYERS, run_orders_job, run_orders_merge
from shoplake.plans.order_replica import purge_cancelled_orders, rebuild_orders
from shoplake.plans.user_dimension import run_users_job
from shoplake.plans.validation import validate_orders
from shoplake.sinks.partitioning import KEY_BUCKETS
from shoplake.sinks.table import Table, scratch_table
from shoplake.sources.change_files import LayoutError, feed_paths
from shoplake.sources.raw_zone import RawZone
from tests.support import (
    captured_log,
    data_files,
    failing_commits,
    rows_of,
    write_files,
)

FULL_LOAD_FILES = {
    "cdc/users/LOAD1.csv": "u1,Ada,,,,active\nu2,Bo,,,,active\n",
    "cdc/orders/LOAD1.csv": (
        "o1,u1,2026-01-01 9:00:00,10.005,pending\n"
        "o2,u2,2026-01-02,20,pending\n"
        "o3,,2026-01-03,30,completed\n"
        "o4,u1,2026-01-04,40,cancelled\n"
    ),
}


def test_rebuild_joins_user_dimension_and_preserves_table_on_malformed_file(
    spark, tmp_path
):
    def run_job():
        return run_orders_job(
            spark, *feed_paths(str(tmp_path), ORDERS), f"{tmp_path}/users", table.path
        )

    def read_orders():
        return rows_of(
            table.read().select("order_id", "total_amount", "order_status", "user_name")
        )

    table = Table(spark, f"{tmp_path}/fact")
    write_files(
        tmp_path,
        FULL_LOAD_FILES | {"cdc/users/20260301-000000000.csv": "I,u2,Bob,,,,active\n"},
    )
    run_users_job(
        spark, *feed_paths(str(tmp_path), USERS), f"{tmp_path}/users", RUN_TIME
    )
    assert run_job()["change_rows"] == 0

    changes = "U,o1,u1,2026-01-01 09:00:00,10.005,completed\nU,o3,,2025-12-31,1,pending\nD,o4,,,,\n"
    write_files(tmp_path, {"cdc/orders/20260301-000000000.csv": changes})
    with captured_log() as log_output:
        metrics = run_job()
    expected = [
        ("o1", Decimal("10.01"), "completed", "Ada"),
        ("o2", 20, "pending", "Bo"),
        ("o2", 20, "pending", "Bob"),
        ("o3", 30, "completed", None),
        ("o4", 40, "cancelled", "Ada"),
    ]
    assert read_orders() == expected and data_files(table, "2026-01-03")
    assert metrics == {
        "load_rows": 4,
        "change_rows": 3,
        "deduplicated_orders": 4,
        "current_users": 3,
        "fact_rows": 5,
    }
    assert "order_status=completed, count=2, avg_value=20.01" in log_output.getvalue()

    write_files(tmp_path, {"cdc/orders/20260302-000000000.csv": "U,o1\n"})
    with pytest.raises(LayoutError):
        run_job()
    assert read_orders() == expected


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    spark.conf.set(KEY_BUCKETS, 1_000)
    table = Table(spark, f"{tmp_path}/fact")
    write_files(tmp_path, FULL_LOAD_FILES)
    run_orders_merge(spark, str(tmp_path), table.path, 1)
    unaffected_files = data_files(table, "2026-01-03")
    buyer_files = set(table.read(BUYERS).inputFiles())

    changes = {
        "cdc/orders/20260301-000000000.csv": "U,o1,u1,2026-01-09,10,completed\nD,o4,,,,\n",
        "cdc/users/20260301-000000000.csv": "U,u2,Bob,,,,active\n",
    }
    write_files(tmp_path, changes)
    with failing_commits(table):
        run_orders_merge(spark, str(tmp_path), table.path, 2)
    for run_id in (3, 4):
        run_orders_merge(spark, str(tmp_path), table.path, run_id)

    orders = rows_of(
        table.read().selectExpr("order_id", "day(order_date)", "user_name", "last_run")
    )
    assert orders == [("o1", 9, "Ada", 3), ("o2", 2, "Bob", 3), ("o3", 3, None, 1)]
    assert data_files(table, "2026-01-03") == unaffected_files and not data_files(
        table, "2026-01-01"
    )
    assert (
        len(buyer_files),
        len(buyer_files & set(table.read(BUYERS).inputFiles())),
    ) == (2, 1)


def test_interrupted_purge_creates_no_orphans_and_completes_on_retry(
    spark, zones, tmp_path
):
    def count_orphans() -> int:
        return items.read().join(orders.read(), "order_id", "left_anti").count()

    raw = RawZone(spark, zones["awkward"])
    orders = rebuild_orders(raw.feed(ORDERS), f"{tmp_path}/orders")
    items = scratch_table(raw.items(), "items")
    expected_purge_count = (
        orders.read()
        .filter("order_status = 'cancelled' AND order_date < '2026-04-01'")
        .count()
    )
    orphans_before = count_orphans()

    with failing_commits(orders):
        purge_cancelled_orders(orders, items, LAST_MONTH_END)
    assert (
        count_orphans() == orphans_before and items.read().count() < raw.items().count()
    )
    assert purge_cancelled_orders(orders, items, LAST_MONTH_END) == {
        "orders_removed": expected_purge_count,
        "order_items_removed": 0,
    }
    assert count_orphans() == orphans_before


def test_validation_quarantines_invalid_rows_and_casts_valid_rows(spark, zones):
    feed = RawZone(spark, zones["awkward"]).feed(ORDERS)
    reason_counts = validate_orders(feed, "checked.orders").reasons
    valid_df = spark.table("checked.orders_valid")
    quarantined_df = spark.table("checked.orders_quarantined")
    assert valid_df.count() + quarantined_df.count() == feed.count()
    assert valid_df.filter(
        "op <> 'D' AND (order_date IS NULL OR NOT total_amount >= 0)"
    ).isEmpty()
    assert [dict(df.dtypes)["total_amount"] for df in (valid_df, quarantined_df)] == [
        "decimal(10,2)",
        "string",
    ]
    assert (
        reason_counts["missing_user"]
        == feed.filter("user_id IS NULL AND NOT op <=> 'D'").count()
    )
