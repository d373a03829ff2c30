"""Check query results against hand-computed rows for a small shop dataset. All user data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoplake.defaults import utc
from shoplake.plans.publishing import CuratedTables, hourly_report, refresh
from shoplake.queries import discover_queries
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    corrupt_files,
    write_raw_zone,
)


def parse_timestamp(text: str) -> datetime:
    return at(f"2026-{text}")


def day(text: str) -> date:
    return parse_timestamp(text).date()


def make_daily_rows(start: str, end: str, *values) -> list[tuple]:
    return [
        (day(start) + timedelta(n), *values)
        for n in range((day(end) - day(start)).days + 1)
    ]


MAIL, SEVEN = "ada@mail.invalid", Decimal("7.01")
SHOP_TABLES = {
    "users_load": [
        ("u1", "Ada", MAIL, "1 Row", "2026-01-10", "active"),
        ("u2", "Bo", None, None, "2026-01-20", "premium"),
        ("u3", "Cy", None, None, "soon", "inactive"),
    ],
    "users_cdc": [
        (
            "U",
            "u1",
            "Ada L",
            MAIL,
            "1 Row",
            "2026-01-10",
            "active",
            parse_timestamp("02-10"),
            1,
        ),
        (
            "U",
            "u2",
            "Bo",
            None,
            None,
            "2026-01-20",
            "inactive",
            parse_timestamp("02-10"),
            2,
        ),
        ("u", "u3", "Cy", None, None, "soon", "suspended", parse_timestamp("02-10"), 3),
        ("D", "u2", None, None, None, None, None, parse_timestamp("03-05"), 1),
        ("U", "u3", "Cy", None, None, "soon", "active", parse_timestamp("03-05"), 2),
        (
            "I",
            "u4",
            "Di",
            None,
            None,
            "2026-03-05",
            "active",
            parse_timestamp("03-05"),
            3,
        ),
        (
            "I",
            "u4",
            "Di",
            None,
            None,
            "2026-03-05",
            "active",
            parse_timestamp("03-05"),
            4,
        ),
        (
            "I",
            "u2",
            "Bo",
            None,
            None,
            "2026-01-20",
            "active",
            parse_timestamp("04-02"),
            1,
        ),
        ("D", "u3", None, None, None, None, None, parse_timestamp("04-02"), 2),
        ("D", "u9", None, None, None, None, None, parse_timestamp("04-02"), 3),
    ],
    "orders_load": [
        ("o1", "u1", "2026-01-30", "30", "completed"),
        ("o2", "u2", "2026-01-31", "20", "pending"),
        ("o5", None, "never", "5", "cancelled"),
    ],
    "orders_cdc": [
        ("U", "o2", "u2", "2026-01-31", "20", "completed", parse_timestamp("02-02"), 1),
        (
            "I",
            "o3",
            "u1",
            "2026-02-06",
            "45",
            "completed",
            parse_timestamp("02-06 12:00"),
            1,
        ),
        (
            "U",
            "o3",
            "u1",
            "2026-02-06",
            "45",
            "completed",
            parse_timestamp("02-06 12:00"),
            2,
        ),
        (
            "U",
            "o4",
            "u4",
            "2026-03-06",
            "7.005",
            "pending",
            parse_timestamp("03-06"),
            1,
        ),
        (
            "U",
            "o4",
            "u4",
            "2026-03-06",
            "7.005",
            "cancelled",
            parse_timestamp("03-09"),
            1,
        ),
        ("D", "o2", None, None, None, None, parse_timestamp("04-03"), 1),
    ],
    "products": [
        ("p1", "Pen", "Office", 10, 14),
        ("p2", "Ink", "Office", 10, None),
        ("p3", "Mug", None, 20, 0),
    ],
    "order_items": [
        ("i1", "o1", "p1", 2, 10),
        ("i2", "o1", "p2", 1, 10),
        ("i3", "o3", "p1", 1, 10),
        ("i4", "o3", "p2", 3, 10),
        ("i5", "o3", "unknown", 1, 4),
        ("i6", "o2", "p3", 1, 20),
        ("i7", "o4", None, None, 7),
    ],
    "click_events": [
        (
            "e1",
            "u1",
            "view",
            "p1",
            "2026-02-05 10:00:00",
            "s1",
            "mobile",
            "direct",
            parse_timestamp("02-05 10:01"),
        ),
        (
            "e1",
            "u1",
            "view",
            "p1",
            "2026-02-05 10:00:00",
            "s1",
            "mobile",
            "direct",
            parse_timestamp("02-07 10:00"),
        ),
        (
            "e2",
            "u1",
            "add_to_cart",
            "p1",
            "2026-02-05 10:02:00",
            "s1",
            "mobile",
            "direct",
            parse_timestamp("02-05 10:01"),
        ),
        (
            "e3",
            "guest",
            "view",
            "p1",
            "2026-02-10 09:00:00",
            "s2",
            "tablet",
            "email",
            parse_timestamp("02-10 11:00"),
        ),
        (
            "e4",
            None,
            "view",
            "unknown",
            "soon",
            "s3",
            None,
            None,
            parse_timestamp("02-10 11:00"),
        ),
        (*[None] * 8, parse_timestamp("02-10 11:00")),
    ],
}

EXPECTED = {
    "active_users_rolling": [
        *make_daily_rows("02-01", "02-04", 0, 0, 0, None),
        (day("02-05"), 1, 1, 1, 1.0),
        *make_daily_rows("02-06", "02-09", 0, 1, 1, 0.0),
        (day("02-10"), 1, 2, 2, 0.5),
        (day("02-11"), 0, 2, 2, 0.0),
        *make_daily_rows("02-12", "02-16", 0, 1, 2, 0.0),
        *make_daily_rows("02-17", "03-06", 0, 0, 2, 0.0),
        *make_daily_rows("03-07", "03-11", 0, 0, 1, 0.0),
        *make_daily_rows("03-12", "04-30", 0, 0, 0, None),
    ],
    "category_revenue_rollup": [
        ("category_month", "Office", day("01-01"), 30, 3, 1, 1),
        ("category_month", "Office", day("02-01"), 40, 4, 1, 1),
        ("category_month", None, day("02-01"), 4, 1, 1, 1),
        ("category", "Office", None, 70, 7, 2, 1),
        ("category", None, None, 4, 1, 1, 1),
        ("month", None, day("01-01"), 30, 3, 1, 1),
        ("month", None, day("02-01"), 44, 5, 1, 1),
        ("total", None, None, 74, 8, 2, 1),
    ],
    "customer_overview": [
        (
            "u1",
            "active",
            2,
            75,
            parse_timestamp("02-06"),
            2,
            1,
            parse_timestamp("02-05 10:02"),
            4,
        ),
        ("u2", "active", 0, 0, None, 0, 0, None, 1),
        ("u4", "active", 0, 0, None, 0, 0, None, 1),
    ],
    "daily_revenue_restatement": [(day("01-31"), 1, 0, 20, 0, -20)],
    "event_lateness": [
        (day("02-05"), "under_2m", 1, 0, 60.0),
        (day("02-05"), "early", 1, 0, -60.0),
        (day("02-07"), "longer", 0, 1, 172_800.0),
        (day("02-10"), "under_1d", 1, 0, 7_200.0),
        (day("02-10"), "unknown", 1, 0, None),
    ],
    "fact_order_lines_job": [
        (
            "i1",
            "o1",
            "u1",
            parse_timestamp("01-30"),
            "completed",
            "p1",
            "Pen",
            "Office",
            2,
            10,
            20,
        ),
        (
            "i2",
            "o1",
            "u1",
            parse_timestamp("01-30"),
            "completed",
            "p2",
            "Ink",
            "Office",
            1,
            10,
            10,
        ),
        (
            "i3",
            "o3",
            "u1",
            parse_timestamp("02-06"),
            "completed",
            "p1",
            "Pen",
            "Office",
            1,
            10,
            Decimal("10.23"),
        ),
        (
            "i4",
            "o3",
            "u1",
            parse_timestamp("02-06"),
            "completed",
            "p2",
            "Ink",
            "Office",
            3,
            10,
            Decimal("30.68"),
        ),
        (
            "i5",
            "o3",
            "u1",
            parse_timestamp("02-06"),
            "completed",
            "unknown",
            None,
            None,
            1,
            4,
            Decimal("4.09"),
        ),
        (
            "i7",
            "o4",
            "u4",
            parse_timestamp("03-06"),
            "cancelled",
            None,
            None,
            None,
            None,
            7,
            SEVEN,
        ),
    ],
    "fact_orders_drift": [("o2", "not_live", 1, 20), ("o4", "repeated", 2, 0)],
    "fact_orders_profile": [
        ("order_id", 6, 0, 5, "o1", "o5", "o4", 2),
        ("user_id", 6, 1, 3, "u1", "u4", "u1", 2),
        (
            "order_date",
            6,
            1,
            4,
            *(f"2026-{text} 00:00:00.000000" for text in ("01-30", "03-06", "03-06")),
            2,
        ),
        ("total_amount", 6, 0, 5, "5.00", "45.00", "7.01", 2),
        ("order_status", 6, 0, 2, "cancelled", "completed", "cancelled", 3),
        ("user_name", 6, 2, 2, "Ada L", "Di", "Ada L", 2),
        ("user_email", 6, 4, 1, MAIL, MAIL, MAIL, 2),
        ("user_status", 6, 2, 1, "active", "active", "active", 4),
    ],
    "fastest_moving_products": [
        (day("01-26"), "p1", "Office", "Pen", 1, 2, 14, 49.0),
        (day("01-26"), "p2", "Office", "Ink", 2, 1, None, None),
        (day("02-02"), "p2", "Office", "Ink", 1, 3, None, None),
        (day("02-02"), "p1", "Office", "Pen", 2, 1, 14, 98.0),
    ],
    "feed_op_counts": [
        ("users", None, "I", 3, 3, 1),
        ("users", day("02-10"), "U", 2, 2, 1),
        ("users", day("02-10"), "u", 1, 1, 1),
        ("users", day("03-05"), "D", 1, 1, 1),
        ("users", day("03-05"), "U", 1, 1, 1),
        ("users", day("03-05"), "I", 2, 1, 1),
        ("users", day("04-02"), "I", 1, 1, 1),
        ("users", day("04-02"), "D", 2, 2, 1),
        ("orders", None, "I", 3, 3, 1),
        ("orders", day("02-06"), "I", 1, 1, 1),
        *(
            ("orders", day(text), "U", 1, 1, 1)
            for text in ("02-02", "02-06", "03-06", "03-09")
        ),
        ("orders", day("04-03"), "D", 1, 1, 1),
    ],
    "feed_sequence_anomalies": [
        ("users", parse_timestamp("03-05"), 4, "u4", "insert_of_live_key"),
        ("users", parse_timestamp("04-02"), 3, "u9", "delete_of_absent_key"),
        ("orders", parse_timestamp("02-06 12:00"), 2, "o3", "update_without_change"),
        ("orders", parse_timestamp("03-06"), 1, "o4", "update_of_absent_key"),
    ],
    "monthly_churn_rate": [
        (day("02-01"), 2, 1, 0, 0, 0.5),
        (day("03-01"), 1, 0, 0, 1, 0.0),
        (day("04-01"), 3, 0, 1, 0, 0.0),
    ],
    "oldest_cancelled_orders": [
        ("o4", 1, parse_timestamp("03-06"), SEVEN, 1),
        ("o5", 2, None, 5, 0),
    ],
    "order_status_transitions": [
        ("pending", "completed", 1, 1, 48.0, 48.0),
        ("pending", "cancelled", 1, 1, 72.0, 72.0),
    ],
    "order_totals_reconciliation": [
        ("o2", "no_order", 1, None, 20, None),
        ("o3", "mismatch", 3, 45, 44, 1),
        ("o4", "unknown_amount", 1, SEVEN, None, None),
        ("o5", "no_lines", 0, 5, None, None),
    ],
    "orders_as_of_users": [
        (
            "o1",
            "u1",
            parse_timestamp("01-30"),
            30,
            "completed",
            "Ada",
            MAIL,
            "active",
            parse_timestamp("02-01"),
        ),
        (
            "o3",
            "u1",
            parse_timestamp("02-06"),
            45,
            "completed",
            "Ada",
            MAIL,
            "active",
            parse_timestamp("02-01"),
        ),
        (
            "o4",
            "u4",
            parse_timestamp("03-06"),
            SEVEN,
            "cancelled",
            "Di",
            None,
            "active",
            parse_timestamp("03-05"),
        ),
        ("o5", None, None, 5, "cancelled", None, None, None, None),
    ],
    "pending_orders_backlog": [
        (day("02-01"), 1, 20, parse_timestamp("01-31")),
        *make_daily_rows("02-02", "03-05", 0, 0, None),
        *make_daily_rows("03-06", "03-08", 1, SEVEN, parse_timestamp("03-06")),
        *make_daily_rows("03-09", "04-30", 0, 0, None),
    ],
    "product_conversion": [
        ("p1", "Office", 2, 1, 2, 3, 1, 0.5),
        ("p2", "Office", 0, 0, 0, 4, 0, None),
        ("p3", None, 0, 0, 0, 0, 0, None),
    ],
    "products_bought_together": [
        ("p1", "p2", 1, 2, 1.0, 1.0),
        ("p2", "p1", 1, 2, 1.0, 1.0),
    ],
    "referential_integrity": [
        ("order_user", 4, 1, 0, 0, True),
        ("line_order", 7, 0, 1, 1, False),
        ("line_product", 7, 1, 1, 1, False),
        ("event_user", 6, 2, 1, 1, False),
        ("event_product", 6, 1, 1, 1, False),
    ],
    "revenue_trend": [
        *make_daily_rows("01-30", "01-30", 30, 30, 30, None),
        *make_daily_rows("01-31", "01-31", 0, 30, 30, None),
        *make_daily_rows("02-01", "02-05", 0, 30, 0, None),
        *make_daily_rows("02-06", "02-06", 45, 45, 45, 0.5),
    ],
    "signup_cohort_retention": [
        (day("01-01"), 0, 2, 1, 0.5, 30),
        (day("01-01"), 1, 2, 1, 0.5, 45),
    ],
    "user_status_daily": [
        *(
            row
            for status in ("active", "premium", "inactive")
            for row in make_daily_rows("02-01", "02-09", status, 1, 1 / 3)
        ),
        *make_daily_rows("02-10", "03-04", "active", 1, 1 / 3),
        *make_daily_rows("02-10", "03-04", "inactive", 2, 2 / 3),
        *make_daily_rows("03-05", "04-30", "active", 3, 1.0),
    ],
    "users_attribute_changes": [
        ("u1", parse_timestamp("02-10"), 1, "name", "Ada", "Ada L"),
        ("u2", parse_timestamp("02-10"), 2, "status", "premium", "inactive"),
        ("u3", parse_timestamp("03-05"), 2, "status", "inactive", "active"),
    ],
    "users_scd2_counts": [(True, 3, 2), (False, 6, 3)],
    "users_scd2_drift": [
        ("u2", "missing", 0, None, "active"),
        ("u4", "repeated", 2, "active", "active"),
    ],
    "users_scd2_tracked": [
        (
            "u1",
            "Ada",
            MAIL,
            "1 Row",
            "active",
            parse_timestamp("01-10"),
            parse_timestamp("02-01"),
            None,
            True,
            1,
        ),
        (
            "u2",
            "Bo",
            None,
            None,
            "premium",
            parse_timestamp("01-20"),
            parse_timestamp("02-01"),
            parse_timestamp("02-10"),
            False,
            1,
        ),
        (
            "u2",
            "Bo",
            None,
            None,
            "inactive",
            parse_timestamp("01-20"),
            parse_timestamp("02-10"),
            parse_timestamp("03-05"),
            False,
            2,
        ),
        (
            "u2",
            "Bo",
            None,
            None,
            "active",
            parse_timestamp("01-20"),
            parse_timestamp("04-02"),
            None,
            True,
            3,
        ),
        (
            "u3",
            "Cy",
            None,
            None,
            "inactive",
            None,
            parse_timestamp("02-01"),
            parse_timestamp("03-05"),
            False,
            1,
        ),
        (
            "u3",
            "Cy",
            None,
            None,
            "active",
            None,
            parse_timestamp("03-05"),
            parse_timestamp("04-02"),
            False,
            2,
        ),
        (
            "u4",
            "Di",
            None,
            None,
            "active",
            parse_timestamp("03-05"),
            parse_timestamp("03-05"),
            None,
            True,
            1,
        ),
    ],
    "users_unapplied_changes": SHOP_TABLES["users_cdc"][-3:],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        discover_queries()[name](spark, write_raw_zone(tmp_path, **SHOP_TABLES)),
        EXPECTED[name],
    )


def test_hourly_report_prunes_partitions_outside_date_range(spark, tmp_path):
    table_names = CuratedTables.in_database("dashboard")
    refresh(
        RawZone(spark, write_raw_zone(tmp_path, **SHOP_TABLES)),
        table_names,
        utc("2026-05-01"),
    )
    for table in (Table(spark, table_names.fact), Table(spark, table_names.sessions)):
        corrupt_files(
            data_files(table)
            - data_files(table, "2026-02-05")
            - data_files(table, "2026-02-06")
        )
    report_df = hourly_report(
        spark,
        table_names.fact,
        table_names.sessions,
        utc("2026-02-05T10"),
        utc("2026-02-06T01"),
    )
    zero_activity_rows = [
        (parse_timestamp(f"02-05 {hour}:00"), 0, 0, 0, 0, 0, 0)
        for hour in range(11, 24)
    ]
    assert_same_rows(
        report_df,
        [
            (parse_timestamp("02-05 10:00"), 0, 0, 0, 1, 2, 0),
            *zero_activity_rows,
            (parse_timestamp("02-06"), 1, 1, 45, 0, 0, 0),
        ],
    )
