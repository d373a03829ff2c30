"""Test reports on small event sets, covering time window boundaries and non-default parameters."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from shoplake.plain_sql import load_plain_sql
from shoplake.reports.attribution import order_attribution
from shoplake.reports.audience import burst_users
from shoplake.reports.visits import (
    cart_abandonment,
    find_common_paths,
    ordered_funnel,
    sessions_by_inactivity,
    top_session_paths,
)
from shoplake.sources.raw_zone import RawZone
from tests.support import assert_same_rows, at, rows_of, run_sql, write_raw_zone

START = at("2026-03-01 23:59:30")
MICROSECOND = 1e-6
HOUR, DAY = 3_600, 86_400


def timestamp_after(seconds: float) -> str:
    return str(START + timedelta(seconds=seconds))


def write_session_zone(
    raw_dir: Path,
    events_by_user: dict[str, list[tuple[float, str]]],
    **tables: list[tuple],
) -> str:
    """Write a raw zone with one session per user from (seconds, event type) pairs, numbering referrers from ``r0``."""
    rows = [
        (
            f"{user}{i}",
            user,
            event_type,
            "p1",
            timestamp_after(seconds),
            user,
            user,
            f"r{i}",
            START,
        )
        for user, user_events in events_by_user.items()
        for i, (seconds, event_type) in enumerate(user_events)
    ]
    return write_raw_zone(raw_dir, click_events=rows, **tables)


def views(*seconds: float) -> list[tuple[float, str]]:
    return [(offset, "view") for offset in seconds]


def test_gap_equal_to_idle_timeout_does_not_split_session(spark, tmp_path):
    raw_dir = write_session_zone(
        tmp_path, {"u": views(0, HOUR, 2 * HOUR, 3 * HOUR + MICROSECOND)}
    )
    visits_df = sessions_by_inactivity(spark, raw_dir, idle=timedelta(hours=1))
    assert rows_of(visits_df.select("visit_no", "event_count", "entry_referrer")) == [
        (1, 3, "r0"),
        (2, 1, "r3"),
    ]


def test_burst_window_counts_ties_spans_midnight_and_excludes_boundary(spark, tmp_path):
    raw_dir = write_session_zone(
        tmp_path,
        {
            "fast": views(0, 0, 60 - MICROSECOND, 500, 500, 500),
            "slow": views(0, 30, 60, 90),
        },
    )
    assert rows_of(burst_users(spark, raw_dir, min_events=3)) == [
        ("fast", 3, at(timestamp_after(60 - MICROSECOND)), 6, 0.6)
    ]


def test_cart_abandonment_grace_period_bounds_are_inclusive(spark, tmp_path):
    purchases = {
        "before": -MICROSECOND,
        "at_once": 0,
        "just_in_time": DAY,
        "too_late": DAY + MICROSECOND,
    }
    raw_dir = write_session_zone(
        tmp_path,
        {
            user: [(0, "add_to_cart"), (offset, "purchase")]
            for user, offset in purchases.items()
        },
    )
    assert rows_of(cart_abandonment(spark, raw_dir).select("user_id")) == [
        ("before",),
        ("too_late",),
    ]


def test_attribution_lookback_bounds_are_inclusive(spark, tmp_path):
    order = ("o1", "u", timestamp_after(7 * DAY), "10", "completed")
    raw_dir = write_session_zone(
        tmp_path,
        {"u": views(-MICROSECOND, 0, DAY, 7 * DAY, 7 * DAY + MICROSECOND)},
        orders_load=[order],
    )
    attribution_df = order_attribution(spark, raw_dir).select(
        "touch_count", "first_referrer", "last_referrer"
    )
    assert rows_of(attribution_df) == [(3, "r1", "r3")]


def test_funnel_steps_count_only_in_order(spark, tmp_path):
    sessions = {
        "all": [
            "purchase",
            "view",
            "add_to_cart",
            "click",
            "wish",
            "add_to_cart",
            "purchase",
        ],
        "backwards": ["purchase", "add_to_cart", "click", "view"],
        "cart_last": ["view", "add_to_cart", "click", "purchase", "add_to_cart"],
        "no_view": ["click", "add_to_cart", "purchase"],
    }
    funnel_df = ordered_funnel(
        spark,
        write_session_zone(
            tmp_path, {name: list(enumerate(sessions[name])) for name in sessions}
        ),
    )
    steps = rows_of(
        funnel_df.select("device", expr("viewed + clicked + carted + purchased"))
    )
    assert steps == [("all", 4), ("backwards", 1), ("cart_last", 3), ("no_view", 0)]


@pytest.mark.parametrize("zone", ["sample", "awkward"])
@pytest.mark.parametrize("size", [8, 100])
def test_paths_match_reference_sql_when_long_sessions_are_chunked(
    spark, zones, zone, size
):
    expected = [
        row
        for row in run_sql(zones[zone], load_plain_sql(top_session_paths))
        if row[1] <= size
    ]
    assert_same_rows(
        find_common_paths(
            RawZone(spark, zones[zone]).events(), size, events_per_piece=3
        ),
        expected,
    )
