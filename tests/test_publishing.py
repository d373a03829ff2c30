"""Check that a refresh shuffles only potential duplicates and produces the same counts as full deduplication."""

import re

import pytest

from shoplake.defaults import RUN_TIME, utc
from shoplake.plans.publishing import CuratedTables, refresh
from shoplake.plans.sessions import rebuild_sessions, session_rows, sessions_table
from shoplake.sinks.catalog import scratch_database
from shoplake.sources.raw_zone import RawZone
from tests.support import assert_same_rows, capture_write_plans, write_raw_zone


def event(
    event_id: str | None,
    user_id: str | None,
    day: int,
    event_time: str | None = "2026-03-01T10:00:00",
) -> tuple:
    """Build a view event that landed on the given day of March 2026."""
    return (
        event_id,
        user_id,
        "view",
        None,
        event_time,
        "s1",
        None,
        "",
        utc(f"2026-03-{day:02}"),
    )


EDGE_CASE_EVENTS = {
    "none": [],
    "no copies": [
        event(None, "u1", 1),
        event("", None, 1),
        event("e1", "", 1, None),
        event("e2", "u1", 1, ""),
    ],
    "only copies": [event("e1", "u1", 1)] * 3,
    "copies that differ": [
        *(event(event_id, "u2", 1) for event_id in ("e1", None, "alone")),
        *(event(event_id, "u3", 1) for event_id in ("e1", None)),
        *(event(event_id, "u1", 2, None) for event_id in ("e1", None)),
    ],
}


@pytest.mark.parametrize("case", EDGE_CASE_EVENTS)
def test_landed_mode_produces_same_sessions_and_metrics(spark, tmp_path, case):
    events_df = RawZone(
        spark, write_raw_zone(tmp_path / "raw", click_events=EDGE_CASE_EVENTS[case])
    ).events()
    optimized_table, baseline_table = (
        sessions_table(spark, f"{tmp_path}/{name}") for name in ("sifted", "compared")
    )
    assert rebuild_sessions(
        events_df, optimized_table, landed=True
    ) == rebuild_sessions(events_df, baseline_table)
    assert optimized_table.read().schema == baseline_table.read().schema
    assert_same_rows(optimized_table.read(), baseline_table.read())


def test_refresh_partially_aggregates_unique_events_before_any_shuffle(spark, zones):
    raw = RawZone(spark, zones["awkward"])
    with scratch_database(spark) as database:
        table_names = CuratedTables.in_database(database)
        sessions = sessions_table(spark, table_names.sessions)
        plans = capture_write_plans(sessions)
        refresh(raw, table_names, RUN_TIME)
        assert_same_rows(sessions.read(), session_rows(raw))
    dedup_plan, unique_plan = re.search(
        r"partial_count.*?Union(.*)LeftAnti(.*)", plans[0], re.DOTALL
    ).groups()
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*LeftSemi", dedup_plan, re.DOTALL
    )
    assert (dedup_plan + unique_plan).count("Exchange hashpartitioning") == 1
