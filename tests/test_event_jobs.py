"""Tests for the event aggregation, cleaning and validation jobs. The malformed lines are synthetic test data."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoplake.defaults import utc
from shoplake.plans.event_ingest import QUARANTINE, clean_events
from shoplake.plans.sessions import (
    add_to_sessions,
    run_sessions_job,
    session_rows,
    sessions_table,
)
from shoplake.plans.validation import validate_events
from shoplake.sinks.table import Table
from shoplake.sources.event_files import read_events
from shoplake.sources.raw_zone import RawZone
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    format_event_line,
    failing_commits,
    rows_of,
    write_files,
)


def test_sessions_job_handles_malformed_and_duplicate_records_in_gzip_files(
    spark, tmp_path
):
    files = {
        "2026/03/01/10/a.json.gz": format_event_line("e1", "2026-03-01T10:05:00")
        + format_event_line("e2", "soon")
        + "not json\n",
        "2026/03/01/11/b.json.gz": format_event_line("e1", "2026-03-01T10:05:00")
        + '{"event_id": "cut\n',
        "2026/03/02/00/c.json.gz": format_event_line(
            "e3", "2026-03-01T12:59:59+02:00", "purchase"
        ),
    }
    write_files(tmp_path / "raw", files)
    table = Table(spark, f"{tmp_path}/sessions")
    expected = [
        (None, None, 1, 0, 0),
        ("s1", None, 1, 1, 0),
        ("s1", at("2026-03-01 10:00"), 2, 1, 1),
    ]

    for _ in range(2):
        metrics = run_sessions_job(spark, f"{tmp_path}/raw", table.path)
        assert metrics == {"raw_events": 6, "deduplicated_events": 4, "session_rows": 3}
    with failing_commits(table):
        run_sessions_job(spark, f"{tmp_path}/raw/2026/03/02", table.path)
    assert (
        rows_of(
            table.read().select(
                "session_id", "session_hour", "event_count", "views", "purchases"
            )
        )
        == expected
    )
    assert len(data_files(table, "2026-03-01")) == 1


def test_late_events_update_past_hours_without_rewriting_other_partitions(
    spark, tmp_path
):
    first_event = format_event_line("e1", "2026-03-01T10:00:00")
    second_event = format_event_line("e2", "2026-03-02T10:00:00")
    write_files(
        tmp_path,
        {
            "1/a.json": first_event + second_event,
            "2/b.json": second_event + format_event_line("e3", "2026-03-01T10:30:00"),
        },
    )
    table = sessions_table(spark, f"{tmp_path}/sessions")
    add_to_sessions(read_events(spark, f"{tmp_path}/1"), table, 1)
    unaffected_files = data_files(table, "2026-03-02")

    with failing_commits(table):
        add_to_sessions(read_events(spark, f"{tmp_path}/2"), table, 2)
    for run_id in (3, 4):
        add_to_sessions(read_events(spark, f"{tmp_path}/2"), table, run_id)
    assert rows_of(
        table.read().selectExpr("day(session_hour)", "event_count", "last_run")
    ) == [(1, 2, 3), (2, 1, 1)]
    assert data_files(table, "2026-03-02") == unaffected_files


def test_overlapping_incremental_loads_match_full_rebuild(spark, zones, tmp_path):
    raw = RawZone(spark, zones["awkward"])
    table = sessions_table(spark, f"{tmp_path}/sessions")
    for run_id, cutoff in enumerate(["2026-02-15", "2026-03-08", "2027-01-01"], 1):
        add_to_sessions(
            raw.events().filter(col("landed_at") < utc(cutoff)), table, run_id
        )
    assert_same_rows(table.read().drop("last_run"), session_rows(raw))


def test_cleaning_accounts_for_every_row(spark, zones, tmp_path):
    events = RawZone(spark, zones["awkward"]).events()
    table = clean_events(events, f"{tmp_path}/events")
    assert_same_rows(table.read(QUARANTINE), events.filter("event_id IS NULL"))
    assert (
        table.read().agg(F.sum("copies")).first()[0]
        == events.filter("event_id IS NOT NULL").count()
    )
    assert data_files(table, "2026-03-01")


def test_union_of_valid_and_quarantined_events_equals_input(spark, zones, tmp_path):
    events = RawZone(spark, zones["awkward"]).events()
    result = validate_events(events, f"{tmp_path}/checked")
    assert_same_rows(
        result.valid.unionByName(result.quarantined.drop("reason")), events
    )
    assert result.reasons == dict(rows_of(result.quarantined.groupBy("reason").count()))
