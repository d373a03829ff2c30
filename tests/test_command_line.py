"""End-to-end CLI tests. User data and malformed files are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake import cli
from shoplake.plans.views import revenue_view
from shoplake.sinks.table import Table
from shoplake.streaming.changes import DAILY_TOTALS
from tests.support import at, captured_log, format_event_line, rows_of, write_files

LANDED_AT_FIELD = {"landed_at": "2026-03-01T10:01:00Z"}
FILES = {
    "cdc/users/LOAD1.csv": "u1,Ada,ada@mail.invalid,,2026-01-01,active\n",
    "cdc/users/20260301-090000000.csv": "U,u1,Ada,ada@mail.invalid,,2026-01-01,inactive\n",
    "cdc/orders/LOAD1.csv": "o1,u1,2026-01-05,10,completed\n",
    "cdc/orders/20260301-100500000.csv": "I,o2,u1,2026-03-01 10:03:00,20,completed\n",
    "clickstream/2026/03/01/10/a.json.gz": (
        2 * format_event_line("e1", "2026-03-01T10:00:00", **LANDED_AT_FIELD)
        + format_event_line("e2", "2026-03-01T10:00:30", "purchase", **LANDED_AT_FIELD)
    ),
}

NIGHTLY_COMMAND = "nightly --raw ~ --warehouse ~/warehouse --run-time 2026-05-01"
USER_FILE_ARGS = "--load ~/cdc/users/LOAD*.csv --changes ~/cdc/users/2026*.csv"
ORDER_CHANGE_ARGS = "--changes ~/cdc/orders/2026*.csv"
ORDER_FILE_ARGS = f"--load ~/cdc/orders/LOAD*.csv {ORDER_CHANGE_ARGS}"
EVENT_ARGS = "--events ~/clickstream"
CATCH_UP_ARGS = "--every catch-up"


def make_cli_runner(spark: SparkSession, folder: Path) -> Callable[[str], int]:
    """Write ``FILES`` to ``folder`` and build a CLI runner that expands ``~`` to it and returns the exit code."""
    write_files(folder, FILES)
    return lambda command: cli.main(
        [arg.replace("~", str(folder)) for arg in command.split()], spark
    )


def test_nightly_run_stops_on_failure_and_resumes_from_failed_step(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)

    def get_table(name: str) -> Table:
        return Table(spark, f"{tmp_path}/warehouse/{name}")

    write_files(tmp_path, {"cdc/orders/20260302-000000000.csv": "U,o1\n"})
    assert run(NIGHTLY_COMMAND) == 1
    assert get_table("sessions").has() and not get_table("fact_orders").has()
    assert rows_of(
        get_table("run_log").read().filter("error LIKE 'LayoutError%'").select("job")
    ) == [("orders",)]

    write_files(
        tmp_path,
        {"cdc/orders/20260302-000000000.csv": "U,o1,u1,2026-01-05,15,completed\n"},
    )
    assert run(f"{NIGHTLY_COMMAND} --database shop --gate") == 0
    assert [
        get_table(name).obsolete_folders()
        for name in ("users_scd2", "sessions", "fact_orders")
    ] == [[], [], []]
    assert get_table("quality_results").read().filter("passed").count() == 10
    assert rows_of(spark.table("shop.daily_revenue")) == [
        (at("2026-01-05").date(), 1, 15),
        (at("2026-03-01").date(), 1, 20),
    ]
    assert rows_of(spark.newSession().table("shop.user_churn")) == [
        ("inactive", 1, 1.0, True)
    ]
    assert rows_of(spark.table("shop.conversion_funnel")) == [
        ("direct", 1, 0, 0, 1, 0.0, None, None)
    ]


def test_standalone_job_accepts_catalog_table_names_and_refreshes_views(
    spark, tmp_path
):
    run = make_cli_runner(spark, tmp_path)
    reader_session = spark.newSession()
    assert run("nightly --raw ~ --database named --run-time 2026-05-01") == 0
    assert rows_of(reader_session.sql("SELECT revenue FROM named.daily_revenue")) == [
        (10,),
        (20,),
    ]
    write_files(
        tmp_path,
        {"cdc/orders/20260302-000000000.csv": "U,o1,u1,2026-01-05,15,completed\n"},
    )
    with captured_log() as log_output:
        assert (
            run(
                f"orders {ORDER_FILE_ARGS} --users named.users_scd2 --table named.fact_orders"
            )
            == 0
        )
    assert rows_of(reader_session.sql("SELECT revenue FROM named.daily_revenue")) == [
        (15,),
        (20,),
    ]
    assert "enriched: order_id=o2" in log_output.getvalue()


def test_view_reflects_new_micro_batches(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    stream_command = f"stream-orders {ORDER_FILE_ARGS} --users ~/users --table live.fact_orders {CATCH_UP_ARGS}"
    assert (
        run(f"replicate-users {USER_FILE_ARGS} --table ~/users")
        == run(stream_command)
        == 0
    )
    revenue_view().publish(Table(spark, "live.fact_orders"))
    write_files(tmp_path, {"cdc/orders/20260302-000000000.csv": "D,o1,,,,\n"})
    assert run(stream_command) == 0
    assert rows_of(spark.sql("SELECT revenue FROM live.daily_revenue")) == [(20,)]


def test_quality_gate_failure_stops_run_before_publishing_views(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    write_files(
        tmp_path,
        {"cdc/orders/20260302-000000000.csv": "I,o3,stranger,2026-03-02,5,pending\n"},
    )
    assert run(f"{NIGHTLY_COMMAND} --gate") == 1
    assert not spark.catalog.tableExists("daily_revenue")
    failures_df = (
        Table(spark, f"{tmp_path}/warehouse/run_log").read().filter("error IS NOT NULL")
    )
    assert rows_of(failures_df.select("step", "job")) == [(4, "quality")]
    assert (
        run(
            "quality --table ~/warehouse/fact_orders --results ~/results --run-time 2026-05-01"
        )
        == 0
    )


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        (f"users {USER_FILE_ARGS} --run-time 2026-05-01 --tracked address status", 2),
        (f"sessions {EVENT_ARGS}", 1),
        (f"merge-sessions {EVENT_ARGS} --run 1", 1),
        ("merge-orders --raw ~ --run 1", 2),
        ("ingest-feed --source orders --folder ~/cdc/orders --pattern 2027*.csv", 1),
        (f"replicate-users {USER_FILE_ARGS}", 1),
        (f"replicate-orders {ORDER_FILE_ARGS}", 2),
        (f"check-orders {ORDER_FILE_ARGS}", 2),
        (f"check-events {EVENT_ARGS}", 3),
        (f"dedup-events {EVENT_ARGS}", 2),
        (f"ingest-events {EVENT_ARGS}", 3),
        (f"fold-events {EVENT_ARGS}", 2),
        (f"stream-dedup {EVENT_ARGS} {CATCH_UP_ARGS}", 2),
        (f"stream-sessions {EVENT_ARGS} --set-aside ~/aside {CATCH_UP_ARGS}", 1),
        (f"stream-funnel {EVENT_ARGS} {CATCH_UP_ARGS}", 4),
        (f"stream-alarms {EVENT_ARGS} {CATCH_UP_ARGS}", 1),
        (f"stream-matches {EVENT_ARGS} {ORDER_CHANGE_ARGS} {CATCH_UP_ARGS}", 1),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_job_writes_expected_row_count(spark, tmp_path, command, rows):
    run = make_cli_runner(spark, tmp_path)
    assert run(f"{command} --table ~/table") == 0
    assert Table(spark, f"{tmp_path}/table").read().count() == rows


def test_cdc_streams_read_csv_files(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    assert run(f"stream-users {USER_FILE_ARGS} --table ~/users {CATCH_UP_ARGS}") == 0
    assert (
        run(
            f"stream-orders {ORDER_FILE_ARGS} --users ~/users --table ~/fact {CATCH_UP_ARGS}"
        )
        == 0
    )
    assert run("compact --table ~/fact") == 0
    fact_df = Table(spark, f"{tmp_path}/fact").read()
    assert rows_of(fact_df.select("order_id", "user_status")) == [
        ("o1", "inactive"),
        ("o2", "inactive"),
    ]

    assert (
        run(f"stream-revenue {ORDER_FILE_ARGS} --table ~/revenue {CATCH_UP_ARGS}") == 0
    )
    assert rows_of(
        Table(spark, f"{tmp_path}/revenue").read(DAILY_TOTALS).select("revenue")
    ) == [(10,), (20,)]
    write_files(tmp_path, {"cdc/orders/20260302-000000000.csv": "U,o1\n"})
    assert (
        run(f"stream-revenue {ORDER_FILE_ARGS} --table ~/revenue {CATCH_UP_ARGS}") == 1
    )


def test_sessions_job_reads_only_committed_landing_files(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    assert run(f"stream-landing {EVENT_ARGS} --folder ~/landed {CATCH_UP_ARGS}") == 0
    assert list(tmp_path.glob("landed/landing_day=2026-03-01/*.json.gz"))
    write_files(
        tmp_path,
        {
            "landed/landing_day=2026-03-01/unfinished.json.gz": format_event_line(
                "e9", "2026-03-01"
            )
        },
    )
    assert run("sessions --events ~/landed --table ~/sessions") == 0
    assert rows_of(
        Table(spark, f"{tmp_path}/sessions").read().select("event_count")
    ) == [(2,)]


def test_stream_parses_concatenated_json_objects(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    write_files(
        tmp_path,
        {"clickstream/2026/03/01/11/b.json.gz": '{"event_id": "e3"}{"event_id": "e4"}'},
    )
    assert run(f"stream-dedup {EVENT_ARGS} --table ~/events {CATCH_UP_ARGS}") == 0
    assert Table(spark, f"{tmp_path}/events").read().count() == 4


def test_user_history_is_built_and_resynced_from_files(spark, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    write_files(tmp_path, {"reload/LOAD1.csv": "u2,Bo,,,,active\n"})
    assert run(f"user-history {USER_FILE_ARGS} --table ~/history") == 0
    assert (
        run(
            "resync-users --load ~/reload/LOAD*.csv --table ~/history --run-time 2026-05-08"
        )
        == 0
    )
    versions_df = (
        Table(spark, f"{tmp_path}/history")
        .read()
        .select("user_id", "version_no", "expiration_date")
    )
    assert rows_of(versions_df) == [
        ("u1", 1, at("2026-03-01 09:00")),
        ("u1", 2, at("2026-05-08")),
        ("u2", 1, None),
    ]


def test_runs_named_query_with_parameters(spark, zones, tmp_path):
    run = make_cli_runner(spark, tmp_path)
    query_command = f"query --name users_as_of --raw {zones['sample']}"
    assert (
        run(
            f"{query_command} --set instants=2026-03-02,2026-03-03T12:00 --output ~/result"
        )
        == 0
    )
    as_of_df = spark.read.parquet(f"{tmp_path}/result").select("as_of").distinct()
    assert rows_of(as_of_df) == [(at("2026-03-02"),), (at("2026-03-03 12:00"),)]
    assert run(f"{query_command} --set size=3") == 1
