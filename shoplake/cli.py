"""Run the shop's batch jobs, streaming jobs and queries."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import LOAD_TIME, utc
from shoplake.joblog import log
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.plans.change_capture import capture_changes
from shoplake.plans.erasure import deleted_users, erase_users, list_superseded_folders
from shoplake.plans.event_ingest import clean_events, compact_events, run_event_ingest
from shoplake.plans.fact_orders import run_orders_job, run_orders_merge
from shoplake.plans.feed_ingest import run_feed_ingest
from shoplake.plans.nightly import NightlyRun
from shoplake.plans.order_replica import rebuild_orders
from shoplake.plans.quality import FACT_RULES, check_quality
from shoplake.plans.sessions import add_to_sessions, run_sessions_job, sessions_table
from shoplake.plans.user_dimension import run_users_job
from shoplake.plans.user_history import rebuild_history, resync_history
from shoplake.plans.user_replica import replica_table, update_replica
from shoplake.plans.validation import validate_events, validate_orders
from shoplake.queries import discover_queries, parse_parameters, get_settable_parameters
from shoplake.session import build_session
from shoplake.sinks.table import Table
from shoplake.sources.change_files import CHANGE_FILES, feed_paths, read_feed
from shoplake.sources.event_files import read_contents, read_events
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming import alarms, changes, events, purchases, windows
from shoplake.streaming.runner import CATCH_UP, EVERY_MINUTE, await_all
from shoplake.streaming.sources import change_stream, event_stream

_LAYOUTS = {layout.name: layout for layout in (USERS, ORDERS)}


def _interval(text: str) -> timedelta | None:
    return CATCH_UP if text == "catch-up" else timedelta(seconds=float(text))


_OPTIONS = {
    "raw": {"required": True, "help": "folder of the raw zone"},
    "landed": {
        "action": "store_true",
        "help": "the raw zone holds Parquet tables, not CSV and JSON files",
    },
    "warehouse": {
        "help": "folder of the curated tables; by default that of the database"
    },
    "database": {
        "help": "catalog database for the tables and views; without it the names end with the run"
    },
    "run-time": {
        "required": True,
        "type": utc,
        "help": "ISO time that names the run and stamps what it writes",
    },
    "run": {
        "required": True,
        "type": int,
        "help": "number of this run, stored in last_run",
    },
    "gate": {"action": "store_true", "help": "fail if a quality rule fails"},
    "load": {"required": True, "help": "path or glob of the CSV load files"},
    "load-time": {
        "type": utc,
        "default": LOAD_TIME,
        "help": "ISO time at which the load was taken",
    },
    "changes": {"required": True, "help": "path or glob of the CSV change files"},
    "events": {"required": True, "help": "folder of JSON event files"},
    "table": {"required": True, "help": "name or path of the table"},
    "users": {"required": True, "help": "name or path of the table of users"},
    "sessions": {"required": True, "help": "name or path of the sessions table"},
    "fact": {"required": True, "help": "name or path of the fact table"},
    "results": {
        "required": True,
        "help": "name or path of the table of quality results",
    },
    "set-aside": {
        "required": True,
        "help": "name or path of the table for rows that are late or have no id",
    },
    "tracked": {
        "nargs": "+",
        "choices": USERS.attributes,
        "help": "make a version only if one of these changes",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse a batch that changes a user more than once",
    },
    "source": {"required": True, "choices": _LAYOUTS, "help": "the captured table"},
    "folder": {"required": True, "help": "folder of the files"},
    "pattern": {
        "default": CHANGE_FILES,
        "help": "names of the change files (default: %(default)s)",
    },
    "old": {"required": True, "help": "the earlier snapshot, as Parquet"},
    "new": {"required": True, "help": "the later snapshot, as Parquet"},
    "every": {
        "type": _interval,
        "default": EVERY_MINUTE,
        "help": "seconds between batches (60), or catch-up",
    },
    "name": {
        "required": True,
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "set": {
        "nargs": "+",
        "default": (),
        "metavar": "PARAMETER=VALUE",
        "help": "ISO times, seconds, comma lists",
    },
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given options and its docstring as help."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


@_register_command("raw", "warehouse", "run-time", "landed", "database", "gate")
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the users, sessions and orders jobs, check data quality and create the views; resumes after a failure."""
    run = NightlyRun(
        spark, args.warehouse, args.run_time, args.database, gate=args.gate
    )
    counts = (
        run.from_tables(RawZone(spark, args.raw))
        if args.landed
        else run.from_files(args.raw)
    )
    counts.orderBy("step", "metric").show(truncate=False)


@_register_command("load", "changes", "table", "run-time", "tracked", "strict")
def users(spark: SparkSession, args: Namespace) -> None:
    """Merge new full-load and CDC files into the user dimension."""
    run_users_job(
        spark,
        args.load,
        args.changes,
        args.table,
        args.run_time,
        tracked=args.tracked,
        strict=args.strict,
    )


@_register_command("events", "table")
def sessions(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the sessions table from all event files."""
    run_sessions_job(spark, args.events, args.table)


@_register_command("load", "changes", "users", "table")
def orders(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table from the order files and the user dimension."""
    run_orders_job(spark, args.load, args.changes, args.users, args.table)


@_register_command("events", "table", "run")
def merge_sessions(spark: SparkSession, args: Namespace) -> None:
    """Merge a directory of newly landed event files into a sessions table."""
    add_to_sessions(
        _read_events(spark, args), sessions_table(spark, args.table), args.run
    )


@_register_command("raw", "table", "run")
def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge new order and user files into a fact table, applying deletes."""
    run_orders_merge(spark, args.raw, args.table, args.run)


@_register_command("load", "load-time", "changes", "table", "tracked")
def user_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the user history in event-time order, with each version effective from its change timestamp."""
    rebuild_history(_read_full_feed(spark, USERS, args), args.table, args.tracked)


@_register_command("load", "table", "run-time")
def resync_users(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the user history with a new full load taken at the run time."""
    resync_history(
        read_feed(spark, USERS, args.load, None),
        Table(spark, args.table),
        args.run_time,
    )


@_register_command("load", "load-time", "changes", "table")
def replicate_users(spark: SparkSession, args: Namespace) -> None:
    """Merge new files into a replica of the users table."""
    update_replica(
        _read_full_feed(spark, USERS, args), replica_table(spark, args.table)
    )


@_register_command("load", "load-time", "changes", "table")
def replicate_orders(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a replica of the orders table."""
    rebuild_orders(_read_full_feed(spark, ORDERS, args), args.table)


@_register_command("load", "load-time", "changes", "table")
def check_orders(spark: SparkSession, args: Namespace) -> None:
    """Validate the order feed, casting valid rows and quarantining invalid ones."""
    validate_orders(_read_full_feed(spark, ORDERS, args), args.table)


@_register_command("events", "table")
def check_events(spark: SparkSession, args: Namespace) -> None:
    """Validate events and quarantine invalid ones."""
    validate_events(_read_events(spark, args), args.table)


@_register_command("events", "table")
def dedup_events(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of typed, deduplicated events."""
    clean_events(_read_events(spark, args), args.table)


@_register_command("table", "results", "run-time", "gate")
def quality(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality rules on a fact table, and store results and alerts."""
    fact = Table(spark, args.table)
    results = Table(spark, args.results)
    check_quality(fact.read(), FACT_RULES, results, args.run_time, gate=args.gate)


@_register_command("source", "folder", "table", "pattern")
def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Ingest full-load and CDC CSV files into one typed table."""
    run_feed_ingest(spark, _LAYOUTS[args.source], args.folder, args.table, args.pattern)


@_register_command("events", "table")
def ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Ingest JSON event files into a table, quarantining corrupt records."""
    run_event_ingest(spark, args.events, args.table)


@_register_command("events", "table")
def fold_events(spark: SparkSession, args: Namespace) -> None:
    """Compact small event files into a deduplicated table with few files per day."""
    compact_events(read_contents(spark, args.events), args.table)


@_register_command("source", "old", "new", "folder", "run-time")
def capture(spark: SparkSession, args: Namespace) -> None:
    """Write the difference between two snapshots as a CDC file."""
    old_df = spark.read.parquet(args.old)
    new_df = spark.read.parquet(args.new)
    capture_changes(old_df, new_df, _LAYOUTS[args.source], args.folder, args.run_time)


@_register_command("raw", "users", "sessions", "fact")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted users from the curated tables, and print the superseded directories that must then be deleted."""
    tables = [
        Table(spark, name_or_path)
        for name_or_path in (args.users, args.sessions, args.fact)
    ]
    erase_users(
        *tables, deleted_users(read_feed(spark, USERS, *feed_paths(args.raw, USERS)))
    )
    for folder in list_superseded_folders(*tables):
        print(folder)


@_register_command("table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact partitions fragmented by many small commits. No other job may write to the table concurrently."""
    with Table(spark, args.table).commit() as commit:
        commit.compact()


@_register_command("table")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Register an existing table that is not yet in the catalog."""
    Table(spark, args.table).publish()


@_register_command("table")
def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the directories no longer referenced by a table or its views, for a retention job to delete."""
    for folder in Table(spark, args.table).obsolete_folders():
        print(folder)


@_register_command("name", "raw", "set", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Execute a report, model or trial run of a job on a raw zone of Parquet tables."""
    function = discover_queries()[args.name]
    result = function(spark, args.raw, **parse_parameters(function, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@_register_command("events", "folder", "every")
def stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Land incoming events as gzip JSON files partitioned by date."""
    await_all(
        events.start_landing(_read_event_stream(spark, args), args.folder, args.every)
    )


@_register_command("events", "table", "every")
def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Append each incoming event to a table exactly once."""
    await_all(
        events.start_deduplication(
            _read_event_stream(spark, args), args.table, args.every
        )
    )


@_register_command("events", "table", "set-aside", "every")
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Count incoming events per session and hour."""
    await_all(
        windows.start_sessions(
            _read_event_stream(spark, args), args.table, args.set_aside, args.every
        )
    )


@_register_command("events", "table", "every")
def stream_funnel(spark: SparkSession, args: Namespace) -> None:
    """Maintain the conversion funnel for the last hour."""
    await_all(
        windows.start_funnel(_read_event_stream(spark, args), args.table, args.every)
    )


@_register_command("events", "table", "every")
def stream_alarms(spark: SparkSession, args: Namespace) -> None:
    """Monitor the completeness of incoming events."""
    await_all(
        alarms.start_alarms(_read_event_stream(spark, args), args.table, args.every)
    )


@_register_command("events", "changes", "table", "every")
def stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Match purchase events with new orders."""
    streams = _read_event_stream(spark, args), change_stream(
        spark, ORDERS, args.changes
    )
    await_all(purchases.start_matching(*streams, args.table, args.every))


@_register_command("load", "load-time", "changes", "table", "every")
def stream_users(spark: SparkSession, args: Namespace) -> None:
    """Update the user history from the user CDC stream."""
    await_all(
        changes.start_user_history(
            *_read_load_and_changes(spark, USERS, args), args.table, args.every
        )
    )


@_register_command("load", "load-time", "changes", "users", "table", "every")
def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Update a fact table from the order CDC stream."""
    feeds = _read_load_and_changes(spark, ORDERS, args)
    await_all(
        changes.start_fact_orders(
            *feeds, Table(spark, args.users), args.table, args.every
        )
    )


@_register_command("load", "load-time", "changes", "table", "every")
def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update daily revenue from the order CDC stream."""
    await_all(
        changes.start_daily_revenue(
            *_read_load_and_changes(spark, ORDERS, args), args.table, args.every
        )
    )


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_events(spark, args.events)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return event_stream(spark, args.events)


def _read_full_feed(
    spark: SparkSession, layout: FeedLayout, args: Namespace
) -> DataFrame:
    return read_feed(spark, layout, args.load, args.changes, load_time=args.load_time)


def _read_load_and_changes(
    spark: SparkSession, layout: FeedLayout, args: Namespace
) -> tuple[DataFrame | None, DataFrame]:
    """Return the full load and the CDC stream. The load is read only on the first start and is None afterwards."""
    table_exists = Table(spark, args.table).has()
    load_df = (
        None
        if table_exists
        else read_feed(spark, layout, args.load, None, load_time=args.load_time)
    )
    return load_df, change_stream(spark, layout, args.changes)


def _format_query_list() -> str:
    lines = ["queries and their parameters:"]
    for name, function in sorted(discover_queries().items()):
        lines.append(f"  {name}({', '.join(get_settable_parameters(function))})")
        lines.append(f"      {inspect.getdoc(function).splitlines()[0]}")
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS.items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=function)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if function is query:
            subparser.epilog, subparser.formatter_class = (
                _format_query_list(),
                argparse.RawDescriptionHelpFormatter,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, building a session if ``spark`` is not given. Return exit code 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(f"shoplake {args.command.__name__}"), args)
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return 1
    return 0
