"""The ``users_scd2`` table: an SCD Type 2 user dimension with versions timestamped by the run that ingested them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from shoplake.defaults import LAST_MONTH_END, MONTH_ENDS, RUN_TIME
from shoplake.functions.measures import coalesce_zero
from shoplake.joblog import (
    Metrics,
    collect_combined_metrics,
    log_preview,
    log_metrics,
    aggregate_metrics,
)
from shoplake.layouts import TRACKED_USER_COLUMNS, USERS, FeedLayout
from shoplake.operators import scd2
from shoplake.operators.feed import FEED_ORDER, arrived_before, is_load
from shoplake.operators.merging import filter_matching_rows
from shoplake.scratch import scratch_path
from shoplake.sinks import ledger
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import Commit, Table
from shoplake.sources.change_files import read_feed
from shoplake.sources.raw_zone import RawZone


class AmbiguousBatchError(ValueError):
    """Raised when multiple changes in a batch would match the same current version."""


def dimension_table(spark: SparkSession, place: str, name: str | None = None) -> Table:
    return Table(
        spark, place, partition_by_day("effective_day", "effective_date"), name=name
    )


def run_users_job(
    spark: SparkSession,
    load_path: str,
    changes_path: str,
    target: str,
    run_time: datetime,
    *,
    tracked: Sequence[str] | None = None,
    strict: bool = False,
) -> Metrics:
    """Update the dimension ``target`` (a table name or path) from CSV files; see :func:`update_dimension`."""
    table = dimension_table(spark, target)
    feed = read_feed(
        spark, USERS, load_path, changes_path, applied=ledger.applied_files(table)
    )
    return update_dimension(feed, table, run_time, tracked=tracked, strict=strict)


def update_dimension(
    feed: DataFrame,
    table: Table,
    run_time: datetime,
    *,
    tracked: Sequence[str] | None = None,
    strict: bool = False,
) -> Metrics:
    """Merge the unprocessed files in ``feed`` as one batch in a single commit and return the run metrics.

    With ``tracked``, updates apply only if they change one of those columns. With ``strict``, an ambiguous batch is
    rejected before anything is written; otherwise each user's latest update wins. Late-arriving changes superseded by
    an earlier run are skipped, so a late file cannot restore a deleted user or revert an update.
    """
    with table.commit() as commit:
        if strict:
            _raise_if_ambiguous(commit, feed)
        for batch in ledger.register_new_rows_in_order(commit, {USERS: feed}, run_time):
            partitions, existing = set(), None
            if commit.has():
                current = commit.read().filter("is_current")
                partitions = commit.partitions_of(
                    filter_matching_rows(
                        current, scd2.get_closing_changes(batch), [USERS.key]
                    )
                )
                existing = commit.read(partitions=partitions)
            commit.replace(
                scd2.apply_batch(existing, batch, USERS, run_time, tracked),
                partitions=partitions,
            )
    return _report_run(table, run_time)


def sample_current_versions(dimension: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` current versions by user ID, for spot-checking a run."""
    columns = ("user_id", "name", "email", "status", "effective_date", "is_current")
    return (
        dimension.filter("is_current").select(*columns).orderBy(*columns).limit(limit)
    )


def _raise_if_ambiguous(commit: Commit, feed: DataFrame) -> None:
    if commit.has():
        conflicts = scd2.find_merge_conflicts(
            ledger.filter_unapplied(feed, commit.read(ledger.LEDGER)),
            USERS,
            commit.read(),
        )
    else:
        conflicts = scd2.find_merge_conflicts(feed, USERS)
    if example := conflicts.filter("ambiguous").first():
        raise AmbiguousBatchError(
            f"User {example.user_id}, for one, is changed more than once in this batch."
        )


def _report_run(table: Table, run_time: datetime) -> Metrics:
    """Log and return run metrics, computed from the table and its ledger so that a rerun reports the same values."""
    input_metrics = aggregate_metrics(
        table.read(ledger.LEDGER).filter(col("applied_at") == run_time),
        load_rows=coalesce_zero(F.sum(when(is_load(), col("row_count")))),
        change_rows=coalesce_zero(F.sum(when(~is_load(), col("row_count")))),
        **{op: coalesce_zero(F.sum(op)) for op in ("inserts", "updates", "deletes")},
    )
    dimension = table.read()
    is_current = col("is_current")
    version_metrics = aggregate_metrics(
        dimension,
        current_versions=count_if(is_current),
        closed_versions=count_if(~is_current),
    )
    log_preview("users", "current", lambda: sample_current_versions(dimension))
    return log_metrics(
        "users", **collect_combined_metrics(input_metrics, version_metrics)
    )


def build_dimension_rows(raw: RawZone, layout: FeedLayout = USERS) -> DataFrame:
    """Return the rows an initial run of the users job would write for a raw zone, using the columns in ``layout``."""
    return scd2.apply_batch(None, raw.feed(USERS), layout, RUN_TIME)


def users_scd2_job(
    spark: SparkSession,
    raw_dir: str,
    run_time: datetime = RUN_TIME,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Build the dimension by applying the initial load and all changes to an empty table in one run.

    Each insert and each user's latest update creates a version effective at ``run_time``. Updates close the inserted
    versions and deletes close all, regardless of feed order; :mod:`shoplake.plans.user_history` respects that order.
    """
    table = dimension_table(spark, scratch_path(spark, "users_scd2"))
    update_dimension(
        RawZone(spark, raw_dir).feed(USERS), table, run_time, tracked=tracked
    )
    return table.read()


def users_scd2_job_tracked(
    spark: SparkSession, raw_dir: str, tracked: Sequence[str] = TRACKED_USER_COLUMNS
) -> DataFrame:
    """Build the dimension in one run, ignoring updates that leave the ``tracked`` columns unchanged."""
    return users_scd2_job(spark, raw_dir, tracked=tracked)


def users_scd2_incremental(
    spark: SparkSession,
    raw_dir: str,
    cutoffs: Sequence[datetime] = MONTH_ENDS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the dimension incrementally: the initial load, one run per cutoff, then a final run.

    Each run receives all files that have arrived so far and uses the ledger to skip those already processed.
    """
    raw = RawZone(spark, raw_dir)
    feed = raw.feed(USERS)
    table = dimension_table(spark, scratch_path(spark, "users_scd2"))
    update_dimension(raw.load(USERS), table, raw.load_time)
    for cutoff in cutoffs:
        update_dimension(feed.filter(arrived_before(cutoff)), table, cutoff)
    update_dimension(feed, table, run_time)
    return table.read()


def users_scd2_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count current and closed versions in the dimension. More current versions than users indicates duplicates."""
    versions = build_dimension_rows(RawZone(spark, raw_dir)).groupBy("is_current")
    return versions.agg(
        count("*").alias("version_count"), count_distinct("user_id").alias("user_count")
    )


def current_users_sample(
    spark: SparkSession, raw_dir: str, limit: int = 5
) -> DataFrame:
    """Return the sample of current versions that the users job logs after a run."""
    return sample_current_versions(build_dimension_rows(RawZone(spark, raw_dir)), limit)


def users_unapplied_changes(
    spark: SparkSession, raw_dir: str, last_run: datetime = LAST_MONTH_END
) -> DataFrame:
    """Return the backlog of changes not yet applied to a dimension last updated at ``last_run``."""
    feed = RawZone(spark, raw_dir).feed(USERS)
    table = dimension_table(spark, scratch_path(spark, "users_scd2"))
    with table.commit() as commit:
        ledger.register_new_rows(
            commit, feed.filter(arrived_before(last_run)), last_run
        )
    return ledger.filter_unapplied(feed, table.read(ledger.LEDGER)).select(
        "op", *USERS.columns, *FEED_ORDER
    )


def users_merge_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return users whose repeated changes would cause an ambiguous merge or duplicates if the feed ran as one batch.

    Each row includes the user's insert, update and delete counts. In strict mode, the users job rejects a batch if
    any user is flagged ``ambiguous``.
    """
    return scd2.find_merge_conflicts(RawZone(spark, raw_dir).feed(USERS), USERS)
