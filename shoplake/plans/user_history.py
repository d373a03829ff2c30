"""SCD Type 2 user history in feed order, with validity intervals based on change timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shoplake.defaults import RELOAD_TIME
from shoplake.joblog import Metrics, collect_metrics, log_metrics
from shoplake.layouts import DELETE, INSERT, TRACKED_USER_COLUMNS, UPDATE, USERS
from shoplake.operators import scd2
from shoplake.operators.feed import change_rows, snapshot_diff, parse_columns
from shoplake.operators.joins import union_all
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks.partitioning import (
    Partitioning,
    bucket_sql,
    partition_by_day,
    partition_by_key,
)
from shoplake.sinks.table import Commit, Table
from shoplake.sources.raw_zone import RawZone

VERSION_KEY = (USERS.key, "version_no")

DELETED_USERS = "departed"
"""The part of a live history table that holds each deleted user's last version number, in case they are re-created."""


def history_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        location,
        partition_by_day("effective_day", "effective_date", VERSION_KEY),
    )


def live_history_table(spark: SparkSession, location: str) -> Table:
    """Return a table for :func:`add_changes`, partitioned by user bucket (current rows) or expiration day (closed)."""
    partition_exprs = {
        "key_bucket": f"IF(is_current, {bucket_sql(spark, USERS.key)}, NULL)",
        "expiration_day": "to_date(expiration_date)",
    }
    return Table(
        spark, location, Partitioning(partition_exprs, VERSION_KEY, follows_keys=False)
    )


def add_changes(commit: Commit, feed: DataFrame) -> None:
    """Close and open versions in a live history table, reading only the current versions in the affected buckets."""
    if not commit.has():
        commit.append(scd2.build_history(feed, USERS))
        _record_deleted_users(commit, commit.read())
        return
    feed_as_current = feed.withColumns(
        {"is_current": lit(True), "expiration_date": lit(None).cast("timestamp")}
    )
    buckets = commit.partitions_of(feed_as_current)
    deleted_users = commit.read(
        DELETED_USERS, partitions=commit.partitions_of(feed, DELETED_USERS)
    )
    latest_versions = union_all([commit.read(partitions=buckets), deleted_users])
    versions = materialize(
        scd2.extend_history(latest_versions, parse_columns(feed, USERS), USERS)
    )
    commit.merge(versions, within=buckets)
    _record_deleted_users(commit, versions)


def _record_deleted_users(commit: Commit, versions: DataFrame) -> None:
    users = versions.groupBy(USERS.key).agg(
        F.max("version_no").alias("version_no"), F.max("is_current").alias("stays")
    )
    commit.append(
        users.filter(~col("stays")).drop("stays"),
        DELETED_USERS,
        partition_by_key(commit.table.spark, USERS.key),
    )


def rebuild_history(
    feed: DataFrame, target: str, tracked: Sequence[str] | None = None
) -> Table:
    """Rebuild the history table from the full change feed; see :func:`shoplake.operators.scd2.build_history`."""
    return history_table(feed.sparkSession, target).replace(
        scd2.build_history(feed, USERS, tracked)
    )


def resync_history(snapshot: DataFrame, table: Table, reload_time: datetime) -> Metrics:
    """Repair a history table after a CDC gap so that its current versions match a fresh full snapshot.

    Versions are closed or added only for users who differ, so merging the same snapshot again is a no-op.
    """
    with table.commit() as commit:
        existing = commit.read()
        differences = materialize(
            snapshot_diff(
                existing.filter("is_current"), parse_columns(snapshot, USERS), USERS
            )
        )
        metric_ops = {"added": INSERT, "changed": UPDATE, "removed": DELETE}
        counts = collect_metrics(
            differences,
            **{name: count_if(col("op") == op) for name, op in metric_ops.items()},
        )
        if any(counts.values()):
            changes = differences.withColumns(
                {"file_time": lit(reload_time), "row_no": lit(1).cast("bigint")}
            )
            versions = scd2.extend_history(existing, change_rows(changes, USERS), USERS)
            commit.merge(versions)
            if commit.has(DELETED_USERS):
                _record_deleted_users(commit, versions)
    return log_metrics(
        "resync",
        **counts,
        unchanged=snapshot.count() - counts["added"] - counts["changed"],
    )


def users_scd2_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the user history with one version per insert or update, in feed order.

    A version is valid until the user's next change, so at most one is current. Changes in the same file share its
    timestamp and produce zero-duration versions.
    """
    return rebuild_history(
        RawZone(spark, raw_dir).feed(USERS), scratch_path(spark, "user_history")
    ).read()


def users_scd2_tracked(
    spark: SparkSession, raw_dir: str, tracked: Sequence[str] = TRACKED_USER_COLUMNS
) -> DataFrame:
    """Build the user history, creating a new version only when a ``tracked`` column changes value.

    Untracked columns keep the values they had when the version was opened.
    """
    return rebuild_history(
        RawZone(spark, raw_dir).feed(USERS),
        scratch_path(spark, "user_history"),
        tracked,
    ).read()


def users_scd2_resync(
    spark: SparkSession, raw_dir: str, reload_time: datetime = RELOAD_TIME
) -> DataFrame:
    """Return the user history after merging in the second full load.

    Changes missed by CDC take effect at ``reload_time``: versions that differ from the load or are missing from it are
    closed at that time, and new versions start then.
    """
    raw = RawZone(spark, raw_dir)
    table = rebuild_history(raw.feed(USERS), scratch_path(spark, "user_history"))
    resync_history(raw.table("users_reload"), table, reload_time)
    return table.read()
