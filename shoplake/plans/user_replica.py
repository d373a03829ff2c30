"""A replica of the source users table: one row per existing user, kept current by upserts and deletes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoplake.defaults import MONTH_ENDS
from shoplake.joblog import log_metrics
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.feed import net_changes
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks import ledger
from shoplake.sinks.partitioning import partition_by_key
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

_COLUMNS = ("user_id", "name", "email", "address", "status", "created_at")


def replica_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, partition_by_key(spark, USERS.key))


def update_replica(feed: DataFrame, table: Table) -> None:
    """Merge each user's latest unprocessed change into the replica. Files may arrive out of order."""
    with table.commit() as commit:
        for batch in ledger.register_new_rows_in_order(commit, {USERS: feed}):
            commit.merge(net_changes(batch, USERS))


def deactivate_dormant_users(
    table: Table, orders: DataFrame, since: datetime
) -> DataFrame:
    """Mark active users with no orders on or after ``since`` as inactive and return their IDs."""
    recent_buyers = (
        orders.filter(col("order_date") >= since).select("user_id").distinct()
    )
    with table.commit() as commit:
        dormant_users = materialize(
            commit.read()
            .filter(col("status") == "active")
            .join(recent_buyers, "user_id", "left_anti")
        )
        commit.merge(dormant_users.withColumn("status", lit("inactive")))
    log_metrics("deactivation", updated_rows=dormant_users.count())
    return dormant_users.select("user_id")


def users_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the replica after writing the initial load and merging the changes.

    A user's latest change overwrites the whole row, including with nulls, and ``changed_at`` is its timestamp.
    """
    raw = RawZone(spark, raw_dir)
    table = replica_table(spark, scratch_path(spark, "users"))
    update_replica(raw.load(USERS), table)
    update_replica(raw.changes(USERS), table)
    return table.read().select(*_COLUMNS, "changed_at")


def users_bulk_status_update(
    spark: SparkSession, raw_dir: str, since: datetime = MONTH_ENDS[0]
) -> DataFrame:
    """Return the replica after deactivating dormant users, who are flagged by ``was_updated``.

    A user is dormant if they are active but have no orders of any status dated on or after ``since``.
    """
    raw = RawZone(spark, raw_dir)
    table = replica_table(spark, scratch_path(spark, "users")).replace(raw.live(USERS))
    updated_users = deactivate_dormant_users(table, raw.live(ORDERS), since).withColumn(
        "was_updated", lit(True)
    )
    return (
        table.read()
        .select(*_COLUMNS)
        .join(updated_users, "user_id", "left")
        .fillna({"was_updated": False})
    )
