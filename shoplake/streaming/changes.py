"""Streaming jobs that apply the user and order CDC streams to tables.

Each job applies the full load first and then consumes the stream. Both go through the table's ledger, which makes
writes idempotent: restarts and redelivered changes cannot alter the table, for example by reinserting a deleted order.
The same holds for out-of-order files: their superseded changes are skipped, or rejected by the user history job.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from shoplake.defaults import REPLAY_CUTOFFS
from shoplake.functions.measures import money_sum
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.operators.feed import net_changes
from shoplake.operators.joins import union_all
from shoplake.operators.merging import DELETED, filter_matching_rows, drop_deleted
from shoplake.operators.orders import USER_DETAILS, is_completed, with_user_details
from shoplake.plans.fact_orders import fact_table
from shoplake.plans.user_history import add_changes, live_history_table
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks import ledger
from shoplake.sinks.partitioning import partition_by_key
from shoplake.sinks.table import ROWS, Commit, Table, scratch_table
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.runner import CATCH_UP, EVERY_MINUTE, replay, stream_into

DAILY_TOTALS = "daily_totals"
"""The part of the revenue table that holds the daily totals. The table's main rows are the contributing orders."""


def start_user_history(
    full_load: DataFrame | None,
    changes: DataFrame,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
) -> list[StreamingQuery]:
    """Maintain the SCD Type 2 user history as changes arrive. An out-of-order change fails the stream."""
    table = live_history_table(changes.sparkSession, target_path)
    return _start_cdc_stream(
        table, USERS, full_load, changes, add_changes, interval, refuse_late=True
    )


def start_fact_orders(
    full_load: DataFrame | None,
    changes: DataFrame,
    users: Table,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
) -> list[StreamingQuery]:
    """Upsert and delete orders in the fact table, enriching them with user details as of processing time.

    ``users`` is either a replica or a history table, in which case only the current versions are used.
    """

    def apply_feed(commit: Commit, feed: DataFrame) -> None:
        buyers = filter_matching_rows(_read_current_users(users), feed, [USERS.key])
        orders = with_user_details(net_changes(feed, ORDERS), buyers, feed)
        commit.merge(
            orders.select(*ORDERS.columns, *USER_DETAILS, "changed_at", DELETED)
        )

    return _start_cdc_stream(
        fact_table(changes.sparkSession, target_path),
        ORDERS,
        full_load,
        changes,
        apply_feed,
        interval,
    )


def _read_current_users(users: Table) -> DataFrame:
    """Read all rows of a replica, or the current versions of a history table.

    For a live history table, the partitions holding expired versions are pruned.
    """
    is_live_history = (
        "expiration_day" in users.current().parts[ROWS].partitioning.columns
    )
    df = users.read(where=isnull("expiration_day") if is_live_history else None)
    return df.filter("is_current") if "is_current" in df.columns else df


def start_daily_revenue(
    full_load: DataFrame | None,
    changes: DataFrame,
    target_path: str,
    interval: timedelta | None = EVERY_MINUTE,
) -> list[StreamingQuery]:
    """Maintain the daily count and revenue of completed orders in the ``DAILY_TOTALS`` part.

    Delete records contain only the key, so the table stores each order's contribution, bucketed by order ID. Each
    batch retracts the previous contributions of its orders and adds the new ones.
    """

    def compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(
            to_date("order_date").alias("order_day"),
            lit(sign).alias("order_count"),
            (sign * col("total_amount")).alias("revenue"),
        )

    def apply_feed(commit: Commit, feed: DataFrame) -> None:
        is_excluded = (col(DELETED) | ~is_completed().eqNullSafe(True)).alias(DELETED)
        orders = materialize(
            net_changes(feed, ORDERS).select(
                ORDERS.key, "order_date", "total_amount", is_excluded
            )
        )
        contributions = [compute_deltas(drop_deleted(orders), 1)]
        buckets = ()
        if commit.has():
            buckets = commit.partitions_of(orders)
            existing_orders = filter_matching_rows(
                commit.read(partitions=buckets), orders, [ORDERS.key]
            )
            contributions += [
                compute_deltas(existing_orders, -1),
                commit.read(DAILY_TOTALS),
            ]
        totals = (
            union_all(contributions)
            .groupBy("order_day")
            .agg(
                F.sum("order_count").alias("order_count"),
                money_sum("revenue").alias("revenue"),
            )
        )
        commit.replace(totals.filter(col("order_count") > 0), DAILY_TOTALS)
        commit.merge(orders, within=buckets)

    table = Table(
        changes.sparkSession,
        target_path,
        partition_by_key(changes.sparkSession, ORDERS.key),
    )
    return _start_cdc_stream(table, ORDERS, full_load, changes, apply_feed, interval)


def _start_cdc_stream(
    table: Table,
    layout: FeedLayout,
    full_load: DataFrame | None,
    changes: DataFrame,
    apply_feed: Callable[[Commit, DataFrame], None],
    interval: timedelta | None,
    *,
    refuse_late: bool = False,
) -> list[StreamingQuery]:
    """Bootstrap a new table from ``full_load``, if given, and start the CDC stream.

    ``apply_feed`` applies unprocessed change feed rows to the table.
    """

    def apply_new_rows(commit: Commit, df: DataFrame) -> None:
        for feed in ledger.register_new_rows_in_order(
            commit, {layout: df}, refuse=refuse_late
        ):
            apply_feed(commit, feed)

    if full_load is not None and not table.has():
        with table.commit() as commit:
            apply_new_rows(commit, full_load)

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        # Materialize the batch so that it is parsed only once and has size statistics for join planning.
        apply_new_rows(commit, materialize(batch))

    return [stream_into(table, changes, apply_batch, interval)]


def stream_users_scd2(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Apply the full load, replay the user CDC stream and return the user history.

    The result matches the batch output of ``users_scd2_history`` regardless of the replay cutoffs.
    """
    raw = RawZone(spark, raw_dir)
    path = scratch_path(spark, "user_history")
    changes = (raw.changes(USERS), "file_time")
    replay(
        lambda stream: start_user_history(raw.load(USERS), stream, path, CATCH_UP),
        changes,
        cuts=cuts,
    )
    return Table(spark, path).read()


def stream_fact_orders(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Apply the full load, replay the order CDC stream and return the fact table enriched with current user details.

    Each non-deleted order has one row with the values and timestamp of its latest change.
    """
    raw = RawZone(spark, raw_dir)
    path = scratch_path(spark, "fact_orders")
    users = scratch_table(raw.live(USERS), "users")
    changes = (raw.changes(ORDERS), "file_time")
    replay(
        lambda stream: start_fact_orders(
            raw.load(ORDERS), stream, users, path, CATCH_UP
        ),
        changes,
        cuts=cuts,
    )
    return Table(spark, path).read()


def stream_daily_revenue(
    spark: SparkSession, raw_dir: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Apply the full load, replay the order CDC stream and return the daily totals.

    Only currently completed orders are counted, by their latest order date. Days with no remaining orders are removed.
    """
    raw = RawZone(spark, raw_dir)
    path = scratch_path(spark, "revenue")
    changes = (raw.changes(ORDERS), "file_time")
    replay(
        lambda stream: start_daily_revenue(raw.load(ORDERS), stream, path, CATCH_UP),
        changes,
        cuts=cuts,
    )
    return Table(spark, path).read(DAILY_TOTALS)
