"""The ``fact_orders`` table: orders enriched with buyer details, maintained by full rebuilds or incremental merges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, row_number

from shoplake.defaults import MONTH_ENDS
from shoplake.functions.calendar import increment_filters
from shoplake.joblog import (
    Metrics,
    collect_combined_metrics,
    log_preview,
    log_metrics,
    aggregate_metrics,
)
from shoplake.layouts import ORDERS, USERS, FeedLayout
from shoplake.operators.feed import is_load, current_snapshot, net_changes
from shoplake.operators.joins import lookup
from shoplake.operators.merging import DELETED
from shoplake.operators.orders import (
    USER_DETAILS,
    latest_by_order_date,
    status_summary,
    with_user_details,
)
from shoplake.plans.user_dimension import build_dimension_rows
from shoplake.scratch import materialize, scratch_path
from shoplake.sinks import ledger
from shoplake.sinks.partitioning import partition_by_day, partition_by_key
from shoplake.sinks.table import Commit, Table, scratch_table
from shoplake.sources.change_files import feed_paths, read_feed
from shoplake.sources.raw_zone import RawZone

BUYERS = "buyers"
"""The part of a merged fact table that holds the details of all current users, used to enrich future orders."""

# The user feed layout, pruned to the columns that the fact table needs.
_BUYER_LAYOUT = FeedLayout(USERS.name, USERS.key, tuple(USER_DETAILS.values()))


def fact_table(spark: SparkSession, place: str, name: str | None = None) -> Table:
    return Table(
        spark,
        place,
        partition_by_day("order_day", "order_date", (ORDERS.key,)),
        name=name,
    )


def run_orders_job(
    spark: SparkSession, load_path: str, changes_path: str, users: str, target: str
) -> Metrics:
    """Rebuild ``target`` from CSV files and the ``users`` dimension. Either table can be given by name or path."""
    feed = read_feed(spark, ORDERS, load_path, changes_path)
    return rebuild_fact_orders(feed, Table(spark, users), fact_table(spark, target))


def rebuild_fact_orders(feed: DataFrame, dimension: Table, table: Table) -> Metrics:
    """Overwrite the table with the latest version of every order, joined to the current versions of its buyer.

    Row counts are observed during the write. Orders are counted only on their buyer's first version to avoid double
    counting.
    """
    users = dimension.read().filter("is_current")
    observation = Observation()
    numbered_users = users.withColumn(
        "version", row_number().over(Window.partitionBy(USERS.key).orderBy(USERS.key))
    )

    def observe_metrics(fact: DataFrame) -> DataFrame:
        order_count = count_if(coalesce("version", lit(1)) == 1).alias(
            "deduplicated_orders"
        )
        return fact.observe(
            observation, order_count, count("*").alias("fact_rows")
        ).drop("version")

    with table.commit() as commit:
        commit.replace(
            with_user_details(
                latest_by_order_date(feed), numbered_users, feed, "version"
            ),
            last_step=observe_metrics,
        )
    log_preview("orders", "enriched", table.read, 5)
    log_preview("orders", "status", lambda: status_summary(table.read()))
    input_metrics = collect_combined_metrics(
        aggregate_metrics(
            feed, load_rows=count_if(is_load()), change_rows=count_if(~is_load())
        ),
        aggregate_metrics(users, current_users=count("*")),
    )
    return log_metrics("orders", **input_metrics, **observation.get)


def run_orders_merge(
    spark: SparkSession, raw_folder: str, target: str, run: int
) -> None:
    """Merge the new order and user CSV files from a raw zone; see :func:`merge_fact_orders`."""
    table = fact_table(spark, target)
    applied = ledger.applied_files(table)
    feeds = (
        read_feed(spark, layout, *feed_paths(raw_folder, layout), applied=applied)
        for layout in (ORDERS, USERS)
    )
    merge_fact_orders(*feeds, table, run)


def merge_fact_orders(
    order_feed: DataFrame, user_feed: DataFrame, table: Table, run: int
) -> None:
    """Merge the unprocessed rows of both feeds, setting ``last_run`` to ``run`` on the affected orders.

    Unlike a rebuild, this applies deletes and picks the latest version by feed order alone. User changes also
    propagate to that user's existing orders. Only the day partitions containing an affected order are rewritten.
    """
    with table.commit() as commit:
        if batch := ledger.register_new_rows_in_order(
            commit, {ORDERS: order_feed, USERS: user_feed}
        ):
            new_orders, new_users = batch
            orders, affected_days = _update_buyers_and_get_affected_orders(
                commit, new_orders, new_users
            )
            enriched = with_user_details(
                orders, commit.read(BUYERS), new_orders
            ).withColumn("last_run", lit(run))
            commit.merge(enriched, within=affected_days)


def _update_buyers_and_get_affected_orders(
    commit: Commit, order_feed: DataFrame, user_feed: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Update the buyers. Return changed orders plus stored orders of changed buyers, and their existing partitions."""
    changed_orders = net_changes(order_feed, ORDERS).drop("changed_at")
    if not commit.has():
        buyers = current_snapshot(user_feed, USERS).select(*_BUYER_LAYOUT.columns)
        commit.replace(buyers, BUYERS, partition_by_key(commit.table.spark, USERS.key))
        return changed_orders, set()
    changed_orders = materialize(changed_orders)
    buyers = materialize(
        net_changes(user_feed, USERS).select(*_BUYER_LAYOUT.columns, DELETED)
    )
    commit.merge(buyers, BUYERS)
    existing = lookup(
        commit.read(),
        changed_orders.select(ORDERS.key, lit(True).alias("order_changed")),
        ORDERS.key,
    )
    existing = lookup(
        existing, buyers.select(USERS.key, lit(True).alias("buyer_changed")), USERS.key
    )
    affected = materialize(
        existing.filter("order_changed OR buyer_changed").select(
            *ORDERS.columns, "order_changed"
        )
    )
    stale_orders = affected.filter(isnull("order_changed")).select(
        *ORDERS.columns, lit(False).alias(DELETED)
    )
    return changed_orders.unionByName(stale_orders), set(commit.partitions_of(affected))


def fact_rows(raw: RawZone) -> DataFrame:
    """Return the fact rows that the users and orders jobs would produce for a raw zone, as a single query plan."""
    feed = raw.feed(ORDERS)
    return with_user_details(
        latest_by_order_date(feed),
        build_dimension_rows(raw, _BUYER_LAYOUT).filter("is_current"),
        feed,
    )


def latest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the version of each order that a rebuild writes to the fact table, before the buyer join."""
    return latest_by_order_date(RawZone(spark, raw_dir).feed(ORDERS))


def fact_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the user dimension, then rebuild and return the fact table.

    Each row joins an order's latest version by order date to a current version of its buyer, or nulls if there is none.
    Deleted orders are retained, and a buyer with two current versions produces two rows per order.
    """
    raw = RawZone(spark, raw_dir)
    table = fact_table(spark, scratch_path(spark, "fact_orders"))
    rebuild_fact_orders(
        raw.feed(ORDERS), scratch_table(build_dimension_rows(raw), "users_scd2"), table
    )
    return table.read()


def fact_orders_incremental(
    spark: SparkSession, raw_dir: str, cutoffs: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Return the fact table after one run for both full loads and one run per incremental batch of changes.

    There is one row per non-deleted order, with its buyer's current details. ``last_run`` is the latest run that
    changed the order or its buyer; no other column depends on ``cutoffs``.
    """
    raw = RawZone(spark, raw_dir)
    table = fact_table(spark, scratch_path(spark, "fact_orders"))
    merge_fact_orders(raw.load(ORDERS), raw.load(USERS), table, 1)
    for run, in_batch in enumerate(increment_filters("file_time", cutoffs), 2):
        merge_fact_orders(
            raw.changes(ORDERS).filter(in_batch),
            raw.changes(USERS).filter(in_batch),
            table,
            run,
        )
    return table.read()


def order_status_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order count and average order value per status in the fact table, most frequent status first.

    Orders with a null amount are counted but excluded from the average, which is rounded to cents.
    """
    return status_summary(fact_rows(RawZone(spark, raw_dir)))
