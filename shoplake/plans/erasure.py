"""Erase users from the curated tables, retaining their orders in anonymized form.

Rewriting a partition leaves its old files in storage. The job never deletes data files; it only reports their folders,
so the erasure is complete only once a retention job has removed them.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from shoplake.defaults import RUN_TIME
from shoplake.joblog import Metrics, log, log_metrics
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.feed import net_changes
from shoplake.operators.joins import salted_lookup, union_all
from shoplake.operators.merging import DELETED, filter_matching_rows
from shoplake.operators.orders import USER_DETAILS
from shoplake.plans.fact_orders import fact_table, rebuild_fact_orders
from shoplake.plans.sessions import rebuild_sessions, sessions_table
from shoplake.plans.user_dimension import dimension_table, update_dimension
from shoplake.scratch import materialize, scratch_path, scratch_scope
from shoplake.sinks.table import ROWS, Commit, Table
from shoplake.sources.raw_zone import RawZone


def deleted_users(feed: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose latest change is a delete, whether or not it was ever inserted."""
    return net_changes(feed, USERS).filter(DELETED).select(USERS.key)


def erase_users(
    dimension: Table, sessions: Table, fact: Table, users: DataFrame
) -> Metrics:
    """Delete the dimension versions and sessions of ``users``, and null out the buyer columns of their orders.

    Each table is updated atomically, and only affected partitions are rewritten. The job is idempotent, and rerunning
    it completes an interrupted run. Null ids are ignored. The users' rows in auxiliary table parts are also deleted,
    so rerun the job after a rebuild or a late-arriving file, either of which can reintroduce a user.
    """
    with scratch_scope():
        user_ids = materialize(users.select(USERS.key).dropna().distinct())
        with fact.commit() as commit:
            fact_rows = _anonymize_buyers(commit, user_ids)
            _delete_users(commit, user_ids, commit.current.parts.keys() - {ROWS})
        with sessions.commit() as commit:
            session_rows = _delete_users(commit, user_ids, commit.current.parts)[ROWS]
        with dimension.commit() as commit:
            version_rows = _delete_users(commit, user_ids, commit.current.parts)[ROWS]
    if obsolete := list_superseded_folders(dimension, sessions, fact):
        log.warning(
            "erasure: not complete until the %d folders that `shoplake obsolete` lists are deleted",
            len(obsolete),
        )
    return log_metrics(
        "erasure",
        versions_removed=version_rows,
        session_rows_removed=session_rows,
        fact_rows_changed=fact_rows,
    )


def list_superseded_folders(*tables: Table) -> list[str]:
    """List the obsolete folders that may still contain erased users. Readers of the tables no longer need them."""
    return [folder for table in tables for folder in table.obsolete_folders()]


def _delete_users(
    commit: Commit, user_ids: DataFrame, parts: Iterable[str]
) -> dict[str, int]:
    """Delete the users from each of ``parts`` that has a user id column, and return the deleted row count per part."""
    user_parts = [
        part for part in parts if USERS.key in commit.current.parts[part].schema.names
    ]
    return {part: commit.delete(user_ids, part) for part in user_parts}


def _anonymize_buyers(commit: Commit, user_ids: DataFrame) -> int:
    if affected_days := commit.partitions_of(
        filter_matching_rows(commit.read(), user_ids, [USERS.key])
    ):
        orders = commit.read(partitions=affected_days)
        erasure_flags = user_ids.withColumn("erased", lit(True))
        flagged_orders = salted_lookup(
            orders, erasure_flags, USERS.key, census=orders, spread_by=ORDERS.key
        )
        anonymized_cols = {
            name: when(isnull("erased"), col(name))
            for name in (USERS.key, *USER_DETAILS)
        }
        commit.replace(
            flagged_orders.withColumns(anonymized_cols).drop("erased"),
            partitions=affected_days,
        )
    return sum(affected_days.values())


def user_erasure_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the contents of the dimension, sessions and fact tables after erasing the deleted users.

    There is one row per remaining record, with its source table in ``table_name``. Users recreated after a delete are
    retained. Orders keep their dates and amounts, so revenue does not change.
    """
    raw = RawZone(spark, raw_dir)
    dimension = dimension_table(spark, scratch_path(spark, "users_scd2"))
    sessions = sessions_table(spark, scratch_path(spark, "sessions"))
    fact = fact_table(spark, scratch_path(spark, "fact_orders"))
    update_dimension(raw.feed(USERS), dimension, RUN_TIME)
    rebuild_sessions(raw.events(), sessions)
    rebuild_fact_orders(raw.feed(ORDERS), dimension, fact)
    erase_users(dimension, sessions, fact, deleted_users(raw.feed(USERS)))

    def read_records(
        table: Table, table_name: str, key_col: str, time_col: str, **extra_cols: str
    ) -> DataFrame:
        column_mapping = {
            "record_id": key_col,
            "record_time": time_col,
            USERS.key: USERS.key,
            **extra_cols,
        }
        columns = (col(source).alias(alias) for alias, source in column_mapping.items())
        return table.read().select(lit(table_name).alias("table_name"), *columns)

    return union_all(
        [
            read_records(
                dimension, "users_scd2", USERS.key, "effective_date", email="email"
            ),
            read_records(sessions, "sessions", "session_id", "session_hour"),
            read_records(
                fact,
                "fact_orders",
                ORDERS.key,
                "order_date",
                email="user_email",
                amount="total_amount",
            ),
        ]
    )
