"""Refresh the curated catalog tables and query them for hourly reports."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    lit,
    when,
)

from shoplake.defaults import LAST_MONTH_END, RUN_TIME, utc
from shoplake.functions.measures import to_money, coalesce_zero
from shoplake.layouts import ORDERS, USERS
from shoplake.operators.feed import arrived_before
from shoplake.operators.joins import union_all
from shoplake.operators.orders import is_completed
from shoplake.plans.fact_orders import fact_rows, fact_table, rebuild_fact_orders
from shoplake.plans.sessions import rebuild_sessions, session_rows, sessions_table
from shoplake.plans.user_dimension import dimension_table, update_dimension
from shoplake.plans.views import churn_view, funnel_view, revenue_view
from shoplake.scratch import materialize
from shoplake.sinks.catalog import scratch_database
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone

_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class CuratedTables:
    """Catalog identifiers of the user dimension, sessions and fact tables."""

    users: str
    sessions: str
    fact: str

    @classmethod
    def in_database(cls, database: str) -> "CuratedTables":
        return cls(
            f"{database}.users_scd2", f"{database}.sessions", f"{database}.fact_orders"
        )


def refresh(
    raw: RawZone,
    tables: CuratedTables,
    run_time: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Run the three jobs on data that arrived before ``until`` (all data by default) and publish their views.

    Return the ``row_count`` visible through SQL for each ``object_name``, broken down by ``partition_day`` for tables.
    """
    spark, users, orders, events = (
        raw.spark,
        raw.feed(USERS),
        raw.feed(ORDERS),
        raw.events(),
    )
    if until:
        users, orders = (feed.filter(arrived_before(until)) for feed in (users, orders))
        events = events.filter(col("landed_at") < until)
    update_dimension(users, dimension_table(spark, tables.users), run_time)
    rebuild_sessions(events, sessions_table(spark, tables.sessions), landed=True)
    rebuild_fact_orders(
        orders, Table(spark, tables.users), fact_table(spark, tables.fact)
    )

    counts = []
    row_count = count("*").alias("row_count")
    for name, partition_col, view in (
        (tables.users, "effective_day", churn_view()),
        (tables.sessions, "session_day", funnel_view()),
        (tables.fact, "order_day", revenue_view()),
    ):
        by_day = spark.table(name).groupBy(col(partition_col).alias("partition_day"))
        counts.append(
            by_day.agg(row_count, lit(name.rpartition(".")[2]).alias("object_name"))
        )
        counts.append(
            view.publish(Table(spark, name)).agg(
                row_count, lit(view.name).alias("object_name")
            )
        )
    return materialize(
        union_all(counts).select("object_name", "partition_day", "row_count")
    )


def hourly_report(
    spark: SparkSession,
    fact_name: str,
    sessions_name: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return orders, revenue and traffic for each whole hour in ``[start, end)`` from the two named tables.

    Partition pruning limits the scan to the days in that range.
    """
    if start > end or start.timestamp() % 3600 or end.timestamp() % 3600:
        raise ValueError("The range runs forward, from one whole hour to another.")

    def read_time_range(
        table_name: str, partition_col: str, time_col: str
    ) -> DataFrame:
        partition_filter = col(partition_col).between(
            start.astimezone(UTC).date(), (end - _HOUR).astimezone(UTC).date()
        )
        df = spark.table(table_name).filter(
            partition_filter & (col(time_col) >= start) & (col(time_col) < end)
        )
        return df.withColumn("report_hour", date_trunc("hour", time_col))

    hourly_orders = (
        read_time_range(fact_name, "order_day", "order_date")
        .groupBy("report_hour")
        .agg(
            count("*").alias("order_count"),
            count_if(is_completed()).alias("completed_orders"),
            F.sum(when(is_completed(), col("total_amount"))).alias("revenue"),
        )
    )
    traffic_aggs = (F.sum(name).alias(name) for name in ("event_count", "purchases"))
    hourly_traffic = read_time_range(
        sessions_name, "session_day", "session_hour"
    ).groupBy("report_hour")
    hourly_traffic = hourly_traffic.agg(
        count_distinct("session_id").alias("session_count"), *traffic_aggs
    )
    hours = spark.range((end - start) // _HOUR).select(
        (lit(start) + col("id") * _HOUR).alias("report_hour")
    )
    joined = hours.join(hourly_orders, "report_hour", "left").join(
        hourly_traffic, "report_hour", "left"
    )
    return joined.withColumns(
        {name: coalesce_zero(name) for name in joined.columns[1:]}
        | {"revenue": to_money("revenue")}
    )


def catalog_publish_job(
    spark: SparkSession,
    raw_dir: str,
    first_run: datetime = LAST_MONTH_END,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh a new database twice and return the row counts of its tables (per day) and views after each refresh.

    The first refresh processes data that arrived before ``first_run``; the second processes all data. Counts are
    queried by catalog name, so the second set shows that the tables and views reflect the latest job output.
    """
    raw = RawZone(spark, raw_dir)
    with scratch_database(spark) as database:
        tables = CuratedTables.in_database(database)
        refresh_counts = refresh(raw, tables, first_run, until=first_run), refresh(
            raw, tables, run_time
        )
    return union_all(
        df.select(lit(number).alias("refresh_no"), "*")
        for number, df in enumerate(refresh_counts, 1)
    )


def time_range_report(
    spark: SparkSession,
    raw_dir: str,
    start: datetime = utc("2026-03-27T06"),
    end: datetime = utc("2026-04-03T06"),
) -> DataFrame:
    """Return hourly orders, completed revenue, sessions and events for a time range from the stored tables.

    Both tables are written in full, then the report reads only the partitions it needs. Hours without activity show 0.
    """
    raw = RawZone(spark, raw_dir)
    with scratch_database(spark) as database:
        tables = CuratedTables.in_database(database)
        fact_table(spark, tables.fact).replace(fact_rows(raw))
        sessions_table(spark, tables.sessions).replace(session_rows(raw))
        return materialize(
            hourly_report(spark, tables.fact, tables.sessions, start, end)
        )
