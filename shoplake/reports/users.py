"""Reports on the user change feed: point-in-time snapshots, audit log, churn, status counts and linked accounts."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    trim,
    when,
)

from shoplake.defaults import FIRST_DAY, LAST_DAY, utc
from shoplake.functions.measures import coalesce_zero, safe_divide
from shoplake.functions.rows import record
from shoplake.layouts import (
    CHURNED_STATUSES,
    DELETE,
    ENGAGED_STATUSES,
    INSERT,
    UPDATE,
    USERS,
)
from shoplake.operators.as_of import day_end_spans, explode_days, versions_at
from shoplake.operators.feed import (
    FEED_ORDER,
    filter_valid_changes,
    is_load,
    feed_position,
    with_previous,
)
from shoplake.operators.graph import connected_components
from shoplake.operators.joins import lookup
from shoplake.operators.scd2 import build_history
from shoplake.sources.raw_zone import RawZone

MID_MONTHS = (utc("2026-02-15"), utc("2026-03-15"), utc("2026-04-15"))
MONTHS = (date(2026, 2, 1), date(2026, 3, 1), date(2026, 4, 1))


def attribute_changes(
    feed: DataFrame, attributes: Sequence[str] = USERS.attributes
) -> DataFrame:
    """Return one row per attribute modified by a change to an existing user, with the old and new string values."""
    previous = col("previous")
    diffs = array(
        *(
            record(attribute=name, old_value=previous[name], new_value=col(name))
            for name in attributes
        )
    )
    return (
        with_previous(feed, USERS, attributes)
        .filter(~is_load() & (col("op") != DELETE) & col("previous").isNotNull())
        .select("user_id", *FEED_ORDER, inline(diffs))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def churn_by_month(feed: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute churn by comparing each user's state at the start of each given month and at the start of the next."""
    user_state = (
        when(col("op") == DELETE, "absent")
        .when(col("status").isin(*ENGAGED_STATUSES), "engaged")
        .when(col("status").isin(*CHURNED_STATUSES), "churned")
    )
    next_month_starts = {
        month: (month.replace(day=1) + timedelta(days=31)).replace(day=1)
        for month in months
    }

    def state_as_of(day: date) -> Column:
        return max_by(
            user_state, when(col("changed_at") <= utc(str(day)), feed_position())
        ).alias(str(day))

    def build_month_metrics(month: date) -> Column:
        start_state = col(str(month))
        end_state = col(str(next_month_starts[month]))
        return struct(
            lit(month).alias("month_start"),
            count_if(start_state == "engaged").alias("engaged_users"),
            count_if((start_state == "engaged") & (end_state == "churned")).alias(
                "churned_users"
            ),
            count_if((start_state == "engaged") & (end_state == "absent")).alias(
                "deleted_users"
            ),
            count_if((start_state == "churned") & (end_state == "engaged")).alias(
                "returned_users"
            ),
        )

    return (
        filter_valid_changes(feed, USERS)
        .groupBy("user_id")
        .agg(
            *(
                state_as_of(day)
                for day in sorted({*next_month_starts, *next_month_starts.values()})
            )
        )
        .agg(
            array(*(build_month_metrics(month) for month in next_month_starts)).alias(
                "months"
            )
        )
        .select(inline("months"))
        .withColumn("churn_rate", safe_divide("churned_users", "engaged_users"))
    )


def status_headcounts(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count users per status at the end of each day, with each status's share of that day's users."""
    spans = (
        day_end_spans(versions, first_day, last_day)
        .groupBy("status", "from_day", "to_day")
        .count()
    )
    counts = (
        explode_days(spans, "report_day")
        .groupBy("report_day", "status")
        .agg(F.sum("count").alias("user_count"))
    )
    return counts.withColumn(
        "share",
        safe_divide(
            "user_count", F.sum("user_count").over(Window.partitionBy("report_day"))
        ),
    )


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster users linked by a shared email or address, directly or transitively."""
    match_keys = array(lower(trim("email")), trim("address"))
    user_keys = accounts.select(
        "user_id", posexplode(match_keys).alias("kind", "detail")
    ).filter(col("detail") != "")
    # Linking each user to the lowest user id with the same match key connects them all with one edge per user.
    shared_keys = (
        user_keys.groupBy("kind", "detail")
        .agg(F.min("user_id").alias("b"), F.max("user_id").alias("greatest"))
        .filter(col("b") != col("greatest"))
    )
    edges = lookup(user_keys, shared_keys, ["kind", "detail"], "inner").select(
        col("user_id").alias("a"), "b"
    )

    components = connected_components(edges).toDF("user_id", "cluster_id")
    users = accounts.select("user_id").distinct().join(components, "user_id", "left")
    users = users.withColumn("cluster_id", coalesce("cluster_id", "user_id"))
    return lookup(users, components.groupBy("cluster_id").count(), "cluster_id").select(
        "user_id", "cluster_id", (coalesce_zero("count") + 1).alias("cluster_size")
    )


def users_as_of(
    spark: SparkSession, raw_dir: str, instants: Sequence[datetime] = MID_MONTHS
) -> DataFrame:
    """Return a point-in-time snapshot of all users at each of the given timestamps.

    Each row is the version valid at ``as_of``. Users who had not yet signed up or were deleted then are omitted.
    """
    versions = build_history(RawZone(spark, raw_dir).feed(USERS), USERS)
    return versions_at(versions.drop("is_current", "version_no"), instants)


def users_attribute_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the audit log of user attribute changes.

    ``file_time`` and ``row_no`` identify the change. Sign-ups, deletes and re-inserts after a delete are excluded.
    """
    return attribute_changes(RawZone(spark, raw_dir).feed(USERS))


def monthly_churn_rate(
    spark: SparkSession, raw_dir: str, months: Sequence[date] = MONTHS
) -> DataFrame:
    """Count the users engaged at the start of each month, and those churned, deleted or reactivated by its end.

    Only the month boundaries are compared, so a user who churns and reactivates within the month counts as neither.
    """
    return churn_by_month(RawZone(spark, raw_dir).feed(USERS), months)


def user_status_daily(
    spark: SparkSession,
    raw_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report the number of users per status at the end of each day.

    A user's status carries forward until it changes or the user is deleted. ``share`` is relative to that day's users.
    """
    return status_headcounts(
        build_history(RawZone(spark, raw_dir).feed(USERS), USERS), first_day, last_day
    )


def linked_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster accounts that ever shared an email or address, to avoid double-counting customers.

    Emails match case-insensitively, both fields are trimmed, and blank values never match. Every user, including
    deleted ones, gets the lowest user id in the cluster as ``cluster_id``.
    """
    return cluster_accounts(
        RawZone(spark, raw_dir).feed(USERS).filter(col("op").isin(INSERT, UPDATE))
    )
