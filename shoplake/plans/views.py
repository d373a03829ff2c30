"""Reporting views for dashboards: daily revenue, user churn and the conversion funnel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.layouts import CHURNED_STATUSES
from shoplake.plans.fact_orders import fact_rows
from shoplake.plans.sessions import session_rows
from shoplake.plans.user_dimension import build_dimension_rows
from shoplake.sinks.catalog import qualify_sibling_name, publish_view, quoted
from shoplake.sinks.table import Table, scratch_table
from shoplake.sources.raw_zone import RawZone

_DAILY_REVENUE_SQL = """
SELECT to_date(order_date) AS order_day,
       count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS decimal(20,2)) AS revenue
FROM {table}
WHERE order_status IN ({statuses})
GROUP BY ALL
"""

_USER_CHURN_SQL = """
SELECT status,
       count(*) AS user_count,
       count(*) / sum(count(*)) OVER () AS share,
       coalesce(status IN ({statuses}), false) AS churned
FROM {table}
WHERE is_current
GROUP BY status
"""

_CONVERSION_FUNNEL_SQL = """
SELECT referrer,
       sum(views) AS views,
       sum(clicks) AS clicks,
       sum(add_to_carts) AS add_to_carts,
       sum(purchases) AS purchases,
       try_divide(sum(clicks), sum(views)) AS click_rate,
       try_divide(sum(add_to_carts), sum(clicks)) AS cart_rate,
       try_divide(sum(purchases), sum(add_to_carts)) AS purchase_rate
FROM {table}
GROUP BY referrer
"""


@dataclass(frozen=True)
class View:
    """A view over one curated table, defined in SQL so that the catalog can persist it for other sessions."""

    name: str
    table_name: str
    query: str
    statuses: Sequence[str] = ()

    def publish(self, table: Table) -> DataFrame:
        """Publish this view in a named table's namespace. It references the table by name, so it sees later commits."""
        query = self.query.format(
            table=table.name, statuses=", ".join(map(quoted, self.statuses))
        )
        return publish_view(
            table.spark, qualify_sibling_name(table.name, self.name), query
        )


def revenue_view(statuses: Sequence[str] = ("completed",)) -> View:
    """Define a view of daily order count and revenue for orders with one of ``statuses``."""
    return View("daily_revenue", "fact_orders", _DAILY_REVENUE_SQL, statuses)


def churn_view(statuses: Sequence[str] = CHURNED_STATUSES) -> View:
    """Define a view of the count and share of current users per status, flagging ``statuses`` as churned."""
    return View("user_churn", "users_scd2", _USER_CHURN_SQL, statuses)


def funnel_view() -> View:
    """Define a view of event counts by type per referrer, with conversion rates between funnel steps."""
    return View("conversion_funnel", "sessions", _CONVERSION_FUNNEL_SQL)


def _publish_over_scratch_table(view: View, df: DataFrame) -> DataFrame:
    return view.publish(scratch_table(df, view.table_name, name=view.table_name))


def daily_revenue(
    spark: SparkSession, raw_dir: str, statuses: Sequence[str] = ("completed",)
) -> DataFrame:
    """Publish the daily count and revenue of completed orders as a view over the fact table.

    All matching fact rows count, including duplicate and deleted orders. Orders without a date fall under a null day.
    """
    return _publish_over_scratch_table(
        revenue_view(statuses), fact_rows(RawZone(spark, raw_dir))
    )


def user_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish current user counts and a churn flag per status as a view over the user dimension.

    ``share`` is the fraction of current versions with that status. Misspelt and null statuses get their own rows.
    """
    return _publish_over_scratch_table(
        churn_view(), build_dimension_rows(RawZone(spark, raw_dir))
    )


def conversion_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the view-to-purchase funnel per referrer as a view over the sessions table.

    Each rate divides a step's event count by the previous step's, regardless of event order, so it can exceed 1.
    Use ``ordered_funnel`` to track sessions through the steps in sequence.
    """
    return _publish_over_scratch_table(
        funnel_view(), session_rows(RawZone(spark, raw_dir))
    )
