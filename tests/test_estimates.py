"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, format_string, when

from shoplake.reports import estimates
from tests.support import rows_of, select


def close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * (exact if scale is None else scale))


def test_active_users(spark, raw_dir):
    period_starts = {"all": "NULL"} | {
        grain: f"date_trunc('{grain}', event_time)"
        for grain in ("day", "week", "month")
    }
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', CAST({start} AS DATE), count(*), count(DISTINCT user_id), count(DISTINCT session_id)
            FROM raw_events WHERE event_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 0"""
        for grain, start in period_starts.items()
    )
    actual = rows_of(estimates.approx_active_users(spark, raw_dir))
    expected = rows_of(select(raw_dir, expected_sql))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, exact in zip(actual_row[3:], expected_row[3:]):
            assert close(estimate, exact) and (exact or not estimate)


def test_order_value_quantiles(spark, raw_dir):
    groups = select(
        raw_dir,
        """SELECT CAST(date_trunc('month', order_date) AS DATE), order_status, list(total_amount ORDER BY total_amount)
           FROM live_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows_of(estimates.approx_order_value_quantiles(spark, raw_dir))
    }
    assert len(actual) == len(groups)
    for month, status, amounts in groups:
        count, *quantiles = actual[month, status]
        assert count == len(amounts)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            acceptable_amounts = (
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - probability * count) <= count / 1000 + 1
            )
            assert quantile in acceptable_amounts


def test_heavy_keys(spark, raw_dir):
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{column}', {column}, count(*) FROM click_events WHERE {column} IS NOT NULL
            GROUP BY {column} HAVING 200 * count(*) >= (SELECT count(*) FROM click_events)"""
        for column in ("user_id", "session_id", "product_id")
    )
    assert rows_of(estimates.approx_heavy_keys(spark, raw_dir)) == rows_of(
        select(raw_dir, expected_sql)
    )


def test_referrer_overlap(spark, raw_dir):
    users_by_referrer = defaultdict(list)
    for referrer, user in select(raw_dir, "SELECT referrer, user_id FROM click_events"):
        if referrer is not None and user is not None:
            users_by_referrer[referrer].append(user)
    top_referrers = sorted(
        users_by_referrer,
        key=lambda referrer: (-len(users_by_referrer[referrer]), referrer),
    )[:10]

    actual = rows_of(estimates.approx_referrer_overlap(spark, raw_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(top_referrers), 2))
    for (
        referrer_a,
        referrer_b,
        count_a,
        count_b,
        union_count,
        intersection_count,
    ) in actual:
        a = set(users_by_referrer[referrer_a])
        b = set(users_by_referrer[referrer_b])
        assert (
            close(count_a, len(a))
            and close(count_b, len(b))
            and close(union_count, len(a | b))
        )
        assert intersection_count >= 0 and close(
            intersection_count, len(a & b), len(a | b)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    events = spark.range(600_000).select(
        (col("id") % 400_000).cast("string").alias("user_id"),
        col("id").cast("string").alias("session_id"),
        when(col("id") < 300_000, "direct").otherwise("search").alias("referrer"),
        format_string("2026-03-0%d", col("id") % 3 + 1).alias("event_timestamp"),
    )
    overall = (
        estimates.estimate_distinct_counts_by_period(estimates.daily_sketches(events))
        .filter("grain = 'all'")
        .first()
    )
    assert (overall.user_estimate, overall.session_estimate) == pytest.approx(
        (400_000, 600_000), rel=0.03
    )
    (overlap,) = rows_of(estimates.referrer_overlap(events, 2))
    assert overlap[2:] == pytest.approx((300_000, 300_000, 400_000, 200_000), rel=0.03)
