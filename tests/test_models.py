"""Tests that models score the expected rows, beat their baselines on holdout data, and do not leak future data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from shoplake.defaults import LAST_MONTH_END, RUN_TIME, utc
from shoplake.layouts import ORDERS, USERS
from shoplake.models.anomalies import (
    FALSE_ALARM_RATE,
    flag_anomalies,
    traffic_anomalies,
)
from shoplake.models.cancellation import order_cancellation_risk
from shoplake.models.churn import churn_prediction, engaged_users
from shoplake.models.classifier import Classifier
from shoplake.models.forecast import revenue_forecast
from shoplake.models.propensity import (
    PURCHASE_CLASSIFIER,
    predict_purchases,
    purchase_propensity,
)
from shoplake.models.recommendations import _generate_candidates, affinities, recommend
from shoplake.models.segments import compute_rfm, customer_segments, segment_buyers
from shoplake.operators.hot_keys import HOT_KEY_ROWS_CONF
from shoplake.sinks.table import Table
from shoplake.sources.raw_zone import RawZone
from tests.awkward_shop import EdgeCaseShopGenerator
from tests.support import assert_same_rows, at, rows_of, select, write_raw_zone

CUTOFF = at("2026-04-01")

# Classifier -> (SQL for its expected keys and labels, ROC AUC it must exceed).
CLASSIFIERS = {
    churn_prediction: (
        """SELECT user_id, user_id IN (SELECT user_id FROM user_changes WHERE op <> 'D' AND file_time >= '2026-04-01'
                                       AND status IN ('inactive', 'suspended'))
           FROM user_changes WHERE changed_at < '2026-04-01'
           QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND op <> 'D' AND status IN ('active', 'premium')""",
        0.62,
    ),
    order_cancellation_risk: (
        """SELECT order_id, count(*) FILTER (op <> 'D' AND order_status = 'cancelled') > 0 FROM order_changes
           GROUP BY order_id HAVING first(op ORDER BY seq) = 'I' AND first(changed_at ORDER BY seq) >= '2026-04-01'""",
        0.62,
    ),
    purchase_propensity: (
        """SELECT session_id, count(*) FILTER (event_type = 'purchase') > 0 FROM timed_events
           WHERE session_id IS NOT NULL GROUP BY session_id
           HAVING min(event_time) >= '2026-04-01'
              AND first(event_type ORDER BY event_time, event_id) IS DISTINCT FROM 'purchase'""",
        0.60,
    ),
}

parametrize_zones = pytest.mark.parametrize("zone", ["large", "awkward", "empty"])


def area_under_roc(predictions: list[tuple]) -> float:
    pdf = pd.DataFrame(predictions, columns=["key", "score", "outcome"])
    positive_ranks = pdf.score.rank()[pdf.outcome]
    num_positives = pdf.outcome.sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(pdf) - num_positives
    )


@parametrize_zones
@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_scores_every_row_and_exceeds_min_auc(spark, zones, query, zone):
    labels_sql, min_auc = CLASSIFIERS[query]
    predictions = rows_of(query(spark, zones[zone]))
    assert_same_rows(
        [(key, label) for key, _, label in predictions], select(zones[zone], labels_sql)
    )
    assert all(0 <= score <= 1 for _, score, _ in predictions)
    if zone == "large":
        assert area_under_roc(predictions) > min_auc


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_future_labels_do_not_leak_into_scores(spark, zones, query, tmp_path):
    tables = EdgeCaseShopGenerator(seed=1).tables()
    future_time = at("2040-01-01")
    for index in range(200):
        tables["users_cdc"].append(
            ("U", f"u{index}", None, None, None, None, "inactive", CUTOFF, -index)
        )
        tables["orders_cdc"].append(
            ("U", f"o{index}", "u0", "2026-03-30", "5", "cancelled", future_time, index)
        )
        event = (
            f"late{index}",
            f"u{index}",
            "purchase",
            "p0",
            str(future_time),
            f"s{index}",
            "tv",
            "search",
            CUTOFF,
        )
        tables["click_events"].append(event)
    scores_before = {
        key: score for key, score, _ in rows_of(query(spark, zones["awkward"]))
    }
    scores_after = {
        key: score
        for key, score, _ in rows_of(query(spark, write_raw_zone(tmp_path, **tables)))
    }
    assert scores_before and {
        key: scores_after[key] for key in scores_before
    } == pytest.approx(scores_before)


def test_saved_classifier_scores_unseen_categories_and_reports_correct_auc(
    spark, zones, tmp_path
):
    predictions = predict_purchases(
        RawZone(spark, zones["sample"]), LAST_MONTH_END, f"{tmp_path}/model"
    )
    assert PURCHASE_CLASSIFIER.assess(predictions)["area_under_roc"] == pytest.approx(
        area_under_roc(rows_of(predictions)), abs=1e-3
    )
    unseen_df = spark.createDataFrame(
        [("wish", None, "radio")], "event_type string, device string, referrer string"
    )
    assert (
        0
        < PURCHASE_CLASSIFIER.predict(unseen_df, f"{tmp_path}/model")
        .first()
        .purchase_score
        < 1
    )


@parametrize_zones
def test_segments(spark, zones, zone):
    buyers = rows_of(customer_segments(spark, zones[zone]))
    rfm_sql = """SELECT user_id, DATE '2026-05-01' - CAST(max(order_date) AS DATE), count(*),
                         coalesce(sum(total_amount), 0)
                  FROM completed_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id"""
    assert_same_rows([row[:4] for row in buyers], select(zones[zone], rfm_sql))
    segments = np.array([row[4] for row in buyers])
    assert set(segments) <= set(range(5))
    if zone == "large":
        features = np.log1p(
            np.maximum(np.array([row[1:4] for row in buyers], dtype=float), 0)
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()


def test_scaler_and_centroids_are_saved(spark, zones, tmp_path):
    segment_buyers(
        compute_rfm(RawZone(spark, zones["sample"]).live(ORDERS), RUN_TIME.date()),
        f"{tmp_path}/model",
    )
    scaler, kmeans = PipelineModel.load(f"{tmp_path}/model").stages
    assert (len(scaler.mean), len(kmeans.clusterCenters())) == (3, 5)


@parametrize_zones
def test_forecast(spark, zones, zone):
    revenue_sql = """SELECT category, CAST(order_date AS DATE), coalesce(sum(quantity * price_at_time), 0)
              FROM live_orders JOIN order_items USING (order_id) JOIN products USING (product_id) GROUP BY ALL"""
    daily_revenue = Counter(
        {
            (category, day): revenue
            for category, day, revenue in select(zones[zone], revenue_sql)
        }
    )
    categories = select(
        zones[zone], "SELECT DISTINCT category FROM products WHERE category IS NOT NULL"
    )
    days = [CUTOFF.date() + timedelta(days=n) for n in range(14)]

    rows = rows_of(revenue_forecast(spark, zones[zone]))
    actuals = [
        (category, day, daily_revenue[category, day])
        for (category,) in categories
        for day in days
    ]
    assert_same_rows([row[:3] for row in rows], actuals)
    assert all(row[3] >= 0 for row in rows)
    if zone == "large":
        baseline_days = {
            day: days[n % 7] - timedelta(days=7) for n, day in enumerate(days)
        }
        naive_error = sum(
            abs(daily_revenue[category, baseline_days[day]] - actual)
            for category, day, actual, _ in rows
        )
        assert (
            sum(abs(forecast - float(actual)) for _, _, actual, forecast in rows)
            < naive_error
        )


@parametrize_zones
def test_recommendations(spark, zones, zone, tmp_path):
    purchases_sql = """SELECT order_date < '2026-04-01', user_id, product_id
                   FROM completed_orders JOIN order_items USING (order_id)
                   WHERE order_date IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(list)
    for is_before_cutoff, user, product in select(zones[zone], purchases_sql):
        (train_purchases if is_before_cutoff else holdout_purchases)[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    table = Table(spark, f"{tmp_path}/recommendations")
    metrics = recommend(RawZone(spark, zones[zone]), LAST_MONTH_END, table)
    for user, rank, product in rows_of(table.read()):
        recommended[user].append(product)
        assert (
            rank == len(recommended[user])
            and product in buyer_counts
            and user in train_purchases
            and product not in train_purchases[user]
        )

    hits = Counter(hits=0, best_seller_hits=0)
    for user, products in train_purchases.items():
        best_sellers = [
            product
            for product in ranked_products[: len(products) + 10]
            if product not in products
        ][:10]
        assert (
            len(set(recommended[user])) == len(recommended[user]) == len(best_sellers)
        )
        hits["hits"] += not holdout_purchases[user].isdisjoint(recommended[user])
        hits["best_seller_hits"] += not holdout_purchases[user].isdisjoint(best_sellers)
    assert metrics == dict(hits)
    if zone == "large":
        assert hits["hits"] > hits["best_seller_hits"]


@parametrize_zones
def test_traffic_series_match_distinct_counts_with_low_alarm_rate(spark, zones, zone):
    hourly_df = traffic_anomalies(spark, zones[zone])
    totals_sql = """SELECT 'events', count(DISTINCT event_id) AS n FROM click_events HAVING n > 0 UNION ALL
                SELECT 'orders', count(DISTINCT order_id) AS n FROM order_feed
                WHERE op = 'I' AND order_date IS NOT NULL HAVING n > 0"""
    assert_same_rows(
        hourly_df.groupBy("series").sum("observed"), select(zones[zone], totals_sql)
    )
    assert hourly_df.filter("score IS NULL").isEmpty()
    if zone == "large":
        assert hourly_df.filter("alarm IS NOT NULL").count() < 0.02 * hourly_df.count()


def test_false_alarm_rate_is_within_tolerance(spark):
    rng = np.random.default_rng(1)
    hours = [utc("2026-02-01") + timedelta(hours=n) for n in range(100 * 24)]
    volumes = [
        (str(baseline), hour, int(rng.poisson(baseline)))
        for baseline in (3, 30, 300, 3_000)
        for hour in hours
    ]
    flagged_df = flag_anomalies(
        spark.createDataFrame(volumes, "series string, hour timestamp, observed bigint")
    )
    assert flagged_df.filter("alarm IS NOT NULL").count() <= 3 * FALSE_ALARM_RATE * len(
        volumes
    )


def test_ongoing_outage_raises_alarms(spark, zones, tmp_path):
    tables = {
        name: rows_of(RawZone(spark, zones["sample"]).table(name))
        for name in ("orders_cdc", "click_events")
    }
    tables["click_events"] = [
        row for row in tables["click_events"] if row[-1] < at("2026-04-20")
    ]
    hourly_df = traffic_anomalies(spark, write_raw_zone(tmp_path, **tables))
    outage_rows = rows_of(
        hourly_df.filter("series = 'events' AND hour >= '2026-04-21'").select(
            "observed", "alarm"
        )
    )
    assert len(outage_rows) > 230 and set(outage_rows) == {(0, "drop")}


def test_forecast_fits_trend_on_full_history(spark, tmp_path):
    def run_forecast(price_fn) -> list[float]:
        day_offsets = range(-210, 0)
        raw_dir = write_raw_zone(
            tmp_path / str(price_fn(-210)),
            products=[("p", None, "Books", None, None)],
            orders_load=[
                (f"o{n}", None, str(CUTOFF + timedelta(days=n)), None, None)
                for n in day_offsets
            ],
            order_items=[(f"i{n}", f"o{n}", "p", 1, price_fn(n)) for n in day_offsets],
        )
        return [row[3] for row in rows_of(revenue_forecast(spark, raw_dir))]

    assert run_forecast(lambda day: 100 + day // 7) == pytest.approx(
        7 * [100] + 7 * [101]
    )
    assert run_forecast(lambda day: 100 if day > -140 else 50)[0] > 101


def test_churn_recency_includes_visits_outside_recent_window(spark, tmp_path):
    visit = ("e", "u", *[None] * 6, CUTOFF - timedelta(days=50))
    user = ("u", None, None, None, "2025-01-01", "active")
    raw = RawZone(
        spark, write_raw_zone(tmp_path, users_load=[user], click_events=[visit])
    )
    features = engaged_users(
        raw.feed(USERS), raw.feed(ORDERS), raw.events(), LAST_MONTH_END
    ).first()
    assert (features.since_visit, features.recent_events) == (
        pytest.approx(np.log1p(50)),
        0,
    )


def test_classifier_learns_from_small_feature_differences(spark, tmp_path):
    train_df = spark.range(100_000).selectExpr(
        "id % 2 = 0 AS outcome", "IF(id % 2 = 0, 0.04D, 0D) AS number"
    )
    classifier = Classifier("outcome", "score", numbers=["number"], hash_slots=4)
    classifier.train(train_df, f"{tmp_path}/model")
    negative_row, positive_row = rows_of(
        classifier.predict(train_df.limit(2), f"{tmp_path}/model")
    )
    assert negative_row[-1] < 0.1 and positive_row[-1] > 0.9


def test_affinities_keep_true_associations_and_drop_chance_cooccurrences(spark):
    baskets = [(n, item) for n in range(400) for item in ("hub", f"companion {n % 40}")]
    baskets += [(n, f"other {n % 50}") for n in range(400, 8_000)] + [
        (n, "best") for n in range(0, 8_000, 3)
    ]
    affinity_counts = (
        affinities(spark.createDataFrame(baskets, ["basket", "item"]), 92)
        .groupBy("item")
        .count()
    )
    assert dict(rows_of(affinity_counts)) == {
        "hub": 40,
        **{f"companion {n}": 1 for n in range(40)},
    }


@pytest.mark.parametrize("usual", [200, 2_000_000])
def test_detects_drop_and_spike_at_low_and_high_volume(spark, usual):
    def get_seasonal_rate(hour: datetime) -> float:
        return (
            usual
            * (1.5 + np.sin(hour.hour * np.pi / 12))
            * (1.3 if hour.weekday() >= 5 else 1)
        )

    rng = np.random.default_rng(0)
    hours = [utc("2026-02-01") + timedelta(hours=n) for n in range(60 * 24)]
    anomaly_multipliers = {utc("2026-03-10 06:00"): 0, utc("2026-03-20 18:00"): 4}
    volumes = [
        (
            "events",
            hour,
            int(
                rng.poisson(get_seasonal_rate(hour) * anomaly_multipliers.get(hour, 1))
            ),
        )
        for hour in hours
    ]
    flagged_df = flag_anomalies(
        spark.createDataFrame(volumes, "series string, hour timestamp, observed bigint")
    )
    alarms = rows_of(flagged_df.filter("alarm IS NOT NULL").select("hour", "alarm"))
    assert alarms == [
        (at("2026-03-10 06:00"), "drop"),
        (at("2026-03-20 18:00"), "spike"),
    ]


def test_candidate_generation_bounds_task_size_and_keeps_top_k(spark):
    bundle_orders = spark.range(600).selectExpr(
        "id DIV 20 AS order_id", "id % 100 AS product_id"
    )
    single_item_orders = spark.range(100, 2_100).selectExpr(
        "id AS order_id", "id % 100 AS product_id"
    )
    purchases = bundle_orders.union(single_item_orders).selectExpr(
        "*", "order_id AS user_id"
    )
    candidates = _generate_candidates(purchases, 2, offers_per_task=2_000)
    candidates = rows_of(
        candidates.selectExpr(
            "user_id", "product_id", "by_score", "spark_partition_id()"
        )
    )
    assert len({partition_id for *_, partition_id in candidates}) >= 2_000 * 19 / 2_000
    assert max(Counter(user for user, *_ in candidates).values()) <= 4
    top_candidates = [
        (user, product)
        for user, product, rank, _ in candidates
        if user >= 100 and rank <= 2
    ]
    related_products = {
        user: [n for n in range(100) if n // 20 == user % 100 // 20 and n != user % 100]
        for user, _ in top_candidates
    }
    assert top_candidates == [
        (user, product)
        for user in range(100, 2_100)
        for product in related_products[user][:2]
    ]


def test_hot_key_splitting_does_not_change_recommendations(spark, zones, tmp_path):
    raw = RawZone(spark, zones["sample"])
    unsplit_table = Table(spark, f"{tmp_path}/a")
    split_table = Table(spark, f"{tmp_path}/b")
    metrics = recommend(raw, LAST_MONTH_END, unsplit_table)
    spark.conf.set(HOT_KEY_ROWS_CONF, 5)
    assert recommend(raw, LAST_MONTH_END, split_table) == metrics
    assert_same_rows(split_table.read(), unsplit_table.read())
