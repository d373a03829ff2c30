"""Tests for parsing, timelines, medians and frequent itemsets against pure Python reference results."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, sort_array

from shoplake.functions.parsing import parse_amount, parse_time
from shoplake.operators.baskets import frequent_sets
from shoplake.operators.hot_keys import HOT_KEY_ROWS_CONF
from shoplake.operators.ranking import exact_median
from shoplake.operators.timeline import Timeline
from tests.support import assert_same_rows, at

TIMESTAMP_CASES = {
    "2026-03-01": at("2026-03-01"),
    " 2026-03-01 7:05:09 ": at("2026-03-01 07:05:09"),
    "2026-03-01T07:05:09.1234569Z": at("2026-03-01 07:05:09.123456"),
    "2026-03-01T00:00:00+05:30": at("2026-02-28 18:30"),
    **dict.fromkeys(
        [
            "",
            "2026",
            "07:05:09",
            "2026-02-29",
            "2026-03-01 24:00:00",
            "01/03/2026",
            "1772323200",
            "now",
        ]
    ),
    **dict.fromkeys(["2026-03-01 07:05:09 CET", "2026-03-01\n", None]),
}
AMOUNT_CASES = {
    " +7 ": Decimal("7.00"),
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    "99999999.994": Decimal("99999999.99"),
    **dict.fromkeys(["99999999.995", "1,204.50", "1e3", "NaN", "free", "", None]),
}


@pytest.mark.parametrize(
    ("parse", "cases"), [(parse_time, TIMESTAMP_CASES), (parse_amount, AMOUNT_CASES)]
)
def test_parses_valid_text_and_returns_null_otherwise(spark, parse, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_same_rows(input_df.select("text", parse("text")), list(cases.items()))


@pytest.mark.parametrize("hot_from", [1, 50, 1_000_000])
def test_timeline_is_independent_of_hot_key_threshold(spark, hot_from):
    spark.conf.set(HOT_KEY_ROWS_CONF, hot_from)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot", "hot", None, *"abc"]),
            position,
            choice([None] * 9 + [position]),
        )
        for position in range(200)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            other[2] for other in rows if other[0] == key and other[1] < position
        ]
        following = [
            other[2] for other in rows if other[0] == key and other[1] > position
        ]
        nearest_non_null = [
            next((value for value in values if value is not None), None)
            for values in (preceding[::-1], following)
        ]
        expected.append((key, position, value, *nearest_non_null, len(preceding) + 1))

    annotated_df = Timeline("key", ["place"]).annotate(
        spark.createDataFrame(rows, "key string, place int, value int"),
        before={"last": col("value")},
        after={"next": col("value")},
        totals={"number": lit(1)},
    )
    assert_same_rows(annotated_df, expected)


def test_medians_are_exact_when_groups_span_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    groups = {
        key: rng.choices(range(-40, 40), k=size)
        for key, size in {"a": 1, "b": 2, "c": 301, None: 200}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        spark.createDataFrame([*rows, ("none", None)], "key string, value int"),
        ["key"],
        "value",
    )
    assert_same_rows(
        medians,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


@pytest.mark.parametrize("small_basket", [0, 4, 100])
def test_frequent_itemsets_are_independent_of_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(4)
    rows = [
        (rng.choice([0, 1, 2, *range(40)]), rng.choice([0, 1, *range(16)]))
        for _ in range(260)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    support_counts = Counter(
        itemset
        for items in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_sets(
        spark.createDataFrame(rows, ["basket", "item"]), 3, 4, small_basket
    )
    expected = [
        (list(itemset), count, len(baskets))
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert_same_rows(
        itemsets_df.select(sort_array("items.id"), "count", "baskets"), expected
    )
