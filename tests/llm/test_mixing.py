"""Test source targets against iterative budget redistribution, and sampling against its budget and weights."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from shoplake.llm.mixing import mix, plan_mix, source_targets
from shoplake.llm.prefix_sums import with_exclusive_prefix_sums
from shoplake.llm.queries import source_mix
from tests.llm.support import (
    edge_case_documents,
    runs_python,
    read_corpus_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def redistribute_budget(sizes: dict, budget: float = 1.0) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        unit_share = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if unit_share * weights[source] > 3 * sizes[source]
        ]
        targets |= {
            source: min(unit_share * weights.pop(source), 3.0 * sizes[source])
            for source in capped or list(weights)
        }
    return targets


def test_sample_meets_targets_in_complete_epochs_without_python_udfs(spark, zones):
    docs = read_corpus_table(zones["sample"], "documents")
    rows = []
    sizes = Counter()
    by_source = defaultdict(list)
    word_counts = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc in docs
    }
    for doc in docs:
        sizes[doc["source"]] += word_counts[doc["doc_id"]]
    assert not runs_python(
        spark, lambda: rows.extend(source_mix(spark, zones["sample"]).collect())
    )

    targets = redistribute_budget(sizes)
    expected = [
        (
            doc["doc_id"],
            word_counts[doc["doc_id"]],
            sizes[doc["source"]],
            targets[doc["source"]],
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        by_source[row.source].append(row)
        assert row.copies - row.target // row.source_size in (0, 1)
        assert row.taken == row.copies * row.size <= 3 * row.size
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize("budget", [0.1, 1.0, 5.0])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(budget)
    sources = [None, "", "Z", "a", "é", "￿", "🙂", *map(str, range(30))]
    sizes = {
        source: rng.choice([0, 1, 10, 10, 500, 3_000, 90_000]) for source in sources
    }
    actual = source_targets(
        table(spark, "source string, source_size long", sizes.items()),
        (1, 2, 3),
        budget,
        3,
    )
    assert_same_rows(
        actual.drop("source_size"), list(redistribute_budget(sizes, budget).items())
    )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    def build_plan(partitions: int):
        docs = table(
            spark,
            "documents",
            [(doc_id, "word", None, "a") for doc_id in range(20_000)],
            partitions,
        )
        return plan_mix(
            docs,
            {"a": 1},
            budget=0.05,
            quality=when(col("doc_id") % 2 == 0, 3).otherwise(1),
        )

    plan = build_plan(2)
    sampled_counts = Counter(
        row.doc_id % 2 for row in plan.filter("copies = 1").collect()
    )
    assert sampled_counts.total() == 1_000 and 700 < sampled_counts[0] < 790
    assert_same_rows(build_plan(5).drop("key"), plan.drop("key"))


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs = with_clashing_columns(table(spark, "documents", edge_case_documents()))
    expected = with_clashing_columns(
        table(
            spark,
            "documents",
            2 * [row for row in edge_case_documents() if row[3] != "a"],
        )
    )
    mixed = mix(
        docs,
        {None: 1, "b": 1, "c": 2, "absent": 9},
        budget=10,
        max_epochs=2,
        quality=lit(float("nan")),
    )
    assert_same_rows(mixed, expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert mix(table(spark, "documents", rows), (1, 2, 3)).isEmpty()


def test_prefix_sums_span_range_partitions_with_skew_and_ties(spark):
    df = table(
        spark,
        "key string, place int",
        [(None if n % 3 else "a", min(n, 600)) for n in range(900)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    actual = (
        with_exclusive_prefix_sums(df, ["key"], ["place"], before=lit(2))
        .orderBy("key", "place", "before")
        .collect()
    )
    assert [row.before for row in actual] == [*range(0, 1_200, 2), *range(0, 600, 2)]
