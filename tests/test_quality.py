"""Test data quality rules, result persistence and the quality gate."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import utc
from shoplake.operators.quality import QualityRule, evaluate
from shoplake.plans.quality import ALERTS, QualityGateError, check_quality
from shoplake.sinks.table import Table
from tests.support import rows_of


def notes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("a", ""), ("a", None), ("b", "x"), (None, "y")], "id string, note string"
    )


@pytest.mark.parametrize(
    ("rule", "observed", "passed"),
    [
        (QualityRule("completeness", "note"), 0.75, False),
        (QualityRule("completeness", "note", threshold=0.75), 0.75, True),
        (QualityRule("uniqueness", "id", threshold=0.6), 0.5, False),
        (QualityRule("row_count", threshold=4), 4, True),
        (QualityRule("row_count", maximum=3), 4, False),
    ],
)
def test_rule_checks_observed_value_against_thresholds(spark, rule, observed, passed):
    assert rows_of(evaluate(notes(spark), [rule]).select("observed", "passed")) == [
        (observed, passed)
    ]


@pytest.mark.parametrize(
    "arguments", [("freshness", "id"), ("completeness",), ("row_count", "id")]
)
def test_malformed_rule_is_rejected(arguments):
    with pytest.raises(ValueError):
        QualityRule(*arguments)


def test_results_are_stored_once_per_run_and_before_gate_raises(spark, tmp_path):
    df = notes(spark)
    results = Table(spark, f"{tmp_path}/results")
    rules = [QualityRule("completeness", "note"), QualityRule("row_count")]
    check_quality(df, rules, results, utc("2026-03-01"))
    check_quality(df.dropna(), rules, results, utc("2026-03-01"), gate=True)
    with pytest.raises(QualityGateError, match="completeness of note is 0.75"):
        check_quality(df, rules, results, utc("2026-03-02"), gate=True)
    outcomes = rows_of(results.read().selectExpr("day(run_time)", "passed"))
    assert outcomes == [(1, True), (1, True), (2, False), (2, True)]
    assert rows_of(results.read(ALERTS).selectExpr("day(run_time)", "rule")) == [
        (2, "completeness")
    ]
