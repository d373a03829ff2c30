"""Data-quality rules, column profiles and comparisons for any table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    inline,
    lit,
    struct,
    when,
)

from shoplake.functions.measures import coalesce_zero, safe_divide
from shoplake.functions.rows import record
from shoplake.layouts import FeedLayout
from shoplake.operators.joins import union_all

_KINDS = ("completeness", "uniqueness", "row_count")


@dataclass(frozen=True)
class QualityRule:
    """A check that a metric is at least ``threshold`` and, if ``maximum`` is set, at most ``maximum``.

    * ``completeness``: the fraction of rows in which ``column`` is not null;
    * ``uniqueness``: the fraction of rows whose value of ``column`` occurs exactly once;
    * ``row_count``: the number of rows.
    """

    kind: str
    column: str = "*"
    threshold: float = 1.0
    maximum: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(
                f"Unknown rule {self.kind!r}; use one of {', '.join(_KINDS)}."
            )
        if (self.kind == "row_count") != (self.column == "*"):
            raise ValueError(
                "Name a column for completeness and uniqueness, and none for row_count."
            )

    def outcome(self, observed: Column) -> Column:
        observed = observed.cast("double")
        passed = (
            observed >= self.threshold
            if self.maximum is None
            else observed.between(self.threshold, self.maximum)
        )
        return record(
            rule=self.kind,
            column_name=self.column,
            observed=observed,
            threshold=float(self.threshold),
            passed=coalesce(passed, lit(False)),
        )


def evaluate(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Evaluate the rules and return one result row per rule. On an empty table, ratios are null and fail.

    All rules except uniqueness are computed in a single pass without shuffling the input rows.
    """
    if not rules:
        raise ValueError("The rule set is empty.")
    results, single_pass_outcomes = [], []
    for rule in rules:
        if rule.kind == "uniqueness":
            value_counts = df.groupBy(col(rule.column).alias("value")).count()
            unique_ratio = safe_divide(count_if(col("count") == 1), F.sum("count"))
            results.append(
                value_counts.agg(array(rule.outcome(unique_ratio)).alias("outcomes"))
            )
        elif rule.kind == "completeness":
            single_pass_outcomes.append(
                rule.outcome(safe_divide(count(rule.column), count("*")))
            )
        else:
            single_pass_outcomes.append(rule.outcome(count("*")))
    if single_pass_outcomes:
        results.append(df.agg(array(*single_pass_outcomes).alias("outcomes")))
    return union_all(results).select(inline("outcomes"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact null and distinct counts, minimum, maximum and mode of every column.

    Each column is scanned separately, so ``df`` should be a stored table.
    """
    return union_all(_profile_column(df, name, dtype) for name, dtype in df.dtypes)


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    def to_string(value: Column) -> Column:
        return (
            date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            if dtype == "timestamp"
            else value.cast("string")
        )

    is_not_null = col("value").isNotNull()
    most_frequent = F.min(
        when(is_not_null, struct((-col("count")).alias("negated_count"), "value"))
    )
    return (
        df.groupBy(col(name).alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            coalesce_zero(F.sum("count")).alias("row_count"),
            coalesce_zero(F.sum(when(~is_not_null, col("count")))).alias("null_count"),
            count("value").alias("distinct_count"),
            to_string(F.min("value")).alias("min_value"),
            to_string(F.max("value")).alias("max_value"),
            to_string(most_frequent["value"]).alias("top_value"),
            coalesce_zero(-most_frequent["negated_count"]).alias("top_count"),
        )
    )


def find_mismatches(
    replica: DataFrame, source: DataFrame, layout: FeedLayout
) -> DataFrame:
    """Return the keys for which ``replica`` differs from ``source``, whose keys must be unique.

    The result has the replica's row count in ``rows``, the structs ``copied`` (replica) and ``live`` (source), and a
    ``finding``: the first of ``missing``, ``not_live``, ``other_version`` and ``repeated`` that applies. For duplicate
    keys in the replica, the maximum attribute struct is compared.
    """
    values = struct(*layout.attributes)
    replica_by_key = replica.groupBy(layout.key).agg(
        count("*").alias("rows"), F.max(values).alias("copied")
    )
    finding = (
        when(col("copied").isNull(), "missing")
        .when(col("live").isNull(), "not_live")
        .when(col("copied") != col("live"), "other_version")
        .when(col("rows") > 1, "repeated")
    )
    return (
        replica_by_key.join(
            source.select(layout.key, values.alias("live")), layout.key, "full_outer"
        )
        .withColumns({"finding": finding, "rows": coalesce_zero("rows")})
        .filter(col("finding").isNotNull())
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the child rows whose foreign ``key`` is null and those with no matching parent."""
    is_orphan = col(key).isNotNull() & (col("parents") == 0)
    tagged_keys = [
        child_df.select(key, lit(1).alias("child")),
        parent_df.select(key, lit(1).alias("parent")),
    ]
    return (
        union_all(tagged_keys)
        .groupBy(key)
        .agg(count("child").alias("children"), count("parent").alias("parents"))
        .agg(
            coalesce_zero(F.sum("children")).alias("child_rows"),
            coalesce_zero(F.sum(when(col(key).isNull(), col("children")))).alias(
                "null_rows"
            ),
            coalesce_zero(F.sum(when(is_orphan, col("children")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
