"""Top-N selection and ranking without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, struct

from shoplake.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark pushes the row number filter below the shuffle as a per-task limit, so each task shuffles at most
    ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1. The unpartitioned window only processes those rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``below`` (the sum of ``count`` over a group's preceding rows) and the group ``total`` to a frequency table.

    The rows are range-partitioned evenly. Each partition computes its own running sum, which is then offset by the
    preceding partitions, so a group of any size, even the whole table, is distributed across tasks.
    """
    repartitioned = counts.repartitionByRange(*keys, *order_by)
    with_range = materialize(
        repartitioned.withColumn(
            "_range", struct(*keys, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(col("_range")[key] for key in keys))
    range_offsets = (
        with_range.groupBy("_range")
        .agg(F.sum("count").alias("count"))
        .select(
            "_range",
            (
                F.sum("count").over(group_window.orderBy("_range._number"))
                - col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_range.withColumn(
            "below", F.sum("count").over(running_window) - col("count")
        )
        .join(range_offsets, "_range")
        .withColumn("below", col("below") + col("_before"))
        .drop("_range", "_before")
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values. Spark's built-in would collect a group in one task."""
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    is_middle = (2 * col("below") <= col("total")) & (
        2 * (col("below") + col("count")) >= col("total")
    )
    return (
        add_cumulative_counts(counts, keys, [column])
        .filter(is_middle)
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )
