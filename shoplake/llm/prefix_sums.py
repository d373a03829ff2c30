"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shoplake.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    **sums: Column
) -> DataFrame:
    """Add a column per named expression with its sum over the group's preceding rows. Null keys form their own group.

    Rows are range-partitioned evenly, splitting ties if needed. Each partition is summed independently and offset by
    the totals of the preceding partitions, so a task handles one range of a group or one total per range rather than
    the whole group. If the ordering has ties, ``df`` must be read directly from files so that a retried task breaks
    them the same way.
    """
    with_tiebreaker = df.withColumn("_tie", monotonically_increasing_id())
    segment_key = struct(*group_keys, spark_partition_id().alias("_range"))
    partitioned = materialize(
        with_tiebreaker.repartitionByRange(*group_keys, *order_by, "_tie").withColumn(
            "_stretch", segment_key
        )
    )

    def sum_preceding(window: Window, value: Column | str) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    group_window = Window.partitionBy(
        *(col("_stretch")[key] for key in group_keys)
    ).orderBy("_stretch._range")
    segment_offsets = (
        partitioned.groupBy("_stretch")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_stretch",
            struct(
                *(sum_preceding(group_window, name).alias(name) for name in sums)
            ).alias("_shift"),
        )
    )
    segment_window = Window.partitionBy("_stretch").orderBy(*order_by, "_tie")
    return (
        partitioned.withColumns(
            {name: sum_preceding(segment_window, value) for name, value in sums.items()}
        )
        .join(segment_offsets, "_stretch")
        .withColumns({name: col(name) + col("_shift")[name] for name in sums})
        .drop("_stretch", "_shift", "_tie")
    )
