"""Skew-aware lag, lead and running sums over the ordered rows of each key.

A window partitioned by the key alone sorts a hot key in a single task. Here the rows of hot keys are range-partitioned
into evenly sized segments, regardless of their distribution over time, and one summary row per segment carries values
across segment boundaries. All other keys use a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shoplake.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from shoplake.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and sorted by ``order``. Null is a valid key, and nulls sort first."""

    key: str
    order: Sequence[str]

    def annotate(
        self,
        df: DataFrame,
        *,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Add one window column for each named expression.

        ``before`` gives the key's previous non-null value (lag) and ``after`` its next one (lead); wrap a value in a
        struct to get the adjacent row's value even if it is null. ``totals`` gives the running sum of a non-null
        number, including the current row. Hot keys are detected in ``census``, which defaults to ``df``; pass
        the stored table that ``df`` derives from if that is cheaper to read.
        """
        before, after, totals = before or {}, after or {}, totals or {}

        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return {
                **{
                    name: expr(f"lag(`{name}`) IGNORE NULLS").over(window)
                    for name in before
                },
                **{
                    name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                    for name in after
                },
                **{name: F.sum(name).over(running_window) for name in totals},
            }

        values_df = df.withColumns({**before, **after, **totals})
        per_key_exprs = build_window_exprs(
            Window.partitionBy(self.key).orderBy(*self.order)
        )
        columns = [
            *(name for name in df.columns if name not in per_key_exprs),
            *per_key_exprs,
        ]
        if not (hot_keys := HotKeys(df if census is None else census, self.key)):
            return values_df.withColumns(per_key_exprs).select(*columns)

        marked_df = hot_keys.mark(values_df)
        sort_cols = [*self.order, "_tie"]
        hot_df = materialize(
            marked_df.filter(isnotnull(SALT_BUCKETS_COLUMN)).withColumn(
                "_tie", monotonically_increasing_id()
            )
        )
        segment_id = struct(
            col(self.key).alias("key"), spark_partition_id().alias("number")
        )
        segmented_df = materialize(
            hot_df.repartitionByRange(self.key, *sort_cols).withColumn(
                "_stretch", segment_id
            )
        )

        def sort_key_if_not_null(name: str) -> Column:
            return when(col(name).isNotNull(), struct(*sort_cols))

        summary_df = segmented_df.groupBy("_stretch").agg(
            *(max_by(name, sort_key_if_not_null(name)).alias(name) for name in before),
            *(min_by(name, sort_key_if_not_null(name)).alias(name) for name in after),
            *(F.sum(name).alias(name) for name in totals),
        )
        carry_exprs = build_window_exprs(
            Window.partitionBy("_stretch.key").orderBy("_stretch.number")
        )
        carry_exprs.update({name: carry_exprs[name] - col(name) for name in totals})
        carry_df = summary_df.select(
            "_stretch",
            *(carry_exprs[name].alias(f"_carried_{name}") for name in carry_exprs),
        )
        merged_exprs = {
            name: coalesce(name, f"_carried_{name}") for name in (*before, *after)
        }
        merged_exprs |= {name: col(name) + col(f"_carried_{name}") for name in totals}

        partial_df = segmented_df.withColumns(
            build_window_exprs(Window.partitionBy("_stretch").orderBy(*sort_cols))
        )
        cold_df = marked_df.filter(isnull(SALT_BUCKETS_COLUMN)).withColumns(
            per_key_exprs
        )
        return cold_df.select(*columns).union(
            partial_df.join(carry_df, "_stretch")
            .withColumns(merged_exprs)
            .select(*columns)
        )
