"""Helpers for time buckets, calendar periods and incremental batch boundaries."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    lit,
    pmod,
    to_date,
    trunc,
    unix_micros,
)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's bucket of size ``width``. Adjacent buckets differ by 1, even before 1970."""
    epoch_micros = unix_micros(time_col)
    width_micros = lit(micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def period_start(time_col: Column | str, period: str) -> Column:
    """Truncate ``time_col`` to the first day of its ``week`` (Monday) or ``month``."""
    return trunc(to_date(time_col), period)


def day_range(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_col)
    )


def increment_filters(time_col: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Return filters for the ``[start, end)`` ranges split at ascending ``cutoffs``; the outer two are unbounded."""
    conditions = []
    for start, end in pairwise([None, *cutoffs, None]):
        start_filter = lit(True) if start is None else col(time_col) >= start
        conditions.append(
            start_filter if end is None else start_filter & (col(time_col) < end)
        )
    return conditions
