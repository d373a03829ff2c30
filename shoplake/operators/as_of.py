"""Point-in-time queries over versions valid from ``effective_date`` (inclusive) to ``expiration_date`` (exclusive)."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from shoplake.operators.joins import union_all
from shoplake.operators.timeline import Timeline
from shoplake.scratch import materialize


def _valid_at(timestamp: Column, start: Column, end: Column) -> Column:
    return (start <= timestamp) & (end.isNull() | (end > timestamp))


def versions_at(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return one row per version and timestamp at which it is valid, with that timestamp in ``as_of``."""
    candidates = array(*(lit(ts) for ts in sorted(set(timestamps)))).cast(
        "array<timestamp>"
    )
    valid_times = F.filter(
        candidates,
        lambda ts: _valid_at(ts, col("effective_date"), col("expiration_date")),
    )
    return versions.select(explode(valid_times).alias("as_of"), "*")


def day_end_spans(versions: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Add ``from_day`` and ``to_day``, bounding the days in the given range on which a version is valid at end of day.

    Versions with no such day are dropped. Aggregate by span before calling :func:`explode_days`: the number of
    distinct spans is bounded by the number of date pairs, regardless of the number of versions.
    """
    spans = versions.withColumns(
        {
            "from_day": greatest(to_date("effective_date"), lit(first_day)),
            "to_day": least(date_sub(to_date("expiration_date"), 1), lit(last_day)),
        }
    )
    return spans.filter(col("from_day") <= col("to_day"))


def explode_days(spans: DataFrame, day_col: str) -> DataFrame:
    """Explode each span into one row per day, with the date in ``day_col``."""
    return spans.withColumn(day_col, explode(sequence("from_day", "to_day"))).drop(
        "from_day", "to_day"
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add ``values`` to each fact from the version of its key valid at ``time_col``, or nulls if there is none.

    The versions of a key must not overlap. A range join would compare every fact with every version of the same key.
    Instead, both are unioned into one timeline and the latest version is forward-filled onto each fact, at the cost
    of a single sort.
    """
    start = col("effective_date")
    end = col("expiration_date")
    version_rows = versions.filter(
        col(key).isNotNull() & _valid_at(start, start, end)
    ).select(
        key,
        start.alias("_time"),
        lit(False).alias("_is_fact"),
        struct(
            end.alias("_end"), *(value.alias(name) for name, value in values.items())
        ).alias("_version"),
    )
    fact_rows = facts.withColumns({"_time": col(time_col), "_is_fact": lit(True)})

    timeline = Timeline(key, ("_time", "_is_fact"))
    merged = timeline.annotate(
        materialize(union_all([fact_rows, version_rows])),
        before={"_version": col("_version")},
    )
    is_valid = col("_version._end").isNull() | (col("_version._end") > col(time_col))
    return merged.filter("_is_fact").select(
        *facts.columns,
        *(when(is_valid, col("_version")[name]).alias(name) for name in values)
    )
