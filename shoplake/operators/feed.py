"""Change data capture (CDC) feeds: a full load followed by inserts, updates and deletes.

A feed has ``op``, its layout's columns as strings, and these metadata columns:

* ``source_file``: the file the row came from;
* ``file_time`` and ``row_no``: the row's position in the feed. Full-load rows have a null ``file_time`` and sort first;
* ``changed_at``: when the row took effect, which is ``file_time`` or the time of the full load.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from shoplake.functions.parsing import parse_amount, parse_time
from shoplake.layouts import DELETE, INSERT, OPS, UPDATE, FeedLayout
from shoplake.operators.merging import DELETED, drop_deleted
from shoplake.operators.ranking import first_per_key
from shoplake.operators.timeline import Timeline

FEED_ORDER = ("file_time", "row_no")


def load_rows(
    full_load: DataFrame, layout: FeedLayout, load_time: datetime
) -> DataFrame:
    """Convert a full load into the initial inserts of a feed."""
    return full_load.select(
        lit(INSERT).alias("op"),
        *layout.columns,
        lit(f"{layout.name}/LOAD").alias("source_file"),
        lit(None).cast("timestamp").alias("file_time"),
        lit(None).cast("bigint").alias("row_no"),
        lit(load_time).alias("changed_at"),
    )


def change_rows(changes: DataFrame, layout: FeedLayout) -> DataFrame:
    """Convert CDC records into feed rows, treating each distinct ``file_time`` as one source file."""
    return changes.select(
        "op",
        *layout.columns,
        concat(lit(f"{layout.name}/"), col("file_time").cast("string")).alias(
            "source_file"
        ),
        *FEED_ORDER,
        col("file_time").alias("changed_at"),
    )


def is_load() -> Column:
    return col("file_time").isNull()


def arrived_before(cutoff: datetime) -> Column:
    """Return whether a row is from the full load or from a change file before ``cutoff``."""
    return is_load() | (col("file_time") < cutoff)


def feed_position() -> Column:
    """Return a single sort key for feed order."""
    return struct(*FEED_ORDER)


def newest_first() -> list[Column]:
    return [desc_nulls_last(name) for name in FEED_ORDER]


def filter_valid_changes(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Keep the rows with a non-null key and a known operation."""
    return feed.filter(col("op").isin(*OPS) & col(layout.key).isNotNull())


def parse_columns(df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Parse the layout's timestamp and amount columns."""
    return df.withColumns(
        {
            **{name: parse_time(name) for name in layout.times},
            **{name: parse_amount(name) for name in layout.amounts},
        }
    )


def net_changes(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return the latest valid change per key, with typed layout columns, ``changed_at`` and the ``DELETED`` flag."""
    latest = first_per_key(
        parse_columns(filter_valid_changes(feed, layout), layout),
        [layout.key],
        newest_first(),
    )
    return latest.select(
        *layout.columns, "changed_at", (col("op") == DELETE).alias(DELETED)
    )


def current_snapshot(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return the table state after applying all changes, with typed layout columns and ``changed_at``."""
    return drop_deleted(net_changes(feed, layout))


def feed_timeline(layout: FeedLayout) -> Timeline:
    """Return a timeline that sorts each key's rows in feed order."""
    return Timeline(layout.key, FEED_ORDER)


def with_previous(
    feed: DataFrame, layout: FeedLayout, columns: Sequence[str]
) -> DataFrame:
    """Return valid changes with ``previous``, a before-image struct of ``columns``; null if the key did not exist."""
    changes = feed_timeline(layout).annotate(
        filter_valid_changes(feed, layout), before={"previous": struct("op", *columns)}
    )
    return changes.withColumn(
        "previous", when(col("previous.op") != DELETE, col("previous").dropFields("op"))
    )


def snapshot_diff(old: DataFrame, new: DataFrame, layout: FeedLayout) -> DataFrame:
    """Compute the changes between two snapshots. Deletes carry the old values; inserts and updates carry the new."""
    snapshots = [
        df.select(layout.key, struct(*layout.attributes).alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    op = (
        when(col("old").isNull(), INSERT)
        .when(col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return (
        snapshots[0]
        .join(snapshots[1], layout.key, "full_outer")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(op.alias("op"), layout.key, coalesce("new", "old").alias("row"))
        .select("op", layout.key, "row.*")
    )
