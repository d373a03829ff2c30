"""Type 2 slowly changing dimensions: one row per version, valid from ``effective_date`` until ``expiration_date``.

Versions are timestamped in two ways. :func:`apply_batch` uses the time of the run that processed the changes.
:func:`build_history` replays the feed change by change and uses the timestamp of each change.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from shoplake.layouts import DELETE, INSERT, UPDATE, FeedLayout
from shoplake.operators.feed import (
    filter_valid_changes,
    feed_timeline,
    feed_position,
    parse_columns,
    with_previous,
)
from shoplake.operators.joins import join_null_safe, lookup, union_all
from shoplake.operators.merging import filter_matching_rows
from shoplake.operators.ranking import first_per_key


def _version(layout: FeedLayout, start: Column, end: Column) -> list[Column | str]:
    """Return the dimension's columns in order: strings, timestamps, then the validity columns."""
    return [
        *(name for name in layout.columns if name not in layout.times),
        *layout.times,
        start.alias("effective_date"),
        end.alias("expiration_date"),
        end.isNull().alias("is_current"),
    ]


def get_closing_changes(feed: DataFrame) -> DataFrame:
    """Return the updates and deletes in a batch, which close the current versions of their key."""
    return feed.filter(col("op").isin(UPDATE, DELETE))


def apply_batch(
    dimension: DataFrame | None,
    feed: DataFrame,
    layout: FeedLayout,
    run_time: datetime,
    tracked_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one batch to the dimension, as if all inserts came first, then updates, then deletes.

    Every insert adds a version. A key's updates close its current versions, and the last update adds a version. A
    delete closes them all. If ``tracked_cols`` is given, a key's updates are ignored when the last one leaves those
    columns unchanged. ``dimension`` is ``None`` for the first batch.
    """
    now = lit(run_time)
    feed = parse_columns(feed, layout)
    open_versions = feed.filter(col("op") == INSERT).select(
        *layout.columns, now.alias("effective_date")
    )
    if dimension is not None:
        open_versions = open_versions.unionByName(
            dimension.filter("is_current").select(*open_versions.columns)
        )

    changes_by_key = (
        get_closing_changes(feed)
        .groupBy(layout.key)
        .agg(
            max_by(
                struct(*layout.attributes), when(col("op") == UPDATE, feed_position())
            ).alias("last_update"),
            bool_or(col("op") == DELETE).alias("deleted"),
        )
    )
    if tracked_cols:
        changes_by_key = _skip_noop_updates(
            changes_by_key, open_versions, layout, tracked_cols
        )

    closed_keys = changes_by_key.select(layout.key, now.alias("closed_at"))
    version_dfs = [
        lookup(open_versions, closed_keys, layout.key).select(
            _version(layout, col("effective_date"), col("closed_at"))
        ),
        changes_by_key.filter(col("last_update").isNotNull())
        .select(layout.key, "last_update.*", "deleted")
        .select(_version(layout, now, when(col("deleted"), now))),
    ]
    if dimension is not None:
        version_dfs.append(dimension.filter(~col("is_current")))
    return union_all(version_dfs)


def _skip_noop_updates(
    changes_by_key: DataFrame,
    open_versions: DataFrame,
    layout: FeedLayout,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Discard updates whose tracked columns match an open version of the same key."""
    current_values = open_versions.select(
        layout.key, *tracked_cols, lit(True).alias("idle")
    ).distinct()
    incoming = changes_by_key.withColumns(
        {name: col("last_update")[name] for name in tracked_cols}
    )
    return (
        join_null_safe(incoming, current_values, [layout.key, *tracked_cols], "left")
        .withColumn("last_update", when(col("idle").isNull(), col("last_update")))
        .filter(col("deleted") | col("last_update").isNotNull())
        .select(*changes_by_key.columns)
    )


def find_merge_conflicts(
    feed: DataFrame, layout: FeedLayout, dimension: DataFrame | None = None
) -> DataFrame:
    """Return the keys that a batch inserts, updates or deletes more than once.

    A key is ``ambiguous`` if multiple source rows would match one current version, which a SQL ``MERGE`` rejects.
    """
    operations = filter_valid_changes(feed, layout).select(layout.key, "op")
    if dimension is not None:
        operations = union_all(
            [operations, dimension.filter("is_current").select(layout.key)]
        )
    inserts, updates, deletes, stored = map(
        col, ("insert_rows", "update_rows", "delete_rows", "stored_rows")
    )
    is_ambiguous = ((updates > 1) & (stored + inserts > 0)) | (
        (deletes > 1) & (stored + inserts + updates > 0)
    )
    return (
        operations.groupBy(layout.key)
        .agg(
            count_if(col("op") == INSERT).alias("insert_rows"),
            count_if(col("op") == UPDATE).alias("update_rows"),
            count_if(col("op") == DELETE).alias("delete_rows"),
            count_if(col("op").isNull()).alias("stored_rows"),
        )
        .filter(greatest(inserts, updates, deletes) > 1)
        .select(layout.key, inserts, updates, deletes, is_ambiguous.alias("ambiguous"))
    )


def build_history(
    feed: DataFrame, layout: FeedLayout, tracked_cols: Sequence[str] | None = None
) -> DataFrame:
    """Build one version per insert or update, valid until the key's next change and numbered in ``version_no``.

    If ``tracked_cols`` is given, a change to an existing key creates a version only if it alters one of those columns.
    """
    changes = parse_columns(filter_valid_changes(feed, layout), layout)
    if tracked_cols:
        has_changed = (col("op") == DELETE) | ~col("previous").eqNullSafe(
            struct(*tracked_cols)
        )
        changes = (
            with_previous(changes, layout, tracked_cols)
            .filter(has_changed)
            .drop("previous")
        )
    return _build_version_intervals(_with_version_count(changes), layout, census=feed)


def extend_history(
    history: DataFrame, feed: DataFrame, layout: FeedLayout
) -> DataFrame:
    """Return the versions closed or added by newer, typed feed rows; upsert them by key and ``version_no``.

    The latest stored version of each changed key is prepended to the changes to represent its earlier history.
    """
    changes = filter_valid_changes(feed, layout)
    latest_versions = first_per_key(
        filter_matching_rows(history, changes, [layout.key]),
        [layout.key],
        [desc("version_no")],
    ).select(
        when(col("is_current"), INSERT).otherwise(DELETE).alias("op"),
        *layout.columns,
        col("effective_date").alias("changed_at"),
        col("version_no").alias("versions"),
    )
    return _build_version_intervals(
        union_all([_with_version_count(changes), latest_versions]), layout, census=feed
    )


def _with_version_count(changes: DataFrame) -> DataFrame:
    return changes.withColumn("versions", (col("op") != DELETE).cast("bigint"))


def _build_version_intervals(
    changes: DataFrame, layout: FeedLayout, census: DataFrame
) -> DataFrame:
    """Close each version at its key's next change; a delete closes the previous version without adding one."""
    intervals = feed_timeline(layout).annotate(
        changes,
        after={"ended_at": col("changed_at")},
        totals={"version_no": col("versions")},
        census=census,
    )
    return intervals.filter(col("op") != DELETE).select(
        *_version(layout, col("changed_at"), col("ended_at")), "version_no"
    )
