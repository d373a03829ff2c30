"""Track the feed files applied to a table in a ledger, making reruns and replays idempotent.

Comparing values is not enough, because a replayed old row looks like a change. The ledger is a table part, committed
atomically with the data. It records row ranges per file, so a file may be ingested across multiple batches.

To handle out-of-order files, the table also records the latest feed position of each key, including deleted keys.
These positions are append-only and are read only when a file arrives late.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from shoplake.joblog import log, collect_combined_metrics, aggregate_metrics
from shoplake.layouts import DELETE, INSERT, UPDATE, FeedLayout
from shoplake.operators.feed import filter_valid_changes, is_load, feed_position
from shoplake.operators.joins import lookup, union_all
from shoplake.operators.merging import filter_matching_rows
from shoplake.scratch import materialize
from shoplake.sinks.partitioning import partition_by_day
from shoplake.sinks.table import Commit, Table

LEDGER = "applied_files"


class LateFileError(ValueError):
    """A change arrived after a newer change for the same key, and the table cannot apply it out of order."""


def applied_files(table: Table) -> DataFrame | None:
    """Return the table's ledger, or ``None`` before its first run."""
    return table.read(LEDGER) if table.has(LEDGER) else None


def filter_unapplied(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the feed rows not yet recorded in the ledger."""
    applied_ranges = ledger.select(
        col("source_file").alias("applied_file"), "first_row", "last_row"
    )
    is_applied = (
        col("source_file") == col("applied_file")
    ) & _row_no_or_zero().between(col("first_row"), col("last_row"))
    return feed.join(applied_ranges, is_applied, "left_anti")


def register_new_rows(
    commit: Commit, feed: DataFrame, run_time: datetime | None = None
) -> list[DataFrame]:
    """Record the new rows of ``feed`` in the ledger and return them as ``[df]``, or ``[]`` if nothing is new."""
    return _register_batches(commit, [feed], run_time)[0]


def register_new_rows_in_order(
    commit: Commit,
    feeds: Mapping[FeedLayout, DataFrame],
    run_time: datetime | None = None,
    *,
    refuse: bool = False,
) -> list[DataFrame]:
    """Like :func:`register_new_rows` for each feed, but drop rows superseded by a newer applied change to their key.

    This makes a current-state table independent of file arrival order. Dropping those rows would leave gaps in a
    history table, so set ``refuse`` to raise ``LateFileError`` instead and leave the table unchanged.
    """
    batches, is_late = _register_batches(commit, list(feeds.values()), run_time)
    return [
        _drop_superseded(commit, batch, layout, is_late, refuse)
        for layout, batch in zip(feeds, batches)
    ]


def _drop_superseded(
    commit: Commit, batch: DataFrame, layout: FeedLayout, is_late: bool, refuse: bool
) -> DataFrame:
    part = f"{layout.name}_positions"
    if is_late and commit.has(part):
        batch = materialize(filter_valid_changes(batch, layout))
        applied_positions = (
            filter_matching_rows(commit.read(part), batch, [layout.key])
            .groupBy(layout.key)
            .agg(F.max("at").alias("at"))
        )
        joined_df = materialize(lookup(batch, applied_positions, layout.key))
        is_superseded = (feed_position() < col("at")).eqNullSafe(True)
        if refuse and (late_row := joined_df.filter(is_superseded).first()):
            raise LateFileError(
                f"{late_row.source_file} changes {late_row[layout.key]} too late for {commit.table.path}. "
                "Build the table anew from all files."
            )
        batch = joined_df.filter(~is_superseded).drop("at")
    latest_positions = (
        filter_valid_changes(batch, layout)
        .filter(~is_load())
        .groupBy(layout.key)
        .agg(F.max(feed_position()).alias("at"))
    )
    commit.append(
        latest_positions.withColumn("noted_at", current_timestamp()),
        part,
        partition_by_day("noted_day", "noted_at"),
    )
    return batch


def _register_batches(
    commit: Commit, feeds: Sequence[DataFrame], run_time: datetime | None
) -> tuple[list[DataFrame], bool]:
    batches, is_late = (
        _get_new_rows(feeds, commit) if commit.has(LEDGER) else (list(feeds), False)
    )
    if batches:
        commit.append(_build_ledger_entries(union_all(batches), run_time), LEDGER)
    return batches, is_late


def _get_new_rows(
    feeds: Sequence[DataFrame], commit: Commit
) -> tuple[list[DataFrame], bool]:
    """Return the unapplied rows of each feed, and whether any may precede an already applied row."""
    ledger = commit.read(LEDGER)
    batches = [filter_unapplied(feed, ledger) for feed in feeds]
    min_file_time = unix_micros(F.min("file_time"))
    metrics = collect_combined_metrics(
        aggregate_metrics(
            union_all(batches),
            rows=count("*"),
            load_rows=count_if(is_load()),
            start=min_file_time,
        ),
        aggregate_metrics(ledger, applied_until=unix_micros(F.max("file_time"))),
    )
    if not metrics["rows"]:
        return [], False
    if metrics["load_rows"]:
        return batches, True
    if metrics["applied_until"] is None or metrics["start"] > metrics["applied_until"]:
        # Common case: files arrived in order. A time filter selects the same rows without a join and prunes older files.
        return [
            feed.filter(col("file_time") >= timestamp_micros(lit(metrics["start"])))
            for feed in feeds
        ], False
    if metrics["start"] < metrics["applied_until"]:
        log.warning(
            "%s takes in a file that is older than one it has applied before",
            commit.table.path,
        )
    return batches, True


def _row_no_or_zero() -> Column:
    return coalesce("row_no", lit(0))


def _build_ledger_entries(batch: DataFrame, run_time: datetime | None) -> DataFrame:
    return batch.groupBy("source_file", "file_time").agg(
        F.min(_row_no_or_zero()).alias("first_row"),
        F.max(_row_no_or_zero()).alias("last_row"),
        count("*").alias("row_count"),
        count_if(col("op") == INSERT).alias("inserts"),
        count_if(col("op") == UPDATE).alias("updates"),
        count_if(col("op") == DELETE).alias("deletes"),
        (current_timestamp() if run_time is None else lit(run_time)).alias(
            "applied_at"
        ),
    )
