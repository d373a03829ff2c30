"""Track the IDs a table has ingested, so duplicates are detected no matter how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, current_timestamp, lit

from shoplake.scratch import materialize
from shoplake.sinks.partitioning import Partitioning, get_bucket_count
from shoplake.sinks.table import Commit

SEEN_IDS = "seen_ids"
"""The table part that stores ingested IDs in one narrow column, bucketed and sorted by Spark."""

_ID = "seen_id"


def register_unseen_ids(commit: Commit, df: DataFrame, key: str) -> DataFrame:
    """Record unseen ``key`` values and return their rows. ``df`` must be unique by key; null counts as a key value.

    ``df`` is scanned several times, mostly for the key column only, so it should be file-backed.
    """
    # The prefix distinguishes IDs from null. A null-safe join would too, but could not use the bucketing.
    new_df = df.withColumn(_ID, coalesce(concat(lit("="), key), lit("")))
    if commit.has(SEEN_IDS):
        new_df = exclude_seen_ids(new_df, commit.read(SEEN_IDS), search_now=True)
    partitioning = Partitioning(
        {"seen_day": "to_date(seen_at)"},
        (_ID,),
        buckets=get_bucket_count(df.sparkSession),
    )
    commit.append(
        new_df.select(_ID, current_timestamp().alias("seen_at")), SEEN_IDS, partitioning
    )
    return new_df.drop(_ID)


def exclude_seen_ids(
    batch: DataFrame, seen_ids: DataFrame, *, search_now: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` whose ID is not in ``seen_ids``.

    The stored IDs are not shuffled: a small batch is broadcast, and a large one is shuffled to match their buckets.
    ``search_now`` scans them once and materializes the matches. If there are few, Spark can drop the duplicates
    without shuffling the batch.
    """
    duplicate_ids = seen_ids.join(batch, _ID, "left_semi").select(_ID)
    return batch.join(
        materialize(duplicate_ids) if search_now else duplicate_ids, _ID, "left_anti"
    )
