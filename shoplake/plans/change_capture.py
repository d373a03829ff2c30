"""Change data capture without access to the database log: diff two snapshots and write the result as change files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import RELOAD_TIME
from shoplake.layouts import USERS, FeedLayout
from shoplake.operators.feed import snapshot_diff
from shoplake.scratch import materialize, scratch_folder
from shoplake.sinks.change_files import write_changes
from shoplake.sources.raw_zone import RawZone


def capture_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    layout: FeedLayout,
    folder: str,
    file_time: datetime,
) -> DataFrame:
    """Write the changes from ``old_df`` to ``new_df`` to ``folder``, named after ``file_time``, and return them."""
    changes = materialize(snapshot_diff(old_df, new_df, layout))
    write_changes(changes, layout, folder, file_time)
    return changes


def users_change_capture(
    spark: SparkSession, raw_dir: str, file_time: datetime = RELOAD_TIME
) -> DataFrame:
    """Return the inserts, updates and deletes between the first and second full loads of users.

    Users are compared as raw strings, and unchanged users are omitted. The rows are also written as a change
    file that the users job can read.
    """
    raw = RawZone(spark, raw_dir)
    folder = scratch_folder(spark, "changes")
    return capture_changes(
        raw.table("users_load"), raw.table("users_reload"), USERS, folder, file_time
    )
