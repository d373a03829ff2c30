"""Write CDC records in the CSV format that the jobs ingest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from shoplake.layouts import FeedLayout
from shoplake.sources.change_files import CSV_DIALECT

# These files are not splittable, so limit each to a size suitable for a single task.
_RECORDS_PER_FILE = 500_000


def write_changes(
    changes: DataFrame, layout: FeedLayout, folder: str, file_time: datetime
) -> str:
    """Write ``op`` and the layout's columns to ``<folder>/<yyyyMMdd-HHmmssSSS>.csv`` and return that path.

    The path is a folder of part files, which allows parallel writes and reads. The part files are unordered, so
    ``changes`` must be unique by key. The format does not distinguish empty strings from nulls.
    """
    timestamp = file_time.astimezone(UTC).strftime("%Y%m%d-%H%M%S%f")[:-3]
    path = f"{folder.rstrip('/')}/{timestamp}.csv"
    writer = changes.select("op", *layout.columns).write.options(
        **CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path
