"""Late-data filtering for stateful jobs, with a watermark that never drops an on-time row.

Lateness is measured against each row's own arrival time, not the watermark. The result is therefore independent of
micro-batch boundaries, and a producer whose clock is years ahead cannot advance the watermark past all other data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoplake.operators.events import CLOCK_TOLERANCE

MAX_DELAY = timedelta(hours=2)

# The maximum event time seen is at most CLOCK_TOLERANCE after the latest arrival, and the event time of a future row
# is at most MAX_DELAY before it. The extra second covers rows exactly on that boundary, which Spark treats as late.
_WATERMARK_DELAY = MAX_DELAY + CLOCK_TOLERANCE + timedelta(seconds=1)


def is_on_time(time_column: str, arrival_column: str) -> Column:
    return (
        col(time_column)
        .between(col(arrival_column) - MAX_DELAY, col(arrival_column) + CLOCK_TOLERANCE)
        .eqNullSafe(True)
    )


def deduplicate_on_time_rows(
    stream: DataFrame, time_column: str, arrival_column: str, *columns: str
) -> DataFrame:
    """Return the distinct values of ``time_column`` and ``columns`` in on-time rows, watermarked on ``time_column``."""
    on_time_rows = stream.filter(is_on_time(time_column, arrival_column)).select(
        time_column, *columns
    )
    return on_time_rows.withWatermark(
        time_column, f"{_WATERMARK_DELAY.total_seconds():.0f} seconds"
    ).dropDuplicates()
