"""Default dates and timestamps for jobs and reports."""

from datetime import UTC, date, datetime


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime. Input without a time zone is treated as UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


LOAD_TIME = utc("2026-02-01")
"""When the full loads were taken and CDC began."""

MONTH_ENDS = (utc("2026-03-01"), utc("2026-04-01"))
"""The boundaries at which an incremental job splits its input into batches."""

LAST_MONTH_END = MONTH_ENDS[-1]
"""The latest closed month end: the cut-off for restatements, purges and model training."""

REPLAY_CUTOFFS = (LAST_MONTH_END,)
"""The timestamps at which a stream replay is stopped and restarted."""

RUN_TIME = utc("2026-05-01")
"""When the batch jobs run."""

RELOAD_TIME = utc("2026-05-08")
"""When the second full load of users was taken."""

FIRST_DAY = date(2026, 2, 1)
LAST_DAY = date(2026, 4, 30)
"""The first and last day of daily reports."""
