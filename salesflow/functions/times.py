"""Run timestamp and calendar helpers, all independent of the session and system time zones."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc

# Scheduled time of day for the weekly job, in UTC.
RUN_TIME_OF_DAY = time(12, 45)


def scheduled_time(run_date: date) -> datetime:
    """Return the scheduled timestamp of the weekly run on ``run_date``."""
    return datetime.combine(run_date, RUN_TIME_OF_DAY)


def normalize_run_time(run_time: datetime | None = None) -> datetime:
    """Normalize a timestamp (default: now) to the form that identifies a run: naive UTC, truncated to seconds."""
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(UTC)
    return run_time.replace(microsecond=0, tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit(timestamp)`` would convert through the local time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_seconds(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to whole seconds.

    ``date_trunc`` converts to the session time zone and back, which shifts timestamps in a DST gap.
    """
    origin = timestamp_ntz_literal(datetime.min)
    return origin + (col(timestamp_col) - origin).cast("long").cast("interval second")


def week_start(date_col: str | Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
