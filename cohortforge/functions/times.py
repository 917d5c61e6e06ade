"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, minute

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25


def wall_clock(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded toward negative infinity."""
    duration = end - start
    truncated_seconds = duration.cast("bigint")
    return truncated_seconds - (
        duration < truncated_seconds.cast("interval second")
    ).cast("bigint")


def clock_interval_end(moment: Column, minutes: int) -> Column:
    """Return the exclusive end of the clock-aligned window of length ``minutes`` that contains ``moment``."""
    minute_of_day = hour(moment) * 60 + minute(moment)
    end_minute = minute_of_day - minute_of_day % minutes + minutes
    return moment.cast("date").cast("timestamp_ntz") + end_minute.cast(
        "interval minute"
    )
