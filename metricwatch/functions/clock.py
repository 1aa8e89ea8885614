"""Date and time helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# (position, length) of the year, month, day, hour and minute in an agent's yyyyMMddHHmm timestamp.
_AGENT_TIME_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))


def agent_time(text: Column) -> Column:
    """Parse twelve ASCII digits as a yyyyMMddHHmm timestamp, returning null if invalid."""
    parts = [
        F.substring(text, position, length).try_cast("int")
        for position, length in _AGENT_TIME_PARTS
    ]
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{12}\z"), F.try_make_timestamp_ntz(*parts, F.lit(0))
    )


def is_within_hours(time: Column, start_hour: int, end_hour: int) -> Column:
    """Check whether the hour of ``time`` is in ``[start_hour, end_hour)``. The range may cross midnight."""
    at_or_after_start = F.hour(time) >= start_hour
    before_end = F.hour(time) < end_hour
    return (
        at_or_after_start | before_end
        if start_hour > end_hour
        else at_or_after_start & before_end
    )


def quarter_of_day(time: Column) -> Column:
    """Return the six-hour bucket: 0 for hours 0-5, 1 for 6-11, 2 for 12-17 and 3 for 18-23."""
    return F.floor(F.hour(time) / 6).cast("int")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times that fall in a daylight saving gap."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal, allowing predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without the time zone that ``timestamp_diff`` would apply."""
    seconds = (time - start_of_day(date(1970, 1, 1))).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``epoch_micros``."""
    return duration // timedelta(microseconds=1)
