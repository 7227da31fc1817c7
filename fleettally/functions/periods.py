"""Time bucketing by step, hour, day and week.

Every period is a ``(start, end]`` interval identified by its end timestamp. Arithmetic uses epoch
microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_WEDNESDAY_ANCHOR = datetime(1970, 1, 7, tzinfo=UTC)

# A half-open time range: (start, end].
Span = tuple[datetime, datetime]


def micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return UTC midnight at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def timestamp_literal(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(value)))


def shift_timestamp(
    ts: Column | str, duration: timedelta, times: Column | int = 1
) -> Column:
    """Add ``duration * times`` to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(micros(duration)).cast("long") * times
    )


def in_time_range(ts: str, start: datetime, end: datetime) -> Column:
    """Check whether ``ts`` is in ``(start, end]``. Supports Parquet predicate pushdown."""
    return (F.col(ts) > timestamp_literal(start)) & (
        F.col(ts) <= timestamp_literal(end)
    )


def period_end(ts: Column | str, length: timedelta, origin: datetime = EPOCH) -> Column:
    """Round ``ts`` up to a period boundary, with periods of ``length`` aligned to ``origin``."""
    ts_micros = F.unix_micros(ts)
    remaining_micros = F.pmod(F.lit(micros(origin)) - ts_micros, F.lit(micros(length)))
    return F.timestamp_micros(ts_micros + remaining_micros)


def hour_end(ts: Column | str) -> Column:
    """Round ``ts`` up to the hour."""
    return period_end(ts, HOUR)


def day_end(ts: Column | str) -> Column:
    """Round ``ts`` up to UTC midnight."""
    return period_end(ts, DAY)


def week_end(ts: Column | str) -> Column:
    """Round ``ts`` up to the end of its reporting week, Wednesday 00:00 UTC."""
    return period_end(ts, WEEK, _WEDNESDAY_ANCHOR)


def in_period_tail(ts: str, length: timedelta, tail: timedelta) -> Column:
    """Check whether ``ts`` is less than ``tail`` from the end of its period."""
    return F.pmod(-F.unix_micros(ts), F.lit(micros(length))) < micros(tail)


def sliding_window_ends(hour: Column | str, range_hours: int) -> Column:
    """Return the end of each ``range_hours``-hour window, sliding hourly, containing ``hour``."""
    if range_hours < 1:
        raise ValueError(f"a range needs at least one hour, not {range_hours}")
    return F.array(
        *[shift_timestamp(hour, HOUR, offset) for offset in range(range_hours)]
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    epoch_days = F.floor(F.unix_seconds(ts) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date column to the timestamp of UTC midnight at the start of that date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * micros(DAY))
