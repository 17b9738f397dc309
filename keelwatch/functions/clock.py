"""Date and time arithmetic on UTC timestamps.

Spark's date functions and day intervals depend on the session time zone. These helpers use epoch
microseconds instead, so a job produces the same dates and windows wherever it runs.
"""

from calendar import monthrange
from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numbers import floor_divide

# Batch jobs never read the wall clock: each takes its reference time as `as_of`, which defaults to this timestamp.
DEFAULT_AS_OF = datetime(2025, 6, 30, 18, tzinfo=UTC)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_utc_date(instant: datetime) -> date:
    return instant.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def subtract_years(instant: datetime, years: int) -> datetime:
    """Subtract calendar years, clamping February 29 to February 28 in non-leap years."""
    year = instant.year - years
    return instant.replace(
        year=year, day=min(instant.day, monthrange(year, instant.month)[1])
    )


def add_interval(
    instant: Column | str, interval: timedelta, multiplier: Column | None = None
) -> Column:
    """Add `interval` to the timestamp, scaled by `multiplier` if given."""
    offset_micros = (
        to_micros(interval)
        if multiplier is None
        else multiplier.cast("long") * to_micros(interval)
    )
    return F.timestamp_micros(F.unix_micros(instant) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(HOUR)


def ceil_days_between(start: datetime, instant: Column | str) -> Column:
    """Return the days from `start` to `instant`, rounded up; zero or negative if `instant` isn't later."""
    return -floor_divide(
        to_micros(start - EPOCH) - F.unix_micros(instant), to_micros(DAY)
    )


def count_cutoffs_before(
    instant: Column | str, first_cutoff: datetime, days: int
) -> Column:
    """Count how many of the `days` daily cutoffs starting at `first_cutoff` are strictly before `instant`.

    This is also the zero-based index of the first cutoff at or after `instant`. Returns `days` if `instant` is null.
    """
    return F.greatest(
        F.least(ceil_days_between(first_cutoff, instant), F.lit(days)), F.lit(0)
    ).cast("int")


def window_start(instant: Column | str, window_duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))
    )


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(instant), to_micros(DAY)).cast("int")
    )


def falls_on(instant: str, days: Collection[date]) -> Column:
    """Check whether the UTC date is in `days`. The lower bound on the raw column lets scans skip older files."""
    if not days:
        return F.lit(False)
    return (F.col(instant) >= start_of_day(min(days))) & utc_date(instant).isin(*days)


def local_date(instant: Column | str, time_zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(instant, time_zone))


def trailing_dates(end_date: date, days: int) -> Column:
    """Return an array of `days` consecutive dates ending on `end_date`, in ascending order."""
    return F.transform(
        F.sequence(F.lit(1 - days), F.lit(0)),
        lambda offset: F.date_add(F.lit(end_date), offset),
    )
