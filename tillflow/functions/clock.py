"""UTC date and timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column

SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime | date) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_epoch_ms(dt: datetime | date) -> int:
    return (as_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def from_epoch_ms(ms: int) -> datetime:
    return _EPOCH + timedelta(milliseconds=ms)


def timestamp_lit(dt: datetime | date) -> Column:
    """Build a timestamp literal that supports predicate pushdown when compared with a stored column."""
    return F.timestamp_micros(F.lit((as_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(ms) / (SECONDS_PER_DAY * 1000)).cast("int")
    )


def utc_date(timestamp: Column | str) -> Column:
    return epoch_ms_to_date(F.unix_millis(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_DAY * 1e6)


def explode_run_dates(
    event_date: Column | str, window_days: int, last_run_date: date
) -> Column:
    """Generate one row per run date, up to ``last_run_date``, whose rolling window includes ``event_date``."""
    run_dates = F.sequence(event_date, F.date_add(event_date, window_days - 1))
    return F.explode(
        F.filter(run_dates, lambda run_date: run_date <= F.lit(last_run_date))
    )
