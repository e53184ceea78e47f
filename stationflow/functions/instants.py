"""Exact timestamp arithmetic. All operations use epoch microseconds and are independent of time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def from_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting timestamps directly would use the system time zone."""
    return EPOCH + value * MICROSECOND


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return whether the timestamp falls within the period."""
        return (column(timestamp) >= self.start) & (column(timestamp) < self.end)

    def tick_micros(self, step: timedelta) -> range:
        """Return the epoch-aligned multiples of ``step`` within the period, in epoch microseconds."""
        first_tick = micros(self.start) + -micros(self.start) % micros(step)
        return range(first_tick, micros(self.end), micros(step))

    def ticks(self, step: timedelta) -> Column:
        """Return the epoch-aligned multiples of ``step`` within the period, as an array of timestamps."""
        return time_steps(
            ceil_time(F.lit(self.start), step), F.lit(self.end - MICROSECOND), step
        )


def shift(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift the timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round the timestamp down to an epoch-aligned multiple of ``step``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round the timestamp up to an epoch-aligned multiple of ``step``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, F.lit(micros(step))))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = MINUTE) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in the given unit, without rounding."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros(unit)


def time_steps(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Return timestamps every ``step`` from ``start`` to ``end`` inclusive, or null if ``end < start``."""
    start, end = column(start), column(end)
    return F.when(start <= end, F.sequence(start, end, F.lit(step)))
