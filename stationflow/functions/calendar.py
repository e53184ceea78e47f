"""Local calendar features from UTC timestamps. Requires a UTC session time zone (``session.configure_session``)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName

NEW_YORK = "America/New_York"
SUNDAY, SATURDAY = 1, 7
HARMONICS = ("hour_sin_1", "hour_cos_1", "hour_sin_2", "hour_cos_2")


def local_date(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the calendar date in the given time zone."""
    return F.to_date(F.from_utc_timestamp(timestamp, tz))


def local_hour(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the hour of day (0 to 23) in the given time zone."""
    return F.hour(F.from_utc_timestamp(timestamp, tz))


def local_label(timestamp: ColumnOrName, tz: str) -> Column:
    """Format as local time, e.g. ``2025-11-02 01:00``. Not a unique key, since an hour repeats when DST ends."""
    return F.date_format(F.from_utc_timestamp(timestamp, tz), "yyyy-MM-dd HH:mm")


def is_weekend(timestamp: ColumnOrName, tz: str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday in the given time zone."""
    return F.dayofweek(F.from_utc_timestamp(timestamp, tz)).isin(SATURDAY, SUNDAY)


def daily_harmonics(timestamp: ColumnOrName, tz: str) -> dict[str, Column]:
    """Return the local hour, a weekend flag and the first two daily harmonics at one-second resolution."""
    local_ts = F.from_utc_timestamp(timestamp, tz)
    angle = F.pmod(F.unix_seconds(local_ts), F.lit(86400)) * (math.tau / 86400)
    fourier_terms = (F.sin(angle), F.cos(angle), F.sin(angle * 2), F.cos(angle * 2))
    return {
        "hour": F.hour(local_ts),
        "weekend": is_weekend(timestamp, tz).cast("double"),
        **dict(zip(HARMONICS, fourier_terms, strict=True)),
    }


def calendar_cycles(timestamp: ColumnOrName, tz: str) -> dict[str, Column]:
    """Return the local hour, weekday (1 is Sunday), weekend flag, and cyclical time-of-day and weekday encodings."""
    local_ts = F.from_utc_timestamp(timestamp, tz)
    hour = F.hour(local_ts)
    weekday = F.dayofweek(local_ts)
    day_angle = (hour * 60 + F.minute(local_ts)) * (math.tau / 1440)
    week_angle = (weekday - SUNDAY) * (math.tau / 7)
    return {
        "hour_local": hour,
        "dow_local": weekday,
        "is_weekend": is_weekend(timestamp, tz).cast("int"),
        "tod_sin": F.sin(day_angle),
        "tod_cos": F.cos(day_angle),
        "dow_sin": F.sin(week_angle),
        "dow_cos": F.cos(week_angle),
    }
