"""Time parameters and time-valued column expressions.

Every time-dependent job takes an explicit evaluation time ``as_of``.  Window
cut-offs are computed on the driver as plain timestamps and enter the plan as
literals, so Catalyst folds them and pushes the comparison into the Parquet
scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

MICROS_PER_DAY = 86_400_000_000


def as_utc(value) -> datetime:
    """Normalise a datetime, date or ISO string to an aware UTC datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(as_utc(value))


def cutoff(as_of, days: float = 0, hours: float = 0, minutes: float = 0) -> datetime:
    """``as_of`` minus a look-back, as a UTC datetime; a longer one than the calendar goes back to its start."""
    try:
        return as_utc(as_of) - timedelta(days=days, hours=hours, minutes=minutes)
    except OverflowError:
        return datetime(1, 1, 2, tzinfo=UTC)


def since(col: str | Column, start) -> Column:
    """Inclusive lower bound with no upper bound: ``col >= start``."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_lit(start)


def utc_day(col: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def boundaries_crossed(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to the unit first, so 00:00:59 to 00:01:00 is
    one minute, as a calendar-style date difference counts it.
    """
    trunc_unit = {"SECOND": "second", "MINUTE": "minute", "HOUR": "hour"}[unit]
    return F.timestamp_diff(unit, F.date_trunc(trunc_unit, start),
                            F.date_trunc(trunc_unit, end))


def seconds_text(col: str | Column, offset: str = "") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, with ``.ffffff`` when the second has a fraction."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.date_trunc("second", c) == c
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        whole, F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(offset))
    ).otherwise(F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(offset)))


def stamp_text(value) -> str:
    """Compact UTC stamp used in archive and export names: ``yyyyMMddTHHmmssZ``."""
    return as_utc(value).strftime("%Y%m%dT%H%M%SZ")


def key_text(value) -> str:
    """A UTC stamp with microseconds, which tells apart two runs in one second."""
    return as_utc(value).strftime("%Y%m%dT%H%M%S.%fZ")


def stamp_col(col: str | Column) -> Column:
    """Column form of :func:`stamp_text`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd'T'HHmmss'Z'")


def parse_stamp(text: Column) -> Column:
    """Inverse of :func:`stamp_col`: a UTC timestamp from ``yyyyMMddTHHmmssZ``."""
    return F.to_timestamp(text, "yyyyMMdd'T'HHmmssX")


def grid(start, end, step: timedelta) -> list[datetime]:
    """Evaluation times from ``start`` to ``end`` inclusive, every ``step``."""
    t, stop, out = as_utc(start), as_utc(end), []
    while t <= stop:
        out.append(t)
        t += step
    return out
