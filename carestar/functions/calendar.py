"""Zone-free calendar arithmetic on wall-clock (TIMESTAMP_NTZ) values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal from text such as ``'2001-01-01 00:00'``."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(c) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def date_key(c) -> Column:
    """``yyyyMMdd`` as an integer, e.g. 2008-01-31 -> 20080131."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def boundary_diff(unit: str, a, b) -> Column:
    """Number of ``unit`` boundaries crossed from ``a`` to ``b``.

    This is ``b`` truncated to the unit minus ``a`` truncated to the unit, in
    units, so 10:59 -> 11:01 is one hour.  It is computed from the calendar
    fields, so no time zone is involved.
    """
    a, b = _col(a), _col(b)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    unit = unit.lower()
    if unit == "day":
        return days
    hours = days * 24 + (F.hour(b) - F.hour(a))
    if unit == "hour":
        return hours
    if unit == "minute":
        return hours * 60 + (F.minute(b) - F.minute(a))
    raise ValueError(f"unsupported unit {unit!r}")


def elapsed_minutes(a, b) -> Column:
    """Elapsed minutes from ``a`` to ``b`` as a fraction (negative if b < a)."""
    return F.timestamp_diff("MICROSECOND", _col(a), _col(b)) / F.lit(60_000_000.0)


def elapsed_hours(a, b) -> Column:
    """Elapsed hours from ``a`` to ``b`` as a fraction."""
    return F.timestamp_diff("MICROSECOND", _col(a), _col(b)) / F.lit(3_600_000_000.0)


def trunc_hour(c) -> Column:
    """The start of the clock hour of a wall-clock timestamp."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
