"""Watermarks: rows past a stored mark, affected history and reload windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delta(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows strictly past the watermark (all rows when it is None).  NULLs in
    the watermark column never qualify once a watermark exists."""
    if watermark is None:
        return df
    return df.where(F.col(column) > F.lit(watermark))


def next_watermark(df: DataFrame, column: str, current):
    """The largest value of ``column`` in ``df``, or ``current`` if empty."""
    value = df.agg(F.max(column).alias("m")).collect()[0]["m"]
    if value is None:
        return current
    if current is None:
        return value
    return max(value, current)


def affected_history(df: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of an entity that has a changed row, so windows over the
    entity see its full history."""
    return df.join(changed.select(*keys).distinct(), keys, "left_semi")


def reload_window(last_date: dt.date | None, as_of: dt.date, lookback: int = 2) -> tuple[dt.date, dt.date]:
    """The nightly reload range: ``lookback`` days before the last loaded day
    (1900-01-01 on the first run) up to the day before ``as_of``."""
    lo = dt.date(1900, 1, 1) if last_date is None else last_date - dt.timedelta(days=lookback)
    return lo, as_of - dt.timedelta(days=1)
