"""Small hand-built source tables for tests."""

import datetime as dt

from carestar.sources.schemas import SOURCES


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, table, rows):
    """A source table from dicts; absent columns are NULL."""
    cols = SOURCES[table].columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SOURCES[table].ddl)
