"""Text comparison rules of the source system: equality ignores case and
trailing spaces, pattern matches ignore case, and NULL may equal a sentinel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c, null_as: str | None = "") -> Column:
    """Comparison form of a string: lower case, trailing spaces removed, and
    NULL replaced by ``null_as`` (so NULL and '' compare equal by default)."""
    out = F.lower(F.rtrim(_col(c)))
    return out if null_as is None else F.coalesce(out, F.lit(null_as))


def same_text(a, b) -> Column:
    """Equality ignoring case and trailing spaces; NULL never matches."""
    return F.lower(F.rtrim(_col(a))) == F.lower(F.rtrim(_col(b)))


def contains_ci(c, fragment: str) -> Column:
    """Case-insensitive ``LIKE '%fragment%'``; false (not NULL) for NULL input."""
    return F.coalesce(_col(c).ilike(f"%{fragment}%"), F.lit(False))


def clean_trailing_cr(c) -> Column:
    """A code that ends in a carriage return loses every carriage return; a
    code with one only inside keeps it."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.regexp_replace(c, "\r", "")).otherwise(c)
