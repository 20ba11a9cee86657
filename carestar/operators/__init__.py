"""Reusable warehouse operators: storage, merges, keys, watermarks, checks."""

from carestar.operators.store import Warehouse
from carestar.operators.keys import (
    assign_keys, distinct_rows, first_per_key, latest_per_key, lookup_key, max_key, with_unknown,
)
from carestar.operators.merge import changes, insert_new, replace_range, scd2, update_from, upsert
from carestar.operators.incremental import affected_history, delta, next_watermark, reload_window

__all__ = [
    "Warehouse", "assign_keys", "distinct_rows", "first_per_key", "latest_per_key", "lookup_key", "max_key",
    "with_unknown", "changes", "insert_new", "replace_range", "scd2", "update_from", "upsert", "affected_history",
    "delta", "next_watermark", "reload_window",
]
