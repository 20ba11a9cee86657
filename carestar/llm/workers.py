"""What a Python worker keeps from one partition to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object for ``key``, made once per worker.

    A worker keeps the last one only, of whatever kind: vocabularies and automata are large, and Spark uses the same
    workers for one query after another.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
