"""Tumbling event-time windows and status classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings


def window_start(event_time: Column, settings: Settings = DEFAULTS) -> Column:
    """Start of the epoch-aligned, half-open window holding ``event_time``.

    Uses ``F.window`` so that a streaming aggregation keyed on it can evict
    state once the watermark passes the window's end.
    """
    return F.window(event_time, settings.window).start


def status_class(status: Column) -> Column:
    """Hundreds digit then ``xx``: ``404 -> '4xx'``, ``0 -> '0xx'``, null stays null.

    Integer division truncating toward zero, like ``status div 100``.
    """
    return F.concat((status / F.lit(100)).cast("int").cast("string"), F.lit("xx"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)
