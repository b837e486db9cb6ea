"""Last-write-wins resolution of per-micro-batch window rows.

A continuous count writes each changed key once per micro-batch; the
current value of a key is the row of the largest batch id.  Replayed
batches are identical row for row, so ties collapse.  ``max_by`` is a
partial aggregate: a key written by thousands of batches is reduced inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.windows import utc_day

KEY = ("series", "subject", "window_start")


def latest_per_key(updates: DataFrame, key: tuple[str, ...] = KEY, order_col: str = "batch_id") -> DataFrame:
    """One row per key with the values of its largest ``order_col``.

    Keys with a null part are left out.  Output: key, ``order_col``,
    ``hit_count``, ``byte_total``.
    """
    rows = updates
    for k in key:
        rows = rows.filter(F.col(k).isNotNull())
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(F.col(order_col), F.col("hit_count"), F.col("byte_total")), F.col(order_col)).alias("_w")
    )
    return latest.select(*key, F.col(f"_w.{order_col}").alias(order_col), "_w.hit_count", "_w.byte_total")


def compact(updates: DataFrame) -> DataFrame:
    """``series, subject, window_start, day, hit_count, byte_total, batch_id`` of the stored tables."""
    latest = latest_per_key(updates)
    return latest.select("series", "subject", "window_start", utc_day(F.col("window_start")).alias("day"), "hit_count", "byte_total", "batch_id")
