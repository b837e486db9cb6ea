"""Stored result tables: compaction of micro-batch rows and lookups served from them.

The continuous job writes each changed window row once per micro-batch.
Compaction keeps the last write per key and lays the three series out as
day-partitioned tables, so lookups prune to the days they ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.operators import anomalies as anom
from hitlens.operators import arguments as args
from hitlens.operators import compaction, lookups
from hitlens.plans.access_log import DEFAULT_DAY, DEFAULT_IP, DEFAULT_PATH, DEFAULT_STATUS_CLASS, DEFAULT_WINDOW
from hitlens.session import fresh_folder, use_utc
from hitlens.sources.stored import COMPACTED
from hitlens.sources.tables import window_updates
from hitlens.sources.versions import read_current, replace_table

# Series names used by the stored tables.
STORED_SERIES = ("metrics_by_path", "metrics_by_ip", "metrics_by_status")
STORED_COLUMNS = ("series", "subject", "window_start", "day", "hit_count", "byte_total")


def compact_updates(updates: DataFrame, out: str, previous: DataFrame | None = None) -> DataFrame:
    """Merge update rows (and optionally an earlier compacted state) into ``out``.

    One aggregation and one write: the layout ``out/series=<table>/day=<d>``
    gives each series its own day-partitioned table.  The winning
    ``batch_id`` is kept, so compacting the output together with the same
    updates again changes nothing; a rerun replaces the whole store.
    """
    cols = ("batch_id", "series", "subject", "window_start", "hit_count", "byte_total")
    rows = updates.select(*cols)
    if previous is not None:
        rows = rows.unionByName(previous.select(*cols))
    merged = compaction.compact(rows)
    replace_table(merged, out, "subject", "window_start", partitions=("series", "day"))
    return read_compacted(merged.sparkSession, out)


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    """The stored tables as one ``series, subject, window_start, day, hit_count, byte_total, batch_id`` frame."""
    return read_current(spark, out, COMPACTED).select(*STORED_COLUMNS, "batch_id")


def compact_window_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compact the window update rows into a day-partitioned store and return its rows."""
    use_utc(spark)
    out = out or fresh_folder(spark, "stored")
    return compact_updates(window_updates(spark, data_dir), out).select(*STORED_COLUMNS)


def _stored(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    """Current stored rows of one series (last write per key), computed lazily."""
    use_utc(spark)
    upd = window_updates(spark, data_dir).filter(F.col("series") == series)
    return compaction.compact(upd)


def stored_path_range_lookup(spark, data_dir, path: str = DEFAULT_PATH, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Path range lookup over the current (last-written) stored rows."""
    rows = _stored(spark, data_dir, "metrics_by_path").select(F.col("subject").alias("path"), "window_start", "hit_count", "byte_total")
    return lookups.path_range(rows, path, frm, to)


def stored_ip_range_lookup(spark, data_dir, ip: str = DEFAULT_IP, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """IP range lookup over the current stored rows."""
    rows = _stored(spark, data_dir, "metrics_by_ip").select(
        F.col("subject").alias("client_ip"), "window_start", F.col("hit_count").alias("request_count")
    )
    return lookups.ip_range(rows, ip, frm, to)


def stored_top_ips_for_window(spark, data_dir, window: str = DEFAULT_WINDOW, n: int = DEFAULTS.default_top_n, settings: Settings = DEFAULTS) -> DataFrame:
    """Top-N IPs of one window over the current stored rows."""
    rows = _stored(spark, data_dir, "metrics_by_ip").select(
        F.col("subject").alias("client_ip"), "window_start", F.col("hit_count").alias("request_count")
    )
    return lookups.top_ips(rows, window, n, settings)


def stored_status_range_lookup(
    spark, data_dir, status_class: str = DEFAULT_STATUS_CLASS, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to
) -> DataFrame:
    """Status-class range lookup over the current stored rows."""
    rows = _stored(spark, data_dir, "metrics_by_status").select(
        F.col("subject").alias("status_class"), "window_start", F.col("hit_count").alias("count")
    )
    return lookups.status_range(rows, status_class, frm, to)


def stored_anomalies_for_day(spark, data_dir, day: str = DEFAULT_DAY, settings: Settings = DEFAULTS) -> DataFrame:
    """Anomalies of one UTC day, judged on each key's latest stored count."""
    use_utc(spark)
    rows = compaction.compact(window_updates(spark, data_dir))
    flagged = anom.series_anomalies(rows, settings.ip_floor, settings.status_floor, "metrics_by_ip", "metrics_by_status")
    return lookups.anomalies_for_day(flagged, day)


def read_stored_series(spark: SparkSession, store: str, series: str, frm: str, to: str) -> DataFrame:
    """Stored rows of one series whose window starts in ``[frm, to]``.

    The ``series`` and ``day`` predicates prune the store's partition
    folders, and the ``window_start`` bounds reach the Parquet scan, so a
    lookup reads only the days it asks for.
    """
    lo, hi = args.check_range(frm, to)
    rows = read_current(spark, store, COMPACTED)
    return rows.filter(
        (F.col("series") == series)
        & (F.col("day") >= F.lit(lo.date()))
        & (F.col("day") <= F.lit(hi.date()))
        & (F.col("window_start") >= F.lit(lo))
        & (F.col("window_start") <= F.lit(hi))
    )


def served_path_range(spark: SparkSession, store: str, path: str, frm: str, to: str) -> DataFrame:
    """Path range lookup answered from a compacted store folder."""
    rows = read_stored_series(spark, store, "metrics_by_path", frm, to)
    return lookups.path_range(rows.select(F.col("subject").alias("path"), "window_start", "hit_count", "byte_total"), path, frm, to)


def served_ip_range(spark: SparkSession, store: str, ip: str, frm: str, to: str) -> DataFrame:
    """IP range lookup answered from a compacted store folder."""
    rows = read_stored_series(spark, store, "metrics_by_ip", frm, to)
    return lookups.ip_range(rows.select(F.col("subject").alias("client_ip"), "window_start", F.col("hit_count").alias("request_count")), ip, frm, to)


def served_path_range_lookup(spark: SparkSession, data_dir: str, path: str = DEFAULT_PATH, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to, out: str | None = None) -> DataFrame:
    """Compact the window updates into a day-partitioned store, then answer a path range from it.

    The lookup reads only the store folders of the asked series and days.
    """
    use_utc(spark)
    out = out or fresh_folder(spark, "served")
    compact_updates(window_updates(spark, data_dir), out)
    return served_path_range(spark, out, path, frm, to)


def served_ip_range_lookup(spark: SparkSession, data_dir: str, ip: str = DEFAULT_IP, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to, out: str | None = None) -> DataFrame:
    """Compact the window updates into a day-partitioned store, then answer an IP range from it."""
    use_utc(spark)
    out = out or fresh_folder(spark, "served")
    compact_updates(window_updates(spark, data_dir), out)
    return served_ip_range(spark, out, ip, frm, to)
