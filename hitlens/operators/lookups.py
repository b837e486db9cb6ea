"""The five lookups: three time ranges, top-N IPs of a window, anomalies of a day.

Range bounds are inclusive and apply to ``window_start``: a window that
starts before ``from`` is left out whole, one that starts exactly at ``to``
is in.  Row lookups return the newest ``range_row_cap`` windows; totals are
never capped.  Every lookup sorts explicitly, so results are repeatable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.operators import arguments as args
from hitlens.operators.metrics import ip_leaderboard


def _ts(value: datetime):
    return F.lit(value.replace(tzinfo=None) if value.tzinfo is None else value).cast("timestamp")


def _in_range(key_col: str, key: str, lo: datetime, hi: datetime):
    return (F.col(key_col) == F.lit(key)) & (F.col("window_start") >= _ts(lo)) & (F.col("window_start") <= _ts(hi))


def path_range(path_series: DataFrame, path: str, frm: str, to: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Windows of one exact path, newest first, capped."""
    args.check_path(path)
    lo, hi = args.check_range(frm, to)
    rows = path_series.filter(_in_range("path", path, lo, hi))
    return rows.select("path", "window_start", "hit_count", "byte_total").orderBy(F.col("window_start").desc()).limit(
        settings.range_row_cap
    )


def ip_range(ip_series: DataFrame, ip: str, frm: str, to: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Windows of one client IP (compared as text), newest first, capped."""
    args.check_ip(ip)
    lo, hi = args.check_range(frm, to)
    rows = ip_series.filter(_in_range("client_ip", ip, lo, hi))
    return rows.select("client_ip", "window_start", "request_count").orderBy(F.col("window_start").desc()).limit(
        settings.range_row_cap
    )


def status_range(status_series: DataFrame, status_class: str, frm: str, to: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Windows of one status class (1xx-5xx), newest first, capped."""
    args.check_status_class(status_class)
    lo, hi = args.check_range(frm, to)
    rows = status_series.filter(_in_range("status_class", status_class, lo, hi))
    return rows.select("status_class", "window_start", "count").orderBy(F.col("window_start").desc()).limit(
        settings.range_row_cap
    )


def path_totals(path_series: DataFrame, path: str, frm: str, to: str) -> DataFrame:
    """``path, total_hits, total_bytes, windows_aggregated``; no row for an empty range."""
    args.check_path(path)
    lo, hi = args.check_range(frm, to)
    rows = path_series.filter(_in_range("path", path, lo, hi))
    return rows.groupBy("path").agg(
        F.sum("hit_count").alias("total_hits"),
        F.sum(F.coalesce(F.col("byte_total"), F.lit(0))).alias("total_bytes"),
        F.count(F.lit(1)).alias("windows_aggregated"),
    )


def ip_totals(ip_series: DataFrame, ip: str, frm: str, to: str) -> DataFrame:
    """``client_ip, total_requests, windows_aggregated``; no row for an empty range."""
    args.check_ip(ip)
    lo, hi = args.check_range(frm, to)
    rows = ip_series.filter(_in_range("client_ip", ip, lo, hi))
    return rows.groupBy("client_ip").agg(
        F.sum("request_count").alias("total_requests"), F.count(F.lit(1)).alias("windows_aggregated")
    )


def status_totals(status_series: DataFrame, status_class: str, frm: str, to: str) -> DataFrame:
    """``status_class, total_count, windows_aggregated``; no row for an empty range."""
    args.check_status_class(status_class)
    lo, hi = args.check_range(frm, to)
    rows = status_series.filter(_in_range("status_class", status_class, lo, hi))
    return rows.groupBy("status_class").agg(F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("windows_aggregated"))


def top_ips(ip_series: DataFrame, window: str, n: int = DEFAULTS.default_top_n, settings: Settings = DEFAULTS) -> DataFrame:
    """The n busiest IPs of the window starting exactly at ``window``.

    ``client_ip, request_count`` by count descending, then IP text
    ascending.  An instant that is not a window start finds nothing.
    """
    at = args.parse_instant(window, args.MSG_BAD_WINDOW)
    args.check_n(n, settings.max_top_n)
    rows = ip_series.filter(F.col("window_start") == _ts(at))
    return rows.select("client_ip", "request_count").orderBy(F.col("request_count").desc(), F.col("client_ip").asc()).limit(n)


def top_ips_every_window(ip_series: DataFrame, n: int = DEFAULTS.default_top_n, settings: Settings = DEFAULTS) -> DataFrame:
    """The first n leaderboard rows of every window."""
    args.check_n(n, settings.max_top_n)
    return ip_leaderboard(ip_series, max_rank=n)


def anomalies_for_day(anomalies: DataFrame, day: str) -> DataFrame:
    """Every anomaly of one UTC day, without the day column, newest window first."""
    d = args.parse_day(day)
    rows = anomalies.filter(F.col("day") == F.lit(d))
    return rows.select("window_start", "metric", "subject", "value", "threshold").orderBy(
        F.col("window_start").desc(), F.col("metric").asc(), F.col("subject").asc()
    )


# Repeatable preview order of each result table: its key, newest window first.
PREVIEW_ORDER = {
    "metrics_by_path": (("path", "asc"), ("window_start", "desc")),
    "metrics_by_ip": (("client_ip", "asc"), ("window_start", "desc")),
    "metrics_by_status": (("status_class", "asc"), ("window_start", "desc")),
    "top_ips_by_window": (("window_start", "desc"), ("rank", "asc")),
    "anomalies": (("day", "desc"), ("window_start", "desc"), ("metric", "asc"), ("subject", "asc")),
}


def table_preview(table: DataFrame, name: str, n: int = 10) -> DataFrame:
    """First n rows of a result table in its key order."""
    if name not in PREVIEW_ORDER:
        raise ValueError(f"unknown table: {name}")
    if n < 0:
        raise ValueError("n must not be negative")
    order = [F.col(c).asc() if d == "asc" else F.col(c).desc() for c, d in PREVIEW_ORDER[name]]
    return table.orderBy(*order).limit(n)
