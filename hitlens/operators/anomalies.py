"""Spike rules over whole-window counts.

Two fixed, inclusive floors -- no statistical model: an IP whose request
count in one window reaches the IP floor, and a 4xx or 5xx class whose
count reaches the status floor (each class judged alone).  Both rules feed
one anomaly table keyed by day, window, metric and subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS
from hitlens.functions.windows import utc_day

IP_SPIKE = "ip_request_spike"
ERROR_CLASSES = ("4xx", "5xx")
ANOMALY_COLUMNS = ("day", "window_start", "metric", "subject", "value", "threshold")


def _shape(rows: DataFrame, metric, subject: str, value: str, floor: int) -> DataFrame:
    return rows.select(
        utc_day(F.col("window_start")).alias("day"),
        "window_start",
        metric.alias("metric"),
        F.col(subject).alias("subject"),
        F.col(value).alias("value"),
        F.lit(floor).cast("bigint").alias("threshold"),
    )


def ip_spikes(ip_series: DataFrame, floor: int = DEFAULTS.ip_floor) -> DataFrame:
    """IP windows with ``request_count >= floor``."""
    hits = ip_series.filter(F.col("request_count") >= floor)
    return _shape(hits, F.lit(IP_SPIKE), "client_ip", "request_count", floor)


def status_spikes(status_series: DataFrame, floor: int = DEFAULTS.status_floor) -> DataFrame:
    """4xx and 5xx windows with ``count >= floor``; other classes never appear."""
    hits = status_series.filter(F.col("status_class").isin(*ERROR_CLASSES) & (F.col("count") >= floor))
    metric = F.concat(F.lit("status_"), F.col("status_class"), F.lit("_spike"))
    return _shape(hits, metric, "status_class", "count", floor)


def window_anomalies(
    ip_series: DataFrame,
    status_series: DataFrame,
    ip_floor: int = DEFAULTS.ip_floor,
    status_floor: int = DEFAULTS.status_floor,
) -> DataFrame:
    """Both rules in one table: ``day, window_start, metric, subject, value, threshold``."""
    return ip_spikes(ip_series, ip_floor).unionByName(status_spikes(status_series, status_floor))


def series_anomalies(
    series: DataFrame,
    ip_floor: int = DEFAULTS.ip_floor,
    status_floor: int = DEFAULTS.status_floor,
    ip_name: str = "ip",
    status_name: str = "status",
) -> DataFrame:
    """The same rules over the combined ``series, subject, window_start, hit_count`` layout.

    One filter over one input, so the series aggregation behind it runs
    once (two filtered branches joined by a union would each recompute it).
    """
    is_ip = F.col("series") == ip_name
    is_status = (F.col("series") == status_name) & F.col("subject").isin(*ERROR_CLASSES)
    hits = series.filter(
        (is_ip & (F.col("hit_count") >= ip_floor)) | (is_status & (F.col("hit_count") >= status_floor))
    )
    return hits.select(
        utc_day(F.col("window_start")).alias("day"),
        "window_start",
        F.when(is_ip, F.lit(IP_SPIKE)).otherwise(F.concat(F.lit("status_"), F.col("subject"), F.lit("_spike"))).alias("metric"),
        "subject",
        F.col("hit_count").alias("value"),
        F.when(is_ip, F.lit(ip_floor)).otherwise(F.lit(status_floor)).cast("bigint").alias("threshold"),
    )
