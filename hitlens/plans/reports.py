"""Reports and audits over the access log, the message topic and the stored windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.config import DEFAULTS, Settings
from hitlens.operators import compaction, reports
from hitlens.plans import access_log, messages
from hitlens.session import use_utc
from hitlens.sources.tables import window_updates


def anomaly_traffic_breakdown(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What is behind every flagged window: the paths requested, how often, and by how many clients."""
    return reports.anomaly_traffic(access_log.events(spark, data_dir), settings)


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes, clients, errors, busiest path and busiest client of every UTC day."""
    return reports.daily_traffic(access_log.events(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's requests grouped into visits."""
    return reports.client_sessions(access_log.events(spark, data_dir), gap_minutes)


def unusual_windows(spark: SparkSession, data_dir: str, least: int = 20, factor: int = 5) -> DataFrame:
    """Windows in which a path, client or status class is far busier than it usually is."""
    return reports.unusual_windows(access_log.window_series(spark, data_dir), least, factor)


def reconcile_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored window counts that a full recount of the messages doesn't confirm."""
    use_utc(spark)
    return reports.compare_windows(compaction.compact(window_updates(spark, data_dir)), messages.message_window_metrics(spark, data_dir))
