"""Batch jobs over the raw access log (``access_lines``).

Parsing, windowing and aggregation all run in one Spark plan per job:
filters on a lookup's key are pushed below the aggregation, so a single
path or IP is filtered right after parsing and only its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions import clf
from hitlens.operators import anomalies as anom
from hitlens.operators import export, ingest, lookups, metrics, parse
from hitlens.session import fresh_folder, use_utc
from hitlens.sources import stored as stored_schemas
from hitlens.sources.tables import access_lines
from hitlens.sources.versions import read_current, replace_table

# Default arguments of the single lookups over the log.
DEFAULT_PATH = "/shop/index.html"
DEFAULT_IP = "198.18.7.23"
DEFAULT_STATUS_CLASS = "4xx"
DEFAULT_WINDOW = "2025-09-10T14:20:00Z"
DEFAULT_DAY = "2025-09-18"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted request events of the log."""
    use_utc(spark)
    return parse.parse_events(access_lines(spark, data_dir))


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as ``line_id, file_name, text``, decoded as Latin-1 and otherwise untouched."""
    use_utc(spark)
    return parse.decode_lines(access_lines(spark, data_dir))


def parse_clf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as typed request events (rejected lines dropped)."""
    return events(spark, data_dir)


def clf_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, reason`` of every rejected line: the first check it fails."""
    use_utc(spark)
    return parse.reject_reasons(access_lines(spark, data_dir))


def clf_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven raw text fields of every line that fits the grammar, before the time and host checks."""
    use_utc(spark)
    return parse.clf_fields(access_lines(spark, data_dir))


def clf_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, time_text, event_time`` for every line that fits the grammar; null time when invalid."""
    use_utc(spark)
    return parse.clf_timestamps(access_lines(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Accepted events with status class, window start and UTC day."""
    e = parse.enrich(events(spark, data_dir), settings)
    return e.select("line_id", "event_time", "status_class", "window_start", "day")


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, accepted and skipped by reason, per log file."""
    use_utc(spark)
    classified = parse.classify_lines(access_lines(spark, data_dir), keep=("file_name",))
    return ingest.outcome_counts(classified, by=("file_name",))


def path_window_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Hits and bytes per 10-minute window and exact path."""
    return metrics.path_metrics(events(spark, data_dir), settings)


def ip_window_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Requests per 10-minute window and client IP (host text as written)."""
    return metrics.ip_metrics(events(spark, data_dir), settings)


def status_window_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Requests per 10-minute window and status class."""
    return metrics.status_metrics(events(spark, data_dir), settings)


def window_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, series: tuple[str, ...] = metrics.SERIES) -> DataFrame:
    """The series from one scan: ``series, subject, window_start, hit_count, byte_total``."""
    return metrics.all_series(events(spark, data_dir), settings, series)


def ip_leaderboard(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every window's IPs ranked by request count, then IP text."""
    return metrics.ip_leaderboard(ip_window_metrics(spark, data_dir, settings))


def top_ips_every_window(spark: SparkSession, data_dir: str, n: int = DEFAULTS.default_top_n) -> DataFrame:
    """The n busiest IPs of every window with their ranks."""
    return lookups.top_ips_every_window(ip_window_metrics(spark, data_dir), n)


def top_ips_for_window(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW, n: int = DEFAULTS.default_top_n) -> DataFrame:
    """The n busiest IPs of the window starting exactly at ``window``."""
    return lookups.top_ips(ip_window_metrics(spark, data_dir), window, n)


def ip_request_spikes(spark: SparkSession, data_dir: str, floor: int = DEFAULTS.ip_floor) -> DataFrame:
    """IP windows whose request count reaches ``floor``."""
    return anom.ip_spikes(ip_window_metrics(spark, data_dir), floor)


def error_status_spikes(spark: SparkSession, data_dir: str, floor: int = DEFAULTS.status_floor) -> DataFrame:
    """4xx or 5xx windows whose count reaches ``floor``, each class judged alone."""
    return anom.status_spikes(status_window_metrics(spark, data_dir), floor)


def anomalies(spark: SparkSession, data_dir: str, ip_floor: int = DEFAULTS.ip_floor, status_floor: int = DEFAULTS.status_floor) -> DataFrame:
    """Both spike rules from one aggregation of the log (IP and status series together)."""
    s = window_series(spark, data_dir, series=(metrics.IP, metrics.STATUS))
    return anom.series_anomalies(s, ip_floor, status_floor)


def window_anomalies(
    spark: SparkSession,
    data_dir: str,
    ip_floor: int = DEFAULTS.ip_floor,
    status_floor: int = DEFAULTS.status_floor,
    out: str | None = None,
) -> DataFrame:
    """The anomaly table, written partitioned by UTC day and read back."""
    out = out or fresh_folder(spark, "anomalies")
    rows = anomalies(spark, data_dir, ip_floor, status_floor)
    replace_table(rows, out, "window_start", "metric", "subject")
    stored = read_current(spark, out, stored_schemas.ANOMALIES)
    return stored.select(*anom.ANOMALY_COLUMNS)


def anomalies_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All anomalies of one UTC day, newest window first."""
    return lookups.anomalies_for_day(anomalies(spark, data_dir), day)


def path_range_lookup(spark, data_dir, path: str = DEFAULT_PATH, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Window rows of one exact path in ``[frm, to]`` (on window start), newest first, capped."""
    return lookups.path_range(path_window_metrics(spark, data_dir), path, frm, to)


def ip_range_lookup(spark, data_dir, ip: str = DEFAULT_IP, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Window rows of one client IP in ``[frm, to]``, newest first, capped."""
    return lookups.ip_range(ip_window_metrics(spark, data_dir), ip, frm, to)


def status_range_lookup(spark, data_dir, status_class: str = DEFAULT_STATUS_CLASS, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Window rows of one status class in ``[frm, to]``, newest first, capped."""
    return lookups.status_range(status_window_metrics(spark, data_dir), status_class, frm, to)


def path_range_totals(spark, data_dir, path: str = DEFAULT_PATH, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Uncapped hits, bytes and non-empty windows of one path over ``[frm, to]``."""
    return lookups.path_totals(path_window_metrics(spark, data_dir), path, frm, to)


def ip_range_totals(spark, data_dir, ip: str = DEFAULT_IP, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Uncapped requests and non-empty windows of one client IP over ``[frm, to]``."""
    return lookups.ip_totals(ip_window_metrics(spark, data_dir), ip, frm, to)


def status_range_totals(spark, data_dir, status_class: str = DEFAULT_STATUS_CLASS, frm: str = DEFAULTS.default_from, to: str = DEFAULTS.default_to) -> DataFrame:
    """Uncapped requests and non-empty windows of one status class over ``[frm, to]``."""
    return lookups.status_totals(status_window_metrics(spark, data_dir), status_class, frm, to)


def table_preview(spark: SparkSession, data_dir: str, table: str = "metrics_by_path", n: int = 10) -> DataFrame:
    """First n rows of one result table in its key order."""
    if table in metrics.SERIES_OF_TABLE:
        rows = metrics.series_table(window_series(spark, data_dir), table)
    elif table == "top_ips_by_window":
        rows = ip_leaderboard(spark, data_dir)
    elif table == "anomalies":
        rows = anomalies(spark, data_dir)
    else:
        raise ValueError(f"unknown table: {table}")
    return lookups.table_preview(rows, table, n)


def table_row_counts(
    spark: SparkSession, data_dir: str, ip_floor: int = DEFAULTS.ip_floor, status_floor: int = DEFAULTS.status_floor
) -> DataFrame:
    """Rows of each result table, counted in one aggregation over the three series.

    The leaderboard has one row per IP window and the anomaly table one row
    per flagged series row, so both are counted from the series directly.
    """
    s = window_series(spark, data_dir)
    series, cnt, subj = F.col("series"), F.col("hit_count"), F.col("subject")
    spike = ((series == metrics.IP) & (cnt >= ip_floor)) | (
        (series == metrics.STATUS) & subj.isin(*anom.ERROR_CLASSES) & (cnt >= status_floor)
    )
    totals = s.agg(
        F.count_if(series == metrics.PATH).alias("metrics_by_path"),
        F.count_if(series == metrics.IP).alias("metrics_by_ip"),
        F.count_if(series == metrics.STATUS).alias("metrics_by_status"),
        F.count_if(series == metrics.IP).alias("top_ips_by_window"),
        F.count_if(spike).alias("anomalies"),
    )
    names = ("metrics_by_path", "metrics_by_ip", "metrics_by_status", "top_ips_by_window", "anomalies")
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) AS (table_name, row_count)")


def _export(spark: SparkSession, records: DataFrame, order: list, label: str, out: str | None, bounded: bool = True) -> DataFrame:
    """Write records as JSON lines and return what was written, in ``order``."""
    out = out or fresh_folder(spark, label)
    export.write_json_records(records, out, bounded)
    return spark.read.schema(records.schema).json(out).orderBy(*order)


def export_path_records(spark, data_dir, out: str | None = None) -> DataFrame:
    """The default path range lookup as public JSON records (also written)."""
    return _export(spark, export.path_records(path_range_lookup(spark, data_dir)), [F.desc("windowStart")], "path-records", out)


def export_ip_records(spark, data_dir, out: str | None = None) -> DataFrame:
    """The default IP range lookup as public JSON records (also written)."""
    return _export(spark, export.ip_records(ip_range_lookup(spark, data_dir)), [F.desc("windowStart")], "ip-records", out)


def export_status_records(spark, data_dir, out: str | None = None) -> DataFrame:
    """The default status-class range lookup as public JSON records (also written)."""
    return _export(spark, export.status_records(status_range_lookup(spark, data_dir)), [F.desc("windowStart")], "status-records", out)


def export_top_ip_records(spark, data_dir, out: str | None = None) -> DataFrame:
    """The default top-N lookup as public JSON records (also written)."""
    order = [F.desc("requestCount"), "clientIp"]
    return _export(spark, export.top_ip_records(top_ips_for_window(spark, data_dir)), order, "top-ip-records", out)


def export_anomaly_records(spark, data_dir, out: str | None = None) -> DataFrame:
    """The default day's anomalies as public JSON records (also written)."""
    order = [F.desc("windowStart"), "metric", "subject"]
    return _export(spark, export.anomaly_records(anomalies_for_day(spark, data_dir)), order, "anomaly-records", out, bounded=False)


def replay_log_to_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish every accepted line as a JSON message keyed by client IP.

    Messages are written as JSON lines under ``out`` (the folder a message
    stream source or a topic loader picks up); counts of accepted and
    skipped lines by reason are taken in the same pass and written beside
    them under ``out/_ingest``.
    """
    use_utc(spark)
    out = out or fresh_folder(spark, "messages")
    seen = Observation()
    lines = parse.classify_lines(access_lines(spark, data_dir)).observe(seen, *ingest.outcome_totals())
    ingest.to_messages(parse.accepted_events(lines)).write.mode("overwrite").json(f"{out}/messages")
    counts = spark.createDataFrame([(name, seen.get[name]) for name in clf.OUTCOMES], "outcome string, lines bigint")
    counts.write.mode("overwrite").json(f"{out}/_ingest")
    return spark.read.schema(stored_schemas.MESSAGES).json(f"{out}/messages")
