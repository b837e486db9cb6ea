"""Answering the lookup request table against the log's window series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.operators import anomalies as anom
from hitlens.operators import bulk, metrics, requests
from hitlens.plans import access_log
from hitlens.session import ensure_checkpoint_dir, fresh_folder, use_utc
from hitlens.sources.tables import lookup_requests


def request_normalisation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every request with its lookup and typed, defaulted arguments."""
    use_utc(spark)
    n = requests.normalise(lookup_requests(spark, data_dir), settings)
    return n.select("request_id", "tool", "subject", "from_ts", "to_ts", "window_ts", "day_date", "n_final")


def request_validation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every request with the message of the first rule it breaks (null when valid)."""
    use_utc(spark)
    return requests.validate(lookup_requests(spark, data_dir), settings).select("request_id", "error")


def _valid(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Valid normalised requests, checkpointed: every bulk job reads them several times."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return requests.valid_requests(lookup_requests(spark, data_dir), settings).checkpoint(eager=True)


def _requested_series(spark: SparkSession, data_dir: str, valid: DataFrame, settings: Settings):
    """Only the series rows of subjects some range request names, materialised once.

    The semi join on ``(series, subject)`` is pushed below the aggregation,
    so events of subjects nobody asked about are dropped before the shuffle.
    """
    ensure_checkpoint_dir(spark)
    asked = bulk.range_requests(valid).select("series", "subject").distinct()
    s = access_log.window_series(spark, data_dir, settings).join(asked, on=["series", "subject"], how="left_semi")
    s = s.checkpoint(eager=True)
    return s, bulk.day_bounds(s)


def bulk_range_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Window rows of every valid range request (newest 10,000 per request)."""
    valid = _valid(spark, data_dir, settings)
    s, bounds = _requested_series(spark, data_dir, valid, settings)
    return bulk.bulk_range_rows(valid, s, bounds, settings)


def bulk_range_totals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Uncapped totals of every valid range request with at least one window."""
    valid = _valid(spark, data_dir, settings)
    return bulk.bulk_range_totals(valid, access_log.window_series(spark, data_dir, settings), settings)


def bulk_widen_empty(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Totals of every valid range request, widening empty ranges once to the default range."""
    valid = _valid(spark, data_dir, settings)
    return bulk.bulk_widen_empty(valid, access_log.window_series(spark, data_dir, settings), settings)


def bulk_top_ips(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Top-N rows of every valid top-N request.

    Only windows some request names are counted: the semi join on
    ``window_start`` is pushed below the aggregation.
    """
    valid = _valid(spark, data_dir, settings)
    asked = valid.filter(F.col("tool") == requests.TOP_TOOL).select(F.col("window_ts").alias("window_start")).distinct()
    ip = access_log.ip_window_metrics(spark, data_dir, settings).join(asked, on="window_start", how="left_semi")
    return bulk.bulk_top_ips(valid, ip, settings)


def bulk_day_anomalies(
    spark: SparkSession, data_dir: str, ip_floor: int = DEFAULTS.ip_floor, status_floor: int = DEFAULTS.status_floor
) -> DataFrame:
    """Anomaly rows of every valid anomaly-day request."""
    a = access_log.anomalies(spark, data_dir, ip_floor, status_floor)
    return bulk.bulk_day_anomalies(_valid(spark, data_dir, DEFAULTS), a)


def bulk_request_answers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every request normalised, validated, routed and answered, one summary row each."""
    ensure_checkpoint_dir(spark)
    s = access_log.window_series(spark, data_dir, settings).checkpoint(eager=True)
    ip = metrics.series_table(s, "metrics_by_ip")
    a = anom.series_anomalies(s, settings.ip_floor, settings.status_floor)
    validated = requests.validate(lookup_requests(spark, data_dir), settings).checkpoint(eager=True)
    return bulk.bulk_answers(validated, s, ip, a, settings)


def request_answer_rows(spark: SparkSession, data_dir: str, out: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """All answer rows of all valid requests, written as one table and read back."""
    valid = _valid(spark, data_dir, settings)
    s = access_log.window_series(spark, data_dir, settings).checkpoint(eager=True)
    flagged = anom.series_anomalies(s, settings.ip_floor, settings.status_floor)
    answers = bulk.answer_rows(valid, s, flagged, bulk.day_bounds(s), settings)
    out = out or fresh_folder(spark, "answers")
    answers.write.parquet(out)
    return spark.read.schema(answers.schema).parquet(out)
