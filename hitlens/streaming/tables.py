"""The five result tables that the continuous job keeps current for lookups.

The job logs the changed rows of each micro-batch. Publishing folds that log into
day-partitioned tables with one row per key, and rewrites only the days that
changed since the last time. Lookups read these tables alone. A job that starts
again goes on from its checkpoint and its log, and publishes what is missing; a
day published twice is replaced, so nothing counts double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import utc_day
from hitlens.operators import anomalies as anom
from hitlens.operators import metrics
from hitlens.sources import stored
from hitlens.sources.versions import is_written, read_current, replace_days, subfolders
from hitlens.streaming import jobs, upsert

LEADERBOARD, ANOMALIES = "top_ips_by_window", "anomalies"
SCHEMAS = {
    "metrics_by_path": stored.PATH_METRICS,
    "metrics_by_ip": stored.IP_METRICS,
    "metrics_by_status": stored.STATUS_METRICS,
    LEADERBOARD: stored.LEADERBOARD,
    ANOMALIES: stored.ANOMALIES,
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Current rows of one of the five tables, with their ``day``."""
    return read_current(spark, f"{tables}/{name}", SCHEMAS[name])


def _newest_batch(spark: SparkSession, folder: str) -> int:
    """Largest batch id written to ``folder``, or -1."""
    batches = sorted((int(f.removeprefix("batch_id=")) for f in subfolders(spark, folder) if f.startswith("batch_id=")), reverse=True)
    return next((b for b in batches if is_written(spark, f"{folder}/batch_id={b}")), -1)


def publish(spark: SparkSession, store: str, tables: str, settings: Settings = DEFAULTS) -> None:
    """Bring the tables up to date with the changes that the job has logged in ``store``."""
    log, progress = f"{store}/{jobs.SERIES_UPDATES}", f"{tables}/published"
    newest, done = _newest_batch(spark, log), _newest_batch(spark, progress)
    if newest <= done:
        return
    changed = upsert.read_batches(spark, log, jobs.SERIES_SCHEMA).where(F.col("batch_id") > done)
    day = utc_day(F.col("window_start"))
    days = [r[0] for r in changed.where(F.col("series") == metrics.EVENTS).select(day).distinct().collect()]
    series = jobs.stored_series(spark, store).where(day.isin(days))
    for name in metrics.TABLE_OF_SERIES.values():
        key = metrics.KEY_OF_SERIES[metrics.SERIES_OF_TABLE[name]]
        replace_days(metrics.series_table(series, name).withColumn("day", day), f"{tables}/{name}", key, "window_start")
    by_ip, by_status = (read_table(spark, tables, name).where(F.col("day").isin(days)) for name in ("metrics_by_ip", "metrics_by_status"))
    replace_days(metrics.ip_leaderboard(by_ip).withColumn("day", day), f"{tables}/{LEADERBOARD}", "window_start", "rank")
    flagged = anom.window_anomalies(by_ip, by_status, settings.ip_floor, settings.status_floor)
    replace_days(flagged, f"{tables}/{ANOMALIES}", "window_start", "metric", "subject")
    spark.range(1).write.mode("overwrite").parquet(f"{progress}/batch_id={newest}")


def start(
    events: DataFrame, store: str, tables: str, checkpoint: str, settings: Settings = DEFAULTS,
    trigger: str = "available_now", state_partitions: int | None = None, publish_every: int = 1,
) -> StreamingQuery:
    """Start the metrics job and publish its tables after every ``publish_every``-th micro-batch.

    Call :func:`publish` once more when the job has stopped, if it may have
    stopped between two of them.
    """
    def after_batch(batch_id: int) -> None:
        if (batch_id + 1) % publish_every == 0:
            publish(events.sparkSession, store, tables, settings)

    return jobs.start_metrics(
        events, store, checkpoint, settings, trigger, state_partitions=state_partitions, after_batch=after_batch)
