"""Batch backfill of a whole access log into the stored result tables.

The log is parsed once and aggregated once: the three series and the outcomes
per file come from a single shuffle.  Only that aggregate is kept for the
tables; no parsed line is stored.  Every table is partitioned by UTC day, and a rerun replaces it as a
whole, also where it has fewer days or none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import utc_day, window_start
from hitlens.operators import anomalies as anom
from hitlens.operators import ingest, metrics, parse
from hitlens.session import fresh_folder, use_utc
from hitlens.sources import stored as stored_schemas
from hitlens.sources.tables import access_lines
from hitlens.sources.versions import read_current, replace_table


# Lines per file and outcome, counted beside the three series.
FILES = "files"


def count_lines(classified: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``series, subject, reason, window_start, hit_count, byte_total`` in one aggregation.

    Every line counts once in the ``files`` series, under its file and outcome
    and without a window; accepted ones also count in the three window series.
    """
    of_file = F.col("series") == FILES
    file = F.struct(F.lit(FILES).alias("series"), F.col("file_name").alias("subject"), F.lit(None).cast("bigint").alias("bytes"))
    # Windows drop rows without a time, and rejected lines may have none.
    time = F.coalesce(F.col("event_time"), F.timestamp_seconds(F.lit(0))).alias("event_time")
    rows = classified.select("reason", time, F.inline(F.array(*metrics.series_fields(), file)))
    return (
        rows.filter(of_file | (F.col("reason").isNull() & F.col("subject").isNotNull()))
        .withColumn("window_start", F.when(~of_file, window_start(F.col("event_time"), settings)))
        .groupBy("series", "subject", "reason", "window_start")
        .agg(F.count(F.lit(1)).alias("hit_count"), F.sum("bytes").alias("byte_total"))
    )


def backfill(lines: DataFrame, out: str, settings: Settings = DEFAULTS) -> dict[str, str]:
    """Parse ``lines`` and write the result tables under ``out``.

    Tables: ``metrics_by_path``, ``metrics_by_ip``, ``metrics_by_status``,
    ``top_ips_by_window``, ``anomalies`` (each partitioned by ``day``), and
    ``ingest`` (per-file accepted and rejected line counts).  All six are
    read from the aggregate of :func:`count_lines`, which is far smaller than
    the log.  Returns the table folders by name.
    """
    spark = lines.sparkSession
    use_utc(spark)
    counted = count_lines(parse.classify_lines(lines, keep=("file_name",)), settings).persist(StorageLevel.MEMORY_AND_DISK)
    series = counted.filter(F.col("series") != FILES).drop("reason")
    paths = {name: f"{out}/{name}" for name in (*metrics.TABLE_OF_SERIES.values(), "top_ips_by_window", "anomalies", "ingest")}
    try:
        for name, table in metrics.TABLE_OF_SERIES.items():
            rows = metrics.series_table(series, table).withColumn("day", utc_day(F.col("window_start")))
            replace_table(rows, paths[table], metrics.KEY_OF_SERIES[metrics.SERIES_OF_TABLE[table]], "window_start")
        files = counted.filter(F.col("series") == FILES).groupBy(F.col("subject").alias("file_name"))
        files.agg(*ingest.outcome_totals("hit_count")).write.mode("overwrite").parquet(paths["ingest"])
        board = metrics.ip_leaderboard(metrics.series_table(series, "metrics_by_ip"))
        replace_table(board.withColumn("day", utc_day(F.col("window_start"))), paths["top_ips_by_window"], "window_start", "rank")
        replace_table(anom.series_anomalies(series, settings.ip_floor, settings.status_floor), paths["anomalies"], "window_start")
    finally:
        counted.unpersist()
    return paths


def read_series(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The three written series as ``series, subject, window_start, hit_count, byte_total``."""
    p = read_current(spark, paths["metrics_by_path"], stored_schemas.PATH_METRICS)
    i = read_current(spark, paths["metrics_by_ip"], stored_schemas.IP_METRICS)
    s = read_current(spark, paths["metrics_by_status"], stored_schemas.STATUS_METRICS)
    return (
        p.select(F.lit(metrics.PATH).alias("series"), F.col("path").alias("subject"), "window_start", "hit_count", "byte_total")
        .unionByName(i.select(F.lit(metrics.IP).alias("series"), F.col("client_ip").alias("subject"), "window_start", F.col("request_count").alias("hit_count"), F.lit(None).cast("bigint").alias("byte_total")))
        .unionByName(s.select(F.lit(metrics.STATUS).alias("series"), F.col("status_class").alias("subject"), "window_start", F.col("count").alias("hit_count"), F.lit(None).cast("bigint").alias("byte_total")))
    )


def backfill_access_metrics(spark: SparkSession, data_dir: str, out: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Run :func:`backfill` over the log and return the written series."""
    use_utc(spark)
    out = out or fresh_folder(spark, "backfill")
    paths = backfill(access_lines(spark, data_dir), out, settings)
    return read_series(spark, paths)


def land_parsed_events(spark: SparkSession, data_dir: str, out: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Land accepted events by UTC day; quarantine rejected lines with their reason.

    Writes ``out/events`` (partitioned by ``day``) and ``out/quarantine``
    (``line_id, line, reason``).  A rerun replaces the events.
    """
    use_utc(spark)
    out = out or fresh_folder(spark, "landed-events")
    lines = access_lines(spark, data_dir)
    c = parse.classify_lines(lines, keep=("line_id", "line")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed = parse.enrich(
            c.filter(F.col("reason").isNull()).select(
                "line_id", "host", "client_ip", "event_time", F.col("method_norm").alias("method"), "path", "protocol", "status", "bytes"
            ),
            settings,
        ).withColumn("day", utc_day(F.col("event_time"))).drop("window_start")
        replace_table(landed, f"{out}/events", "line_id")
        c.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        c.unpersist()
    stored = read_current(spark, f"{out}/events", stored_schemas.LANDED_EVENTS)
    return stored.select(*parse.EVENT_COLUMNS, "status_class", "day")
