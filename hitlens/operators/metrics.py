"""Windowed request counts: the path, client-IP and status-class series.

Each series is one ``groupBy(window_start, key)``.  Spark aggregates
partially before the shuffle, so a key that holds a large share of the
rows (a crawler address, a hot path) is collapsed to one row per window
and task before anything moves across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import status_class, window_start
from hitlens.session import ensure_checkpoint_dir

PATH, IP, STATUS = "path", "ip", "status"
# Extra series of the continuous job: every counted event under one subject,
# so that events counted versus dropped as late can be reported.
EVENTS, ALL_EVENTS = "events", "*"
SERIES = (PATH, IP, STATUS)

# Stored table of each series and its public column names.
TABLE_OF_SERIES = {PATH: "metrics_by_path", IP: "metrics_by_ip", STATUS: "metrics_by_status"}
SERIES_OF_TABLE = {v: k for k, v in TABLE_OF_SERIES.items()}
KEY_OF_SERIES = {PATH: "path", IP: "client_ip", STATUS: "status_class"}
COUNT_OF_SERIES = {PATH: "hit_count", IP: "request_count", STATUS: "count"}


def _windowed(events: DataFrame, settings: Settings) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull()).withColumn(
        "window_start", window_start(F.col("event_time"), settings)
    )


def path_metrics(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``path, window_start, hit_count, byte_total`` (null bytes count as 0)."""
    return (
        _windowed(events, settings)
        .filter(F.col("path").isNotNull())
        .groupBy("path", "window_start")
        .agg(F.count(F.lit(1)).alias("hit_count"), F.sum(F.coalesce(F.col("bytes"), F.lit(0))).alias("byte_total"))
    )


def ip_metrics(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``client_ip, window_start, request_count``."""
    return (
        _windowed(events, settings)
        .filter(F.col("client_ip").isNotNull())
        .groupBy("client_ip", "window_start")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def status_metrics(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``status_class, window_start, count``; null statuses are left out."""
    return (
        _windowed(events, settings)
        .filter(F.col("status").isNotNull())
        .withColumn("status_class", status_class(F.col("status")))
        .groupBy("status_class", "window_start")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def series_fields(series: tuple[str, ...] = SERIES) -> list[Column]:
    """An event's ``series, subject, bytes`` in each of ``series``; bytes count for paths only."""
    no_bytes = F.lit(None).cast("bigint")
    every = {
        PATH: (F.col("path"), F.coalesce(F.col("bytes"), F.lit(0))),
        IP: (F.col("client_ip"), no_bytes),
        STATUS: (status_class(F.col("status")), no_bytes),
        EVENTS: (F.lit(ALL_EVENTS), no_bytes),
    }
    return [F.struct(F.lit(s).alias("series"), every[s][0].alias("subject"), every[s][1].alias("bytes")) for s in series]


def series_rows(events: DataFrame, with_totals: bool = False, series: tuple[str, ...] = SERIES) -> DataFrame:
    """One row per event and series it belongs to: ``series, subject, bytes, event_time``.

    An event with a null key is left out of that series only.  With
    ``with_totals`` every event also counts once in the ``events`` series.
    ``series`` picks which of the three series to emit.
    """
    parts = series_fields((*series, EVENTS) if with_totals else series)
    return events.select("event_time", F.inline(F.array(*parts))).filter(F.col("subject").isNotNull())


def all_series(events: DataFrame, settings: Settings = DEFAULTS, series: tuple[str, ...] = SERIES) -> DataFrame:
    """The three series in one aggregation: ``series, subject, window_start, hit_count, byte_total``.

    One scan and one shuffle feed all three tables (or the subset named in
    ``series``).  ``byte_total`` is null outside the path series.
    """
    rows = series_rows(_windowed(events, settings).select("event_time", "path", "client_ip", "status", "bytes"), series=series)
    return (
        rows.withColumn("window_start", window_start(F.col("event_time"), settings))
        .groupBy("series", "subject", "window_start")
        .agg(F.count(F.lit(1)).alias("hit_count"), F.sum("bytes").alias("byte_total"))
    )


def series_table(series: DataFrame, name: str) -> DataFrame:
    """One series of :func:`all_series` under its public table columns."""
    s = SERIES_OF_TABLE.get(name, name)
    rows = series.filter(F.col("series") == s)
    cols = [F.col("subject").alias(KEY_OF_SERIES[s]), "window_start", F.col("hit_count").alias(COUNT_OF_SERIES[s])]
    if s == PATH:
        cols.append("byte_total")
    return rows.select(*cols)


def ip_leaderboard(ip_series: DataFrame, max_rank: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rank the IPs of each window by count descending, then IP text ascending.

    ``window_start, client_ip, request_count, rank`` with ranks 1, 2, ...
    per window.

    With ``max_rank`` each window is one window-function group, but
    Spark limits it to ``max_rank`` rows inside every task before the
    shuffle (WindowGroupLimit), so a busy window never reaches one task
    whole.  The full ranking (no ``max_rank``) is computed without putting
    any window into a single task: see :func:`rank_by_range`.
    """
    if max_rank is not None:
        w = Window.partitionBy("window_start").orderBy(F.col("request_count").desc(), F.col("client_ip").asc())
        ranked = ip_series.select("window_start", "client_ip", "request_count", F.row_number().over(w).alias("rank"))
        return ranked.filter(F.col("rank") <= max_rank)
    return rank_by_range(ip_series.select("window_start", "client_ip", "request_count"), partitions)


def rank_by_range(ip_series: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact per-window ranks, with a busy window split over many tasks.

    The rows are range-partitioned on the full sort key (window, count
    descending, IP), so a window that holds a large share of all rows spans
    several contiguous partitions.  The partitioned rows are checkpointed
    (one consistent split for both uses below).  Each task numbers its own
    piece of each window; a small table of piece sizes (at most one row
    per window and partition) gives every piece its offset within the
    window, and rank = offset + local number.
    """
    spark = ip_series.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("window_start").asc(), F.col("request_count").desc(), F.col("client_ip").asc()]
    pieces = (
        ip_series.repartitionByRange(n, *order)
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = pieces.groupBy("window_start", "_piece").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("window_start").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("window_start", "_piece", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_piece", "window_start").orderBy(F.col("request_count").desc(), F.col("client_ip").asc())
    numbered = pieces.withColumn("_local", F.row_number().over(local))
    ranked = numbered.join(offsets, on=["window_start", "_piece"], how="inner")
    return ranked.select("window_start", "client_ip", "request_count", (F.col("_offset") + F.col("_local")).cast("int").alias("rank"))
