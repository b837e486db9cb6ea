"""Continuous jobs over raw log lines: windows that future-dated lines can't spoil, and counts per file.

A line dated far ahead would move the watermark there and make every later line
late. Such lines are set aside in a table of their own, without a watermark, and
are counted from there. So the watermark follows ordinary lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.isotime import literal_instant
from hitlens.operators import ingest, metrics, parse
from hitlens.sources.stored import read_written
from hitlens.streaming import jobs, upsert

FUTURE_LINES, FILE_UPDATES = "future_lines", "file_updates"
TIMELY, FUTURE = "timely", "future_dated"
FUTURE_SCHEMA = "line_id bigint, event_time timestamp, client_ip string, path string, status int, bytes bigint"
FILE_KEY, FILE_VALUES = ("file_name",), ("lines", "accepted", "malformed", "bad_timestamp", "non_ip_host")
FILE_SCHEMA = "file_name string, " + ", ".join(f"{name} bigint" for name in FILE_VALUES)


def start_setting_aside(
    lines: DataFrame, future_from: str, store: str, checkpoint: str, settings: Settings = DEFAULTS,
    trigger: str = "available_now", state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Count windows of lines dated before ``future_from``, a window start, and set the others aside.

    Three queries read the lines: window counts, the table of future-dated
    lines, and the number of lines of either kind. Each has its own checkpoint.
    """
    events = parse.parse_events(lines)
    ahead = F.col("event_time") >= literal_instant(future_from)
    kinds = events.select(F.when(ahead, FUTURE).otherwise(TIMELY).alias("outcome"))
    columns = [c.split()[0] for c in FUTURE_SCHEMA.split(", ")]
    return [
        jobs.start_metrics(events.where(~ahead), store, f"{checkpoint}/windows", settings, trigger, state_partitions=state_partitions),
        jobs.start_file_sink(events.where(ahead).select(*columns), f"{store}/{FUTURE_LINES}", f"{checkpoint}/future", trigger=trigger),
        jobs.start_accounting(kinds, store, f"{checkpoint}/kinds", trigger),
    ]


def all_windows(spark: SparkSession, store: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Current window counts of all lines, future-dated ones included."""
    timely = jobs.stored_series(spark, store).where(F.col("series").isin(*metrics.SERIES))
    return timely.unionByName(metrics.all_series(read_written(spark, f"{store}/{FUTURE_LINES}", FUTURE_SCHEMA), settings))


def set_aside_and_dropped(spark: SparkSession, store: str) -> DataFrame:
    """One row: accepted lines that were ``future_dated``, and those ``dropped`` as late."""
    kinds = jobs.stored_outcomes(spark, store, (TIMELY, FUTURE)).select(F.col("outcome").alias("kind"), F.col("lines").alias("n"))
    counted = jobs.stored_series(spark, store).where(F.col("series") == metrics.EVENTS).select(F.lit("counted").alias("kind"), F.col("hit_count").alias("n"))
    n = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return kinds.unionByName(counted).agg(n(FUTURE).alias("future_dated"), (n(TIMELY) - n("counted")).alias("dropped"))


def start_file_counts(
    lines: DataFrame, store: str, checkpoint: str, trigger: str = "available_now", state_partitions: int | None = None,
) -> StreamingQuery:
    """Running numbers of accepted and rejected lines per log file; every line counts once, late or not."""
    counts = ingest.outcome_counts(parse.classify_lines(lines, keep=("file_name",)), by=("file_name",))
    return jobs.start_upserts(counts, f"{store}/{FILE_UPDATES}", checkpoint, trigger, state_partitions)


def file_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current counts of every log file."""
    return upsert.current(spark, f"{store}/{FILE_UPDATES}", FILE_SCHEMA, FILE_KEY, FILE_VALUES)
