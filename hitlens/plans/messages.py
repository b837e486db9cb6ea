"""Batch jobs over the event message table (the stream's topic as a table)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import utc_day
from hitlens.operators import anomalies as anom
from hitlens.operators import decode, metrics
from hitlens.session import fresh_folder, use_utc
from hitlens.sources.stored import LANDED_MESSAGES
from hitlens.sources.tables import event_messages
from hitlens.sources.versions import read_current, replace_table


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages decoded with the event schema, plus ``decodable``."""
    use_utc(spark)
    return decode.decode_messages(event_messages(spark, data_dir))


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as typed event fields plus ``event_time``."""
    return decoded(spark, data_dir).select(*decode.DECODED_COLUMNS)


def message_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of undecodable, time-less and usable messages, and usable ones missing a key."""
    return decode.reject_counts(decoded(spark, data_dir))


def message_window_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The three window series recounted from the messages in one aggregation."""
    usable = decoded(spark, data_dir).filter(F.col("event_time").isNotNull())
    return metrics.all_series(usable, settings)


def message_anomalies(
    spark: SparkSession, data_dir: str, ip_floor: int = DEFAULTS.ip_floor, status_floor: int = DEFAULTS.status_floor
) -> DataFrame:
    """Spike rules over the series recounted from the messages."""
    return anom.series_anomalies(message_window_metrics(spark, data_dir), ip_floor, status_floor)


def land_decoded_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land usable events partitioned by UTC day; quarantine the rest with a reason.

    Writes ``out/events`` (partitioned by ``day``) and ``out/quarantine``
    (``partition, offset, value, reason``), replacing earlier output,
    and returns the landed events read back.
    """
    use_utc(spark)
    out = out or fresh_folder(spark, "landed-messages")
    msgs = event_messages(spark, data_dir)
    d = decode.decode_messages(msgs, keep=("partition", "offset", "value")).withColumn("reason", decode.message_outcome())
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed = d.filter(F.col("reason").isNull()).select(*decode.DECODED_COLUMNS, utc_day(F.col("event_time")).alias("day"))
        replace_table(landed, f"{out}/events", "partition", "offset")
        quarantine = d.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        d.unpersist()
    stored = read_current(spark, f"{out}/events", LANDED_MESSAGES)
    return stored.select(*decode.DECODED_COLUMNS, "day")
