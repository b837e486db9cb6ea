"""Public record shapes of lookup results: camel-case fields, UTC ISO instants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.isotime import utc_text


def path_records(rows: DataFrame) -> DataFrame:
    return rows.select(
        "path", utc_text(F.col("window_start")).alias("windowStart"), F.col("hit_count").alias("hitCount"), F.col("byte_total").alias("byteTotal")
    )


def ip_records(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("client_ip").alias("clientIp"), utc_text(F.col("window_start")).alias("windowStart"), F.col("request_count").alias("requestCount"))


def status_records(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("status_class").alias("statusClass"), utc_text(F.col("window_start")).alias("windowStart"), F.col("count"))


def top_ip_records(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("client_ip").alias("clientIp"), F.col("request_count").alias("requestCount"))


def anomaly_records(rows: DataFrame) -> DataFrame:
    return rows.select(utc_text(F.col("window_start")).alias("windowStart"), "metric", "subject", "value", "threshold")


def write_json_records(records: DataFrame, path: str, bounded: bool = True) -> None:
    """Write records as JSON lines (one object per row), replacing ``path``.

    ``bounded`` records are small lookup answers, written as a single file.
    Others, sorted, give part files whose names follow the order of the rows.
    Null fields are written as JSON null rather than dropped.
    """
    (records.coalesce(1) if bounded else records).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
