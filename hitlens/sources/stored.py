"""Schemas of the tables the jobs write, for reading them back.

Reading with the schema given (instead of inferring it from files) works
for a table that holds no rows yet and never samples files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERIES = "series string, subject string, window_start timestamp, hit_count bigint, byte_total bigint, day date"
PATH_METRICS = "path string, window_start timestamp, hit_count bigint, byte_total bigint, day date"
IP_METRICS = "client_ip string, window_start timestamp, request_count bigint, day date"
STATUS_METRICS = "status_class string, window_start timestamp, count bigint, day date"
LEADERBOARD = "window_start timestamp, client_ip string, request_count bigint, rank int, day date"
ANOMALIES = "window_start timestamp, metric string, subject string, value bigint, threshold bigint, day date"
COMPACTED = "subject string, window_start timestamp, hit_count bigint, byte_total bigint, batch_id bigint, series string, day date"
LANDED_EVENTS = (
    "line_id bigint, host string, client_ip string, event_time timestamp, method string, path string, "
    "protocol string, status int, bytes bigint, status_class string, day date"
)
LANDED_MESSAGES = (
    "partition int, offset bigint, host string, client_ip string, timestamp string, method string, path string, "
    "protocol string, status int, bytes bigint, event_time timestamp, day date"
)
DECODED_MESSAGES = (
    "partition int, offset bigint, host string, client_ip string, timestamp string, method string, path string, "
    "protocol string, status int, bytes bigint, event_time timestamp"
)
MESSAGES = "line_id bigint, key string, value string"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files that a streaming job wrote (partition columns included in ``schema``)."""
    return spark.read.schema(schema).parquet(path)
