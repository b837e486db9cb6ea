"""Ingest accounting and publication of accepted lines as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions import clf
from hitlens.functions.events import encode_event

# ISO-8601 rendering of the event instant with an explicit UTC offset.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"


def outcome_totals(lines: str | None = None) -> list[Column]:
    """Aggregates ``lines, accepted, malformed, bad_timestamp, non_ip_host`` over the outcome in ``reason``.

    A line has exactly one outcome, so the four counts add up to ``lines``.
    Rows that already stand for several lines name the column with their number.
    """
    number, reason = F.col(lines) if lines else F.lit(1), F.col("reason")

    def total(condition, name):
        return F.coalesce(F.sum(F.when(condition, number)), F.lit(0)).alias(name)

    rejected = [total(reason == name, name) for name in (clf.MALFORMED, clf.BAD_TIMESTAMP, clf.NON_IP_HOST)]
    return [total(F.lit(True), "lines"), total(reason.isNull(), clf.ACCEPTED), *rejected]


def outcome_counts(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``by...`` and :func:`outcome_totals` of classified lines (see ``classify_lines``)."""
    return classified.groupBy(*by).agg(*outcome_totals())


def to_messages(events: DataFrame) -> DataFrame:
    """``line_id, key, value``: each accepted event as a JSON message keyed by client IP.

    ``timestamp`` is the event instant in ISO-8601 with its UTC offset.
    """
    return events.select(
        "line_id",
        F.col("client_ip").alias("key"),
        encode_event(
            host=F.col("host"),
            client_ip=F.col("client_ip"),
            timestamp=F.date_format(F.col("event_time"), MESSAGE_TIME_FORMAT),
            method=F.col("method"),
            path=F.col("path"),
            protocol=F.col("protocol"),
            status=F.col("status"),
            bytes_=F.col("bytes"),
        ).alias("value"),
    )
