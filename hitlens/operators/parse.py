"""Parsing raw access-log lines into request events.

All checks are native expressions evaluated in the scan stage: one regex
pass captures the seven fields, then the time and the host are checked.
A line that fails gets the first failing check as its reason and never
fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions import clf
from hitlens.functions.text import latin1, strip_ws
from hitlens.functions.windows import status_class, utc_day, window_start

EVENT_COLUMNS = ("line_id", "host", "client_ip", "event_time", "method", "path", "protocol", "status", "bytes")


def decode_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, text``: each line decoded as Latin-1, unaltered."""
    return lines.select("line_id", "file_name", latin1(F.col("line")).alias("text"))


def _once(value, name: str):
    """Compute ``value`` once per row as column ``name``.

    A single-element ``explode`` is a generator, and Catalyst does not push
    filters or inline expressions through a generator's output.  Without it
    a filter on the outcome would be pushed down and the parse expressions
    copied into it, evaluating the line regex many times per row.
    """
    return F.explode(F.array(value)).alias(name)


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",), text_col: str | None = None) -> DataFrame:
    """Every line with its captured fields, parsed event columns and outcome.

    ``lines`` holds a binary ``line`` column (or a decoded text column named
    by ``text_col``).  Output columns: ``keep``, ``matched``, the seven raw
    fields (null when the grammar fails), the typed event columns, and
    ``reason`` (null for accepted lines).
    """
    text = F.col(text_col) if text_col else latin1(F.col("line"))
    staged = lines.select(*keep, _once(clf.capture_fields(strip_ws(text)), "_parts"))
    raw = staged.select(
        *keep,
        clf.fields_matched(F.col("_parts")).alias("matched"),
        *[clf.field(F.col("_parts"), i).alias(name) for i, name in enumerate(clf.FIELD_NAMES)],
    )
    timed = raw.select("*", _once(clf.parse_clf_time(F.col("time_text")), "event_time"))
    return timed.select(
        "*",
        F.col("host").alias("client_ip"),
        clf.normalise_method(F.col("method")).alias("method_norm"),
        clf.dash_to_zero(F.col("status_text"), "int").alias("status"),
        clf.dash_to_zero(F.col("bytes_text"), "bigint").alias("bytes"),
        F.when(~F.col("matched"), F.lit(clf.MALFORMED))
        .when(F.col("event_time").isNull(), F.lit(clf.BAD_TIMESTAMP))
        .when(~clf.is_ip_host(F.col("host")), F.lit(clf.NON_IP_HOST))
        .alias("reason"),
    )


def clf_fields(lines: DataFrame) -> DataFrame:
    """Raw text of the seven fields of every line that fits the grammar."""
    c = classify_lines(lines)
    return c.filter("matched").select("line_id", *clf.FIELD_NAMES)


def clf_timestamps(lines: DataFrame) -> DataFrame:
    """``line_id, time_text, event_time`` for every line that fits the grammar."""
    c = classify_lines(lines)
    return c.filter("matched").select("line_id", "time_text", "event_time")


def accepted_events(classified: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The accepted ones of classified lines as typed request events."""
    return classified.filter(F.col("reason").isNull()).select(
        *keep,
        "host",
        "client_ip",
        "event_time",
        F.col("method_norm").alias("method"),
        "path",
        "protocol",
        "status",
        "bytes",
    )


def parse_events(lines: DataFrame, keep: tuple[str, ...] = ("line_id",), text_col: str | None = None) -> DataFrame:
    """Accepted lines as typed request events; rejected lines are dropped."""
    return accepted_events(classify_lines(lines, keep=keep, text_col=text_col), keep)


def reject_reasons(lines: DataFrame) -> DataFrame:
    """``line_id, reason`` for every line that is not accepted."""
    c = classify_lines(lines)
    return c.filter(F.col("reason").isNotNull()).select("line_id", "reason")


def outcome(reason_col: str = "reason"):
    """``accepted`` or the reject reason, for accounting."""
    return F.coalesce(F.col(reason_col), F.lit(clf.ACCEPTED))


def enrich(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``status_class``, ``window_start`` and ``day`` (UTC date of the window)."""
    return events.withColumn("status_class", status_class(F.col("status"))).withColumn(
        "window_start", window_start(F.col("event_time"), settings)
    ).withColumn("day", utc_day(F.col("window_start")))
