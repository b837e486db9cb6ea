"""Decoding keyed JSON event messages into typed events.

The message ``value`` is read as UTF-8 JSON with the fixed eight-field event
schema; the key is not used (``client_ip`` comes from the JSON).  A message
that is not one JSON object yields nulls in every field.  ``event_time`` is
derived from the ISO-8601 ``timestamp`` field; no offset means UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions import events as ev

DECODED_COLUMNS = ("partition", "offset", *ev.EVENT_FIELDS, "event_time")


def _once(value, name: str):
    """Compute ``value`` once per row as ``name`` behind a generator.

    Catalyst neither pushes filters through a generator's output nor
    copies the expression into them, so the JSON parse runs once per
    message, after any redistribution of the raw rows.
    """
    return F.explode(F.array(value)).alias(name)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep..., decodable, host .. bytes, event_time``."""
    text = F.col("value").cast("string")
    parsed = messages.select(
        *keep,
        _once(F.struct(ev.is_json_object(text).alias("ok"), ev.decode_event(text).alias("e")), "_d"),
    )
    fields = [F.when(F.col("_d.ok"), F.col(f"_d.e.{f}")).alias(f) for f in ev.EVENT_FIELDS]
    flat = parsed.select(*keep, F.col("_d.ok").alias("decodable"), *fields)
    return flat.select("*", _once(ev.event_time_of(F.col("timestamp")), "event_time"))


def message_outcome():
    """``undecodable``, ``bad_time`` or null (usable) for a decoded message."""
    return F.when(~F.col("decodable"), F.lit(ev.UNDECODABLE)).when(F.col("event_time").isNull(), F.lit(ev.BAD_TIME))


def reject_counts(decoded: DataFrame) -> DataFrame:
    """One row: ``messages, undecodable, bad_time, usable, null_client_ip, null_path, null_status``."""
    o = message_outcome()
    usable = o.isNull()
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(o == ev.UNDECODABLE).alias("undecodable"),
        F.count_if(o == ev.BAD_TIME).alias("bad_time"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & F.col("client_ip").isNull()).alias("null_client_ip"),
        F.count_if(usable & F.col("path").isNull()).alias("null_path"),
        F.count_if(usable & F.col("status").isNull()).alias("null_status"),
    )
