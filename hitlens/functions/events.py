"""The request-event record and decoding of JSON event messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.isotime import parse_event_instant

# The fixed eight-field event carried by messages and written by the log parser.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)
EVENT_FIELDS = tuple(f.name for f in EVENT_SCHEMA.fields)

UNDECODABLE = "undecodable"
BAD_TIME = "bad_time"


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object.

    The JSON reader ignores whatever follows the first value, so the text is
    also taken as the content of an array, which must then have one element.
    """
    as_object = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"})
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce((elements == 1) & as_object.isNotNull(), F.lit(False))


def decode_event(text: Column) -> Column:
    """Struct of the eight event fields; absent or mistyped fields are null.

    Parsing keeps the fields that fit even when another field has the wrong
    type (for example ``"status": "200"`` leaves the other seven intact).
    """
    return F.from_json(text, EVENT_SCHEMA, {"mode": "PERMISSIVE"})


def event_time_of(timestamp_text: Column) -> Column:
    return parse_event_instant(timestamp_text)


def encode_event(*, host, client_ip, timestamp, method, path, protocol, status, bytes_) -> Column:
    """JSON text of an event, fields in the fixed order."""
    return F.to_json(
        F.struct(
            host.alias("host"),
            client_ip.alias("client_ip"),
            timestamp.alias("timestamp"),
            method.alias("method"),
            path.alias("path"),
            protocol.alias("protocol"),
            status.alias("status"),
            bytes_.alias("bytes"),
        )
    )
