"""ISO-8601 parsing of typed arguments and ISO rendering of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted argument times: a date alone, or a date, 'T' or a space, hh:mm,
# optional :ss with an optional fraction, and an optional Z or +hh:mm/-hh:mm.
ARG_INSTANT_PATTERN = r'^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z'
# Event times in messages: date 'T' time with optional fraction and zone.
EVENT_INSTANT_PATTERN = r'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z'
# Days: YYYY-MM-DD only.
DAY_PATTERN = r'^\d{4}-\d{2}-\d{2}\z'
_ZONE_AT_END = r'(Z|[+-]\d{2}:\d{2})\z'
_MINUTES_ONLY = r'^(.{10}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z'

# Public record format of an instant: ISO-8601 in UTC with a literal Z.
UTC_RECORD_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _instant(text: Column) -> Column:
    """Parse an already shape-checked ISO text; a missing zone means UTC."""
    zoned = F.when(text.rlike(_ZONE_AT_END), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def parse_arg_instant(text: Column) -> Column:
    """Instant of a typed argument, or null for anything but the ISO shapes.

    The shape is checked first: Spark's lenient parser would otherwise
    accept a bare year, a bare time or words such as ``yesterday``.
    """
    full = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00"))).otherwise(text)
    with_seconds = F.regexp_replace(full, _MINUTES_ONLY, "$1:00$2")
    return F.when(text.rlike(ARG_INSTANT_PATTERN), _instant(with_seconds))


def parse_event_instant(text: Column) -> Column:
    """Instant of a message's ISO event time, or null for other shapes."""
    return F.when(text.rlike(EVENT_INSTANT_PATTERN), _instant(text))


def parse_day(text: Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text naming a real day, else null."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_text(ts: Column) -> Column:
    """``2025-09-10T14:20:00Z`` rendering of an instant."""
    return F.date_format(ts, UTC_RECORD_FORMAT)


def literal_instant(text: str) -> Column:
    """A fixed ISO instant as a timestamp literal (zone-aware)."""
    return F.to_timestamp(F.lit(text))
