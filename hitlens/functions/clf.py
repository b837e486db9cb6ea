"""Common Log Format grammar, field capture and checks.

A line is ``host ident user [time] "method path protocol" status bytes``.
Tokens are separated by runs of whitespace; the protocol is whatever follows
the whitespace after the path up to the closing quote (it may be empty and
may contain spaces); status is three digits or ``-``; bytes is digits or
``-``.  Lines outside this grammar are rejected as malformed, then the time
and the host are checked in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of each captured field, in line order.
FIELDS = {
    "host": r"\S+",
    "time_text": r"[^\]]+",
    "method": r"\S+",
    "path": r"\S+",
    "protocol": r'[^"]*',
    "status_text": r"\d{3}|-",
    "bytes_text": r"\d+|-",
}
FIELD_NAMES = tuple(FIELDS)
# A whole line; each blank stands for a run of whitespace.
LINE_LAYOUT = r'{host} \S+ \S+ \[{time_text}\] "{method} {path} {protocol}" {status_text} {bytes_text}'
LINE_PATTERN = r"\A" + LINE_LAYOUT.replace(" ", r"\s+").format(**{name: f"({p})" for name, p in FIELDS.items()}) + r"\z"

# Bracketed time: dd/Mon/yyyy:HH:mm:ss, one space, then a +hhmm or -hhmm offset.
TIME_PATTERN = r'^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z'
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Hosts accepted as client addresses: four dot-separated groups of 1-3 digits.
IP_HOST_PATTERN = r'^\d{1,3}(\.\d{1,3}){3}\z'

# A method made only of letters is kept; anything else becomes UNKNOWN.
LETTERS_PATTERN = r'^\p{L}+\z'
UNKNOWN_METHOD = "UNKNOWN"

# Reject reasons, in the order the checks run.
MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"
NON_IP_HOST = "non_ip_host"
ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, MALFORMED, BAD_TIMESTAMP, NON_IP_HOST)

# Separator placed between captured groups.  It is a Unicode noncharacter,
# so it never occurs in Latin-1 decoded text and a non-matching line (left
# unchanged by the replacement) always splits into a single piece.
_SEP = "￿"
_TEMPLATE = _SEP.join(f"${i}" for i in range(1, 8))


def capture_fields(text: Column) -> Column:
    """Array of the seven captured fields, or a one-element array on no match.

    One regex evaluation captures all groups (instead of seven
    ``regexp_extract`` calls), which matters on the hottest expression of
    the parse.
    """
    return F.split(F.regexp_replace(text, LINE_PATTERN, _TEMPLATE), _SEP)


def fields_matched(parts: Column) -> Column:
    return F.size(parts) == 7


def field(parts: Column, i: int) -> Column:
    """The i-th captured field (0-based), null when the line did not match."""
    return F.when(fields_matched(parts), parts.getItem(i))


def parse_clf_time(time_text: Column) -> Column:
    """UTC instant of a ``dd/Mon/yyyy:HH:mm:ss +hhmm`` time, or null.

    The local part is parsed strictly (real calendar dates only, English
    month abbreviations in any case) and the offset is applied as
    arithmetic, so every offset below 24 hours works, not only the +-18:00
    that java.time accepts.  Year 0000 is refused.
    """
    shaped = time_text.rlike(TIME_PATTERN)
    local = F.try_to_timestamp(F.concat(F.substring(time_text, 1, 20), F.lit(" +0000")), F.lit(TIME_FORMAT))
    sign = F.when(F.substring(time_text, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(time_text, 23, 2).try_cast("int")
    off_m = F.substring(time_text, 25, 2).try_cast("int")
    offset_ok = (off_h <= 23) & (off_m <= 59)
    year_ok = F.substring(time_text, 8, 4) != "0000"
    offset_s = sign * (off_h * 3600 + off_m * 60)
    return F.when(shaped & offset_ok & year_ok, F.timestamp_add("SECOND", -offset_s, local))


def is_ip_host(host: Column) -> Column:
    return host.rlike(IP_HOST_PATTERN)


def dash_to_zero(text: Column, type_name: str) -> Column:
    """``-`` becomes 0; digits are cast (null if they overflow the type)."""
    return F.when(text == "-", F.lit(0).cast(type_name)).otherwise(text.try_cast(type_name))


def normalise_method(method: Column) -> Column:
    return F.when(method.rlike(LETTERS_PATTERN), method).otherwise(F.lit(UNKNOWN_METHOD))
