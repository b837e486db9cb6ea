"""Checks of single-lookup arguments, with the public error messages.

Bulk requests apply the same rules as column expressions
(:mod:`hitlens.operators.requests`); a single lookup checks its arguments
on the driver before building a plan and raises ``ValueError``.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from hitlens.functions.isotime import ARG_INSTANT_PATTERN, DAY_PATTERN

# Public error messages of the lookup rules, in evaluation order.
MSG_UNKNOWN_METRIC = "could not map question to a known metric"
MSG_MISSING = "invalid or missing parameter"
MSG_BLANK_PATH = "path must not be blank"
MSG_BAD_IP = "ip must be a valid IPv4 address"
MSG_BAD_STATUS = "statusClass must be one of: 1xx 2xx 3xx 4xx 5xx"
MSG_BAD_FROM = "invalid ISO-8601 value for parameter: from"
MSG_BAD_TO = "invalid ISO-8601 value for parameter: to"
MSG_TO_BEFORE_FROM = "to must not be before from"
MSG_BAD_WINDOW = "invalid ISO-8601 value for parameter: window"
MSG_BAD_N = "n must be between 1 and 100"
MSG_BAD_DAY = "invalid date for parameter: day (expected YYYY-MM-DD)"

# An IPv4 address: four groups of 1-3 digits, each at most 255 as a number.
IPV4_GROUPS = r'^[0-9]{1,3}(\.[0-9]{1,3}){3}\z'
MAX_IPV4_GROUP = 255
# Status classes a lookup accepts.
STATUS_CLASS_PATTERN = r'^[1-5]xx\z'
# Blank: empty or whitespace only.
BLANK_PATTERN = r'^\s*\z'


def _py(pattern: str) -> str:
    return pattern.replace(r"\z", r"\Z")


def parse_instant(text: str | None, message: str) -> datetime:
    """ISO-8601 instant; a missing zone means UTC.  Raises ``ValueError(message)``."""
    if text is None or not re.match(_py(ARG_INSTANT_PATTERN), text):
        raise ValueError(message)
    t = text.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        ts = datetime.fromisoformat(t)
    except ValueError as exc:
        raise ValueError(message) from exc
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def parse_day(text: str | None) -> date:
    if text is None or not re.match(_py(DAY_PATTERN), text):
        raise ValueError(MSG_BAD_DAY)
    try:
        return date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(MSG_BAD_DAY) from exc


def check_range(frm: str, to: str) -> tuple[datetime, datetime]:
    lo = parse_instant(frm, MSG_BAD_FROM)
    hi = parse_instant(to, MSG_BAD_TO)
    if hi < lo:
        raise ValueError(MSG_TO_BEFORE_FROM)
    return lo, hi


def check_path(path: str | None) -> str:
    if path is None:
        raise ValueError(MSG_MISSING)
    if re.match(_py(BLANK_PATTERN), path):
        raise ValueError(MSG_BLANK_PATH)
    return path


def check_ip(ip: str | None) -> str:
    if ip is None:
        raise ValueError(MSG_MISSING)
    if not re.match(_py(IPV4_GROUPS), ip) or max(map(int, ip.split("."))) > MAX_IPV4_GROUP:
        raise ValueError(MSG_BAD_IP)
    return ip


def check_status_class(value: str | None) -> str:
    if value is None:
        raise ValueError(MSG_MISSING)
    if not re.match(_py(STATUS_CLASS_PATTERN), value):
        raise ValueError(MSG_BAD_STATUS)
    return value


def check_n(n: int | None, max_n: int = 100) -> int:
    if n is None or not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= max_n:
        raise ValueError(MSG_BAD_N)
    return n
