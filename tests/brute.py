"""Plain-Python restatements of the parsing and counting rules, used as test oracles.

Row-at-a-time and deliberately simple: they spell out the rules a second
time so the Spark jobs can be compared against them on whole tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

TIME = re.compile(r'^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\Z', re.ASCII)
HOST = re.compile(r'^\d{1,3}(\.\d{1,3}){3}\Z', re.ASCII)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
UTC = timezone.utc
BLANK, DIGITS = r"[ \t\r\n\x0b\x0c]+", set("0123456789")


def clf_time(text: str):
    m = TIME.match(text)
    if not m:
        return None
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    if mon.lower() not in MONTHS or int(oh) > 23 or int(om) > 59:
        return None
    try:
        local = datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss), tzinfo=UTC)
    except ValueError:
        return None
    off = timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return (local - off).replace(tzinfo=None)


def take_apart(text: str):
    """Host, time, method, path, protocol, status and bytes of a line, or None."""
    words = re.split(BLANK, text, maxsplit=3)
    if len(words) < 4 or not words[0] or not words[3].startswith("["):
        return None
    time_text, bracket, request = words[3][1:].partition("]")
    if not time_text or not bracket or not re.match(BLANK + '"', request):
        return None
    inside, _, numbers = request[request.index('"') + 1:].rpartition('"')
    parts = re.split(BLANK, inside, maxsplit=2)
    blank, *numbers = re.split(BLANK, numbers)
    if len(parts) < 3 or not parts[0] or '"' in parts[2] or blank or len(numbers) != 2:
        return None
    status, size = numbers
    if not (status == "-" or len(status) == 3 and set(status) <= DIGITS) or not (size == "-" or size and set(size) <= DIGITS):
        return None
    return words[0], time_text, *parts, status, size


def parse(raw: bytes):
    """(reason, fields) where fields is a dict for matched lines."""
    found = take_apart(raw.decode("latin-1").strip(" \t\r\n\x0b\x0c"))
    if found is None:
        return "malformed", None
    host, ts, method, path, proto, status, nbytes = found
    fields = dict(host=host, time_text=ts, method=method, path=path, protocol=proto, status_text=status, bytes_text=nbytes)
    t = clf_time(ts)
    fields["event_time"] = t
    if t is None:
        return "bad_timestamp", fields
    if not HOST.match(host):
        return "non_ip_host", fields
    fields["status"] = 0 if status == "-" else int(status)
    fields["bytes"] = 0 if nbytes == "-" else int(nbytes)
    fields["method_norm"] = method if method.isalpha() else "UNKNOWN"
    return None, fields


def lines(folder: str):
    t = pq.read_table(f"{folder}/access_lines.parquet").to_pylist()
    return [(r["line_id"], r["file_name"], r["line"]) for r in t]


def window_start(t: datetime) -> datetime:
    epoch = datetime(1970, 1, 1)
    secs = int((t - epoch).total_seconds() // 600) * 600
    return epoch + timedelta(seconds=secs)


def accepted_events(folder: str):
    out = []
    for line_id, _, raw in lines(folder):
        reason, f = parse(raw)
        if reason is None:
            out.append(dict(line_id=line_id, **f))
    return out


def series_counts(events, key):
    c = Counter()
    b = Counter()
    for e in events:
        k = key(e)
        if k is None:
            continue
        w = window_start(e["event_time"])
        c[(k, w)] += 1
        b[(k, w)] += e.get("bytes") or 0
    return c, b


def status_class(status):
    return None if status is None else f"{int(status / 100)}xx"


def decode_message(value: bytes):
    """Fields of one message value, or None when it is not one JSON object."""
    if value is None:
        return None
    try:
        d = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(d, dict):
        return None
    out = {}
    for k in ("host", "client_ip", "timestamp", "method", "path", "protocol"):
        v = d.get(k)
        out[k] = v if v is None or isinstance(v, str) else json.dumps(v)
    for k in ("status", "bytes"):
        v = d.get(k)
        out[k] = v if isinstance(v, int) and not isinstance(v, bool) else None
    return out


EVENT_TIME = re.compile(r'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z', re.ASCII)


def message_time(text):
    if not isinstance(text, str) or not EVENT_TIME.match(text):
        return None
    t = text[:-1] + "+00:00" if text.endswith("Z") else text
    try:
        ts = datetime.fromisoformat(t)
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC).replace(tzinfo=None)
