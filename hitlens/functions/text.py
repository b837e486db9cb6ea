"""Latin-1 decoding and whitespace stripping of raw log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a log line: space, tab, CR, LF, VT, FF.
_STRIP_PATTERN = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+\z"


def latin1(raw: Column) -> Column:
    """Decode bytes as ISO-8859-1: each byte becomes the character of that code."""
    return F.decode(raw, "ISO-8859-1")


def strip_ws(text: Column) -> Column:
    """Strip space, tab, CR, LF, VT and FF from both ends.

    Spark's ``trim`` removes spaces only, so a regex does the job.
    """
    return F.regexp_replace(text, _STRIP_PATTERN, "")
