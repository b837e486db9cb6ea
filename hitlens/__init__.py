"""hitlens: web access-log analytics on Spark.

Parses Common Log Format lines and JSON request events, counts them per
event-time window by path, client IP and status class, flags traffic and
error spikes, and answers range, top-N and daily anomaly lookups -- one at a
time or for a whole table of typed requests.  Batch jobs and Structured
Streaming jobs share the same DataFrame transforms.
"""

from hitlens.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
