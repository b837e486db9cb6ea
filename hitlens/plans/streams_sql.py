"""SQL statements (DuckDB dialect) of the continuous jobs' final results.

When the whole input arrives in one micro-batch, the continuous jobs keep
exactly the batch totals; these statements state those totals over the
views ``event_messages``, ``access_lines`` and ``window_updates``.
"""

from hitlens.plans.access_log_sql import BACKFILL_ACCESS_METRICS_SQL, CLASSIFIED_SQL
from hitlens.plans.oracles import (
    COMPACT_WINDOW_UPDATES_SQL,
    DECODE_EVENT_MESSAGES_SQL,
    MESSAGE_ANOMALIES_SQL,
    MESSAGE_REJECT_COUNTS_SQL,
    MESSAGE_WINDOW_METRICS_SQL,
)

STREAM_ACCESS_METRICS_SQL = MESSAGE_WINDOW_METRICS_SQL
STREAM_PATH_METRICS_SQL = f"""
SELECT subject AS path, window_start, hit_count, byte_total FROM ({MESSAGE_WINDOW_METRICS_SQL}) WHERE series = 'path'
"""
STREAM_IP_METRICS_SQL = f"""
SELECT subject AS client_ip, window_start, hit_count AS request_count FROM ({MESSAGE_WINDOW_METRICS_SQL}) WHERE series = 'ip'
"""
STREAM_STATUS_METRICS_SQL = f"""
SELECT subject AS status_class, window_start, hit_count AS count FROM ({MESSAGE_WINDOW_METRICS_SQL}) WHERE series = 'status'
"""
STREAM_TOP_IPS_SQL = f"""
SELECT window_start, client_ip, request_count,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, client_ip) AS INTEGER) AS rank
FROM ({STREAM_IP_METRICS_SQL})
"""
STREAM_ANOMALIES_SQL = MESSAGE_ANOMALIES_SQL
STREAM_DECODE_MESSAGES_SQL = DECODE_EVENT_MESSAGES_SQL
STREAM_LATE_DROPS_SQL = f"SELECT usable, usable AS counted, CAST(0 AS BIGINT) AS dropped FROM ({MESSAGE_REJECT_COUNTS_SQL})"
STREAM_UPSERT_SINK_SQL = COMPACT_WINDOW_UPDATES_SQL
STREAM_LOG_LINES_METRICS_SQL = BACKFILL_ACCESS_METRICS_SQL
STREAM_INGEST_COUNTS_SQL = f"""
SELECT o.outcome, CAST(count(c.line_id) AS BIGINT) AS lines
FROM (VALUES ('accepted'), ('malformed'), ('bad_timestamp'), ('non_ip_host')) o(outcome)
LEFT JOIN ({CLASSIFIED_SQL}) c ON coalesce(c.reason, 'accepted') = o.outcome
GROUP BY o.outcome
"""
