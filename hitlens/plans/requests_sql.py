"""SQL statements (DuckDB dialect) of the bulk request jobs.

Views ``lookup_requests`` and ``access_lines`` carry the inputs.  The
window series come from :mod:`hitlens.plans.access_log_sql` and the typed,
validated requests from :mod:`hitlens.plans.oracles`.
"""

from hitlens.plans.access_log_sql import BACKFILL_ACCESS_METRICS_SQL, IP_LEADERBOARD_SQL, WINDOW_ANOMALIES_SQL
from hitlens.plans.oracles import REQUEST_NORMALISATION_SQL, REQUEST_VALIDATION_SQL

# Valid requests with their typed arguments and the series a range lookup reads.
_VALID = f"""
SELECT n.*, CASE n.tool WHEN 'count_hits' THEN 'path' WHEN 'ip_volume' THEN 'ip'
                        WHEN 'status_distribution' THEN 'status' END AS series
FROM ({REQUEST_NORMALISATION_SQL}) n JOIN ({REQUEST_VALIDATION_SQL}) v USING (request_id)
WHERE v.error IS NULL
"""

_MATCHES = f"""
SELECT q.request_id, q.tool, s.window_start, s.hit_count, s.byte_total
FROM ({_VALID}) q JOIN ({BACKFILL_ACCESS_METRICS_SQL}) s
  ON s.series = q.series AND s.subject = q.subject AND s.window_start BETWEEN q.from_ts AND q.to_ts
WHERE q.series IS NOT NULL
"""

BULK_RANGE_ROWS_SQL = f"""
SELECT request_id, window_start, hit_count AS value, CASE WHEN tool = 'count_hits' THEN byte_total END AS byte_total
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC) AS rn FROM ({_MATCHES}))
WHERE rn <= 10000
"""

BULK_RANGE_TOTALS_SQL = f"""
SELECT request_id, CAST(sum(hit_count) AS BIGINT) AS total,
       CASE WHEN any_value(tool) = 'count_hits' THEN CAST(sum(coalesce(byte_total, 0)) AS BIGINT) END AS total_bytes,
       CAST(count(*) AS BIGINT) AS windows_aggregated
FROM ({_MATCHES}) GROUP BY request_id
"""

BULK_WIDEN_EMPTY_SQL = f"""
WITH q AS (SELECT * FROM ({_VALID}) WHERE series IS NOT NULL),
t AS ({BULK_RANGE_TOTALS_SQL}),
s AS ({BACKFILL_ACCESS_METRICS_SQL}),
w AS (
  SELECT q.request_id, CAST(sum(s.hit_count) AS BIGINT) AS total,
         CASE WHEN any_value(q.tool) = 'count_hits' THEN CAST(sum(coalesce(s.byte_total, 0)) AS BIGINT) END AS total_bytes,
         CAST(count(s.window_start) AS BIGINT) AS windows_aggregated
  FROM q LEFT JOIN s ON s.series = q.series AND s.subject = q.subject
    AND s.window_start BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'
  WHERE q.request_id NOT IN (SELECT request_id FROM t)
  GROUP BY q.request_id
)
SELECT request_id, false AS widened, total, total_bytes, windows_aggregated FROM t
UNION ALL
SELECT request_id, true, CASE WHEN windows_aggregated > 0 THEN total END,
       CASE WHEN windows_aggregated > 0 THEN total_bytes END, windows_aggregated FROM w
"""

BULK_TOP_IPS_SQL = f"""
SELECT q.request_id, b.client_ip, b.request_count, b.rank
FROM ({_VALID}) q JOIN ({IP_LEADERBOARD_SQL}) b ON b.window_start = q.window_ts AND b.rank <= q.n_final
WHERE q.tool = 'top_ips'
"""

BULK_DAY_ANOMALIES_SQL = f"""
SELECT q.request_id, a.window_start, a.metric, a.subject, a.value, a.threshold
FROM ({_VALID}) q JOIN ({WINDOW_ANOMALIES_SQL}) a ON a.day = q.day_date
WHERE q.tool = 'list_anomalies'
"""

REQUEST_ANSWER_ROWS_SQL = f"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC) AS INTEGER) AS row_no,
       q.tool, r.window_start, q.subject, r.value, r.byte_total, CAST(NULL AS VARCHAR) AS metric, CAST(NULL AS BIGINT) AS threshold
FROM ({BULK_RANGE_ROWS_SQL}) r JOIN ({_VALID}) q USING (request_id)
UNION ALL
SELECT request_id, r.rank, q.tool, q.window_ts, r.client_ip, r.request_count, NULL, NULL, NULL
FROM ({BULK_TOP_IPS_SQL}) r JOIN ({_VALID}) q USING (request_id)
UNION ALL
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, metric, subject) AS INTEGER),
       'list_anomalies', window_start, subject, value, NULL, metric, threshold
FROM ({BULK_DAY_ANOMALIES_SQL})
"""
