"""SQL statements (DuckDB dialect) of the reports, at their default parameters.

The views ``access_lines``, ``event_messages`` and ``window_updates`` carry the inputs.
"""

from hitlens.plans.access_log_sql import BACKFILL_ACCESS_METRICS_SQL, PARSE_CLF_EVENTS_SQL, error_status_spikes_sql, ip_request_spikes_sql
from hitlens.plans.oracles import COMPACT_WINDOW_UPDATES_SQL, MESSAGE_WINDOW_METRICS_SQL


def anomaly_traffic_sql(ip_floor: int = 500, status_floor: int = 200) -> str:
    return f"""
WITH e AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS w, (status // 100) || 'xx' AS class
  FROM ({PARSE_CLF_EVENTS_SQL})
), a AS ({ip_request_spikes_sql(ip_floor)} UNION ALL {error_status_spikes_sql(status_floor)})
SELECT a.window_start, a.metric, a.subject, e.path, count(*) AS requests, count(DISTINCT e.client_ip) AS clients,
       CAST(sum(e.bytes) AS BIGINT) AS byte_total
FROM a JOIN e ON e.w = a.window_start AND a.subject = CASE a.metric WHEN 'ip_request_spike' THEN e.client_ip ELSE e.class END
GROUP BY ALL
"""


ANOMALY_TRAFFIC_SQL = anomaly_traffic_sql()

DAILY_TRAFFIC_SQL = f"""
WITH e AS (SELECT *, CAST(event_time AS DATE) AS day FROM ({PARSE_CLF_EVENTS_SQL})),
p AS (SELECT day, path, count(*) AS n, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path) AS place FROM e GROUP BY day, path),
c AS (SELECT day, client_ip, count(*) AS n, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, client_ip) AS place FROM e GROUP BY day, client_ip),
d AS (
  SELECT day, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS byte_total, count(DISTINCT client_ip) AS clients,
         count(*) FILTER (WHERE status // 100 = 4) AS client_errors, count(*) FILTER (WHERE status // 100 = 5) AS server_errors
  FROM e GROUP BY day
)
SELECT d.*, p.path, p.n, c.client_ip, c.n
FROM d JOIN p ON p.day = d.day AND p.place = 1 JOIN c ON c.day = d.day AND c.place = 1
"""

CLIENT_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER t > INTERVAL 30 MINUTE, true) AS opens
  FROM ({PARSE_CLF_EVENTS_SQL}) WINDOW t AS (PARTITION BY client_ip ORDER BY event_time, line_id)
), s AS (SELECT *, count_if(opens) OVER (PARTITION BY client_ip ORDER BY event_time, line_id) AS visit FROM e)
SELECT client_ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS byte_total, count(DISTINCT path) AS paths,
       first(path ORDER BY event_time, line_id) AS entry_path, last(path ORDER BY event_time, line_id) AS exit_path
FROM s GROUP BY client_ip, visit
"""

UNUSUAL_WINDOWS_SQL = f"""
WITH s AS ({BACKFILL_ACCESS_METRICS_SQL}), t AS (
  SELECT series, subject, window_start, hit_count AS value,
         CAST(sum(hit_count) OVER (PARTITION BY series, subject ORDER BY window_start
           RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING) AS BIGINT) - hit_count AS surrounding
  FROM s
)
SELECT * FROM t WHERE value >= 20 AND 144 * value >= 5 * surrounding
"""

RECONCILE_STORED_WINDOWS_SQL = f"""
WITH r AS (SELECT 'metrics_by_' || series AS series, subject, window_start, hit_count, byte_total FROM ({MESSAGE_WINDOW_METRICS_SQL})),
s AS (SELECT series, subject, CAST(window_start AS TIMESTAMP) AS window_start, hit_count, byte_total FROM ({COMPACT_WINDOW_UPDATES_SQL})),
j AS (
  SELECT coalesce(s.series, r.series) AS series, coalesce(s.subject, r.subject) AS subject,
         coalesce(s.window_start, r.window_start) AS window_start,
         CASE WHEN s.series IS NULL THEN 'missing' WHEN r.series IS NULL THEN 'surplus'
              WHEN s.hit_count <> r.hit_count OR s.series = 'metrics_by_path' AND coalesce(s.byte_total, 0) <> coalesce(r.byte_total, 0)
              THEN 'different' END AS finding,
         s.hit_count AS stored_hits, r.hit_count AS recount_hits, s.byte_total AS stored_bytes, r.byte_total AS recount_bytes
  FROM s FULL JOIN r ON s.series = r.series AND s.subject = r.subject AND s.window_start = r.window_start
)
SELECT * FROM j WHERE finding IS NOT NULL
"""
