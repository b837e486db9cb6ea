"""SQL statements (DuckDB dialect) of the jobs whose result plain SQL states exactly.

Views carry the input tables' names.  These texts serve as independent
checks of the Spark jobs in the tests.
"""

# Last write per (series, subject, window_start) of the window update rows.
COMPACT_WINDOW_UPDATES_SQL = """
SELECT series, subject, window_start, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day,
       hit_count, byte_total
FROM (
  SELECT *, row_number() OVER (PARTITION BY series, subject, window_start ORDER BY batch_id DESC) AS rn
  FROM window_updates WHERE subject IS NOT NULL
) WHERE rn = 1
"""

_STORED = """
(SELECT subject, window_start, hit_count, byte_total FROM (
  SELECT *, row_number() OVER (PARTITION BY series, subject, window_start ORDER BY batch_id DESC) AS rn
  FROM window_updates WHERE subject IS NOT NULL AND series = '{series}'
) WHERE rn = 1)
"""

# Newest 10,000 stored windows of /shop/index.html in September 2025.
STORED_PATH_RANGE_LOOKUP_SQL = f"""
SELECT subject AS path, window_start, hit_count, byte_total
FROM {_STORED.format(series='metrics_by_path')}
WHERE subject = '/shop/index.html'
  AND window_start BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-01 00:00:00+00'
ORDER BY window_start DESC LIMIT 10000
"""

# Newest 10,000 stored windows of client 198.18.7.23 in September 2025.
STORED_IP_RANGE_LOOKUP_SQL = f"""
SELECT subject AS client_ip, window_start, hit_count AS request_count
FROM {_STORED.format(series='metrics_by_ip')}
WHERE subject = '198.18.7.23'
  AND window_start BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-01 00:00:00+00'
ORDER BY window_start DESC LIMIT 10000
"""

# Ten busiest stored clients of the window starting 2025-09-10 14:20 UTC.
STORED_TOP_IPS_FOR_WINDOW_SQL = f"""
SELECT subject AS client_ip, hit_count AS request_count
FROM {_STORED.format(series='metrics_by_ip')}
WHERE window_start = TIMESTAMPTZ '2025-09-10 14:20:00+00'
ORDER BY request_count DESC, client_ip ASC LIMIT 10
"""

STORED_STATUS_RANGE_LOOKUP_SQL = f"""
SELECT subject AS status_class, window_start, hit_count AS count
FROM ({COMPACT_WINDOW_UPDATES_SQL})
WHERE series = 'metrics_by_status' AND subject = '4xx'
  AND window_start BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-01 00:00:00+00'
ORDER BY window_start DESC LIMIT 10000
"""

STORED_ANOMALIES_FOR_DAY_SQL = f"""
SELECT window_start, CASE series WHEN 'metrics_by_ip' THEN 'ip_request_spike' ELSE 'status_' || subject || '_spike' END AS metric,
       subject, hit_count AS value, CAST(CASE series WHEN 'metrics_by_ip' THEN 500 ELSE 200 END AS BIGINT) AS threshold
FROM ({COMPACT_WINDOW_UPDATES_SQL})
WHERE day = DATE '2025-09-18' AND (series = 'metrics_by_ip' AND hit_count >= 500
  OR series = 'metrics_by_status' AND subject IN ('4xx', '5xx') AND hit_count >= 200)
ORDER BY window_start DESC, metric, subject
"""

# Every message decoded: eight typed event fields, whether the value is one
# JSON object (ok) and the UTC event time.  A value that is not exactly one
# JSON object gives nulls everywhere; a field of the wrong JSON type is null.
_DECODED = r"""
WITH m AS (
  SELECT "partition", "offset", decode(value) AS s FROM event_messages
), v AS (
  SELECT "partition", "offset", CASE WHEN json_valid(s) THEN s END AS s FROM m
), o AS (
  SELECT "partition", "offset", coalesce(json_type(s) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(s) = 'OBJECT' THEN s END AS s
  FROM v
), f AS (
  SELECT "partition", "offset", ok,
    CASE WHEN ok AND json_type(s, '$.host') = 'VARCHAR' THEN json_extract_string(s, '$.host') END AS host,
    CASE WHEN ok AND json_type(s, '$.client_ip') = 'VARCHAR' THEN json_extract_string(s, '$.client_ip') END AS client_ip,
    CASE WHEN ok AND json_type(s, '$.timestamp') = 'VARCHAR' THEN json_extract_string(s, '$.timestamp') END AS "timestamp",
    CASE WHEN ok AND json_type(s, '$.method') = 'VARCHAR' THEN json_extract_string(s, '$.method') END AS method,
    CASE WHEN ok AND json_type(s, '$.path') = 'VARCHAR' THEN json_extract_string(s, '$.path') END AS path,
    CASE WHEN ok AND json_type(s, '$.protocol') = 'VARCHAR' THEN json_extract_string(s, '$.protocol') END AS protocol,
    CASE WHEN ok AND json_type(s, '$.status') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.status') AS INTEGER) END AS status,
    CASE WHEN ok AND json_type(s, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.bytes') AS BIGINT) END AS bytes
  FROM o
)
SELECT "partition", "offset", host, client_ip, "timestamp", method, path, protocol, status, bytes, ok,
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
            AT TIME ZONE 'UTC'
  END AS event_time
FROM f
"""

# Every message as typed event fields and event time.
DECODE_EVENT_MESSAGES_SQL = f"""
SELECT "partition", "offset", host, client_ip, "timestamp", method, path, protocol, status, bytes, event_time
FROM ({_DECODED})
"""

# One row of message counts by outcome, and usable messages missing a key.
MESSAGE_REJECT_COUNTS_SQL = f"""
WITH j AS ({_DECODED})
SELECT CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS undecodable,
       CAST(count(*) FILTER (WHERE ok AND event_time IS NULL) AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE ok AND event_time IS NOT NULL) AS BIGINT) AS usable,
       CAST(count(*) FILTER (WHERE ok AND event_time IS NOT NULL AND client_ip IS NULL) AS BIGINT) AS null_client_ip,
       CAST(count(*) FILTER (WHERE ok AND event_time IS NOT NULL AND path IS NULL) AS BIGINT) AS null_path,
       CAST(count(*) FILTER (WHERE ok AND event_time IS NOT NULL AND status IS NULL) AS BIGINT) AS null_status
FROM j
"""

# The three 10-minute window series recounted from the usable messages.
MESSAGE_WINDOW_METRICS_SQL = f"""
WITH e AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start
  FROM ({_DECODED}) WHERE event_time IS NOT NULL
)
SELECT 'path' AS series, path AS subject, window_start, CAST(count(*) AS BIGINT) AS hit_count,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS byte_total
FROM e WHERE path IS NOT NULL GROUP BY path, window_start
UNION ALL
SELECT 'ip', client_ip, window_start, CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT)
FROM e WHERE client_ip IS NOT NULL GROUP BY client_ip, window_start
UNION ALL
SELECT 'status', CAST(trunc(status / 100) AS INTEGER) || 'xx', window_start, CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT)
FROM e WHERE status IS NOT NULL GROUP BY 2, window_start
"""

def message_anomalies_sql(ip_floor: int = 500, status_floor: int = 200) -> str:
    """Spikes over the message series: IP windows at ``ip_floor``, 4xx or 5xx windows at ``status_floor``."""
    return f"""
WITH s AS ({MESSAGE_WINDOW_METRICS_SQL})
SELECT CAST(window_start AS DATE) AS day, window_start, 'ip_request_spike' AS metric, subject,
       hit_count AS value, CAST({int(ip_floor)} AS BIGINT) AS threshold
FROM s WHERE series = 'ip' AND hit_count >= {int(ip_floor)}
UNION ALL
SELECT CAST(window_start AS DATE), window_start, 'status_' || subject || '_spike', subject, hit_count, CAST({int(status_floor)} AS BIGINT)
FROM s WHERE series = 'status' AND subject IN ('4xx', '5xx') AND hit_count >= {int(status_floor)}
"""


# Spikes at the default floors (500 per IP, 200 per 4xx or 5xx class) over the message series.
MESSAGE_ANOMALIES_SQL = message_anomalies_sql()


def _instant(col: str) -> str:
    """DuckDB expression: UTC instant of an ISO argument text, null for other shapes."""
    shape = r"'\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?'"
    full = f"CASE WHEN length({col}) = 10 THEN {col} || 'T00:00:00' ELSE {col} END"
    secs = f"regexp_replace({full}, '^(.{{10}}[T ]\\d{{2}}:\\d{{2}})(Z|[+-]\\d{{2}}:\\d{{2}})?$', '\\1:00\\2')"
    zoned = f"CASE WHEN regexp_matches({secs}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {secs} ELSE {secs} || 'Z' END"
    return f"CASE WHEN regexp_full_match({col}, {shape}) THEN TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"


# Every request with its lookup and typed arguments; missing range bounds
# take September 2025, a null or zero n becomes 10.
REQUEST_NORMALISATION_SQL = f"""
WITH r AS (
  SELECT *, CASE metric WHEN 'hits_for_path' THEN 'count_hits' WHEN 'ip_volume' THEN 'ip_volume'
                        WHEN 'status_distribution' THEN 'status_distribution' WHEN 'top_ips' THEN 'top_ips'
                        WHEN 'anomalies' THEN 'list_anomalies' END AS tool
  FROM lookup_requests
)
SELECT request_id, tool, subject,
  CASE WHEN tool IN ('count_hits', 'ip_volume', 'status_distribution')
       THEN CASE WHEN "from" IS NULL THEN TIMESTAMP '2025-09-01 00:00:00' ELSE {_instant('"from"')} END END AS from_ts,
  CASE WHEN tool IN ('count_hits', 'ip_volume', 'status_distribution')
       THEN CASE WHEN "to" IS NULL THEN TIMESTAMP '2025-10-01 00:00:00' ELSE {_instant('"to"')} END END AS to_ts,
  CASE WHEN tool = 'top_ips' THEN {_instant('"from"')} END AS window_ts,
  CASE WHEN tool = 'list_anomalies' AND regexp_full_match(day, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(day AS DATE) END AS day_date,
  CASE WHEN tool = 'top_ips' THEN CASE WHEN coalesce(n, 0) = 0 THEN 10 ELSE n END END AS n_final
FROM r
"""

# The message of the first rule each request breaks (null when valid).
REQUEST_VALIDATION_SQL = f"""
WITH q AS (
  SELECT x.*, r."from" AS raw_from, r.day AS raw_day
  FROM ({REQUEST_NORMALISATION_SQL}) x JOIN lookup_requests r USING (request_id)
)
SELECT request_id,
  CASE
    WHEN tool IS NULL THEN 'could not map question to a known metric'
    WHEN (tool IN ('count_hits', 'ip_volume', 'status_distribution') AND subject IS NULL)
      OR (tool = 'top_ips' AND raw_from IS NULL) OR (tool = 'list_anomalies' AND raw_day IS NULL)
      THEN 'invalid or missing parameter'
    WHEN tool = 'count_hits' AND regexp_full_match(subject, '\\s*') THEN 'path must not be blank'
    WHEN tool = 'ip_volume' AND NOT (regexp_full_match(subject, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}')
      AND coalesce(list_max([TRY_CAST(g AS INTEGER) FOR g IN string_split(subject, '.')]) <= 255, false))
      THEN 'ip must be a valid IPv4 address'
    WHEN tool = 'status_distribution' AND NOT regexp_full_match(subject, '[1-5]xx')
      THEN 'statusClass must be one of: 1xx 2xx 3xx 4xx 5xx'
    WHEN tool IN ('count_hits', 'ip_volume', 'status_distribution') AND from_ts IS NULL THEN 'invalid ISO-8601 value for parameter: from'
    WHEN tool IN ('count_hits', 'ip_volume', 'status_distribution') AND to_ts IS NULL THEN 'invalid ISO-8601 value for parameter: to'
    WHEN tool IN ('count_hits', 'ip_volume', 'status_distribution') AND to_ts < from_ts THEN 'to must not be before from'
    WHEN tool = 'top_ips' AND window_ts IS NULL THEN 'invalid ISO-8601 value for parameter: window'
    WHEN tool = 'top_ips' AND NOT (n_final BETWEEN 1 AND 100) THEN 'n must be between 1 and 100'
    WHEN tool = 'list_anomalies' AND day_date IS NULL THEN 'invalid date for parameter: day (expected YYYY-MM-DD)'
  END AS error
FROM q
"""

# Usable messages as landed: decoded fields plus the UTC day of the event time.
LAND_DECODED_MESSAGES_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS day FROM ({DECODE_EVENT_MESSAGES_SQL}) WHERE event_time IS NOT NULL
"""
