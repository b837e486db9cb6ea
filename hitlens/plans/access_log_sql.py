"""SQL statements (DuckDB dialect) of the batch jobs over the raw access log.

The view ``access_lines`` carries the input table.  Each statement spells
out the parsing and counting rules independently of the Spark jobs in
:mod:`hitlens.plans.access_log`, which the tests compare against them.
Lookup statements use the jobs' default arguments.
"""

# The line as a list of its parts, with whitespace spelled out as space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]+"
_WORD = r"[^ \t\n\x0B\f\r]+"
_REQUEST = _WS.join((f'"({_WORD})', f"({_WORD})", r'([^"]*)"'))
LINE_RE = "^" + _WS.join((f"({_WORD})", _WORD, _WORD, r"\[([^\]]+)\]", _REQUEST, r"(\d{3}|-)", r"(\d+|-)")) + "$"
# Bracketed time: dd/Mon/yyyy:HH:mm:ss +hhmm.
TIME_RE = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"
# English month abbreviations in calendar order.
MONTHS = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"

_FIELDS = ("host", "time_text", "method", "path", "protocol", "status_text", "bytes_text")

_extracts = ",\n    ".join(f"CASE WHEN matched THEN regexp_extract(s, '{LINE_RE}', {i + 1}) END AS {name}" for i, name in enumerate(_FIELDS))

# Every line with its outcome and parsed fields.
CLASSIFIED_SQL = f"""
WITH raw AS (
  SELECT line_id, file_name,
    array_to_string(list_transform(range(0, octet_length(line)::BIGINT),
      lambda i: chr(('0x' || substr(hex(line), (2 * i + 1)::BIGINT, 2))::INTEGER)), '') AS text
  FROM access_lines
), g AS (
  SELECT line_id, file_name, text, s, regexp_full_match(s, '{LINE_RE}') AS matched
  FROM (SELECT *, regexp_replace(text, '^[ \\t\\r\\n\\x0B\\f]+|[ \\t\\r\\n\\x0B\\f]+$', '', 'g') AS s FROM raw)
), f AS (
  SELECT line_id, file_name, text, matched,
    {_extracts}
  FROM g
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '{TIME_RE}')
          AND substr(time_text, 8, 4) <> '0000'
          AND substr(time_text, 13, 2)::INTEGER <= 23 AND substr(time_text, 16, 2)::INTEGER <= 59
          AND substr(time_text, 19, 2)::INTEGER <= 59
          AND substr(time_text, 23, 2)::INTEGER <= 23 AND substr(time_text, 25, 2)::INTEGER <= 59
          AND list_position({MONTHS}, lower(substr(time_text, 4, 3))) IS NOT NULL
      THEN TRY_CAST(printf('%s-%02d-%s %s:%s:%s', substr(time_text, 8, 4),
                           list_position({MONTHS}, lower(substr(time_text, 4, 3))),
                           substr(time_text, 1, 2), substr(time_text, 13, 2), substr(time_text, 16, 2),
                           substr(time_text, 19, 2)) AS TIMESTAMP)
           - to_minutes((CASE WHEN substr(time_text, 22, 1) = '-' THEN -1 ELSE 1 END)
                        * (substr(time_text, 23, 2)::INTEGER * 60 + substr(time_text, 25, 2)::INTEGER))
    END AS event_time
  FROM f
)
SELECT *,
  CASE WHEN NOT matched THEN 'malformed'
       WHEN event_time IS NULL THEN 'bad_timestamp'
       WHEN NOT regexp_full_match(host, '\\d{{1,3}}(\\.\\d{{1,3}}){{3}}') THEN 'non_ip_host' END AS reason,
  CASE WHEN regexp_full_match(method, '\\p{{L}}+') THEN method ELSE 'UNKNOWN' END AS method_norm,
  CASE WHEN status_text = '-' THEN 0 ELSE TRY_CAST(status_text AS INTEGER) END AS status,
  CASE WHEN bytes_text = '-' THEN 0 ELSE TRY_CAST(bytes_text AS BIGINT) END AS bytes
FROM t
"""

DECODE_LOG_LINES_SQL = f"SELECT line_id, file_name, text FROM ({CLASSIFIED_SQL})"

PARSE_CLF_EVENTS_SQL = f"""
SELECT line_id, host, host AS client_ip, event_time, method_norm AS method, path, protocol, status, bytes
FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL
"""

CLF_REJECT_REASONS_SQL = f"SELECT line_id, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL"

CLF_FIELD_EXTRACT_SQL = f"""
SELECT line_id, host, time_text, method, path, protocol, status_text, bytes_text
FROM ({CLASSIFIED_SQL}) WHERE matched
"""

CLF_TIMESTAMP_PARSE_SQL = f"SELECT line_id, time_text, event_time FROM ({CLASSIFIED_SQL}) WHERE matched"

INGEST_ACCOUNTING_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE reason = 'malformed') AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE reason = 'bad_timestamp') AS BIGINT) AS bad_timestamp,
  CAST(count(*) FILTER (WHERE reason = 'non_ip_host') AS BIGINT) AS non_ip_host
FROM ({CLASSIFIED_SQL}) GROUP BY file_name
"""

# Accepted events with their 10-minute window (epoch-aligned) and status class.
_EVENTS = f"""
SELECT *, make_timestamp((epoch_us(event_time) // 600000000) * 600000000) AS window_start,
       CAST(trunc(status / 100) AS INTEGER) || 'xx' AS status_class
FROM ({PARSE_CLF_EVENTS_SQL})
"""

ENRICH_EVENTS_SQL = f"SELECT line_id, event_time, status_class, window_start, CAST(window_start AS DATE) AS day FROM ({_EVENTS})"

PATH_WINDOW_METRICS_SQL = f"""
SELECT path, window_start, CAST(count(*) AS BIGINT) AS hit_count, CAST(sum(bytes) AS BIGINT) AS byte_total
FROM ({_EVENTS}) GROUP BY path, window_start
"""

IP_WINDOW_METRICS_SQL = f"""
SELECT client_ip, window_start, CAST(count(*) AS BIGINT) AS request_count
FROM ({_EVENTS}) GROUP BY client_ip, window_start
"""

STATUS_WINDOW_METRICS_SQL = f"""
SELECT status_class, window_start, CAST(count(*) AS BIGINT) AS count
FROM ({_EVENTS}) GROUP BY status_class, window_start
"""

IP_LEADERBOARD_SQL = f"""
SELECT window_start, client_ip, request_count,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, client_ip) AS INTEGER) AS rank
FROM ({IP_WINDOW_METRICS_SQL})
"""

TOP_IPS_EVERY_WINDOW_SQL = f"SELECT * FROM ({IP_LEADERBOARD_SQL}) WHERE rank <= 10"


def ip_request_spikes_sql(floor: int = 500) -> str:
    return f"""
SELECT CAST(window_start AS DATE) AS day, window_start, 'ip_request_spike' AS metric, client_ip AS subject,
       request_count AS value, CAST({int(floor)} AS BIGINT) AS threshold
FROM ({IP_WINDOW_METRICS_SQL}) WHERE request_count >= {int(floor)}
"""


def error_status_spikes_sql(floor: int = 200) -> str:
    return f"""
SELECT CAST(window_start AS DATE) AS day, window_start, 'status_' || status_class || '_spike' AS metric,
       status_class AS subject, count AS value, CAST({int(floor)} AS BIGINT) AS threshold
FROM ({STATUS_WINDOW_METRICS_SQL}) WHERE status_class IN ('4xx', '5xx') AND count >= {int(floor)}
"""


IP_REQUEST_SPIKES_SQL = ip_request_spikes_sql()
ERROR_STATUS_SPIKES_SQL = error_status_spikes_sql()
WINDOW_ANOMALIES_SQL = f"{IP_REQUEST_SPIKES_SQL} UNION ALL {ERROR_STATUS_SPIKES_SQL}"

ANOMALIES_FOR_DAY_SQL = f"""
SELECT window_start, metric, subject, value, threshold FROM ({WINDOW_ANOMALIES_SQL})
WHERE day = DATE '2025-09-18' ORDER BY window_start DESC, metric, subject
"""

_RANGE = "window_start BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'"

PATH_RANGE_LOOKUP_SQL = f"""
SELECT * FROM ({PATH_WINDOW_METRICS_SQL}) WHERE path = '/shop/index.html' AND {_RANGE}
ORDER BY window_start DESC LIMIT 10000
"""

IP_RANGE_LOOKUP_SQL = f"""
SELECT * FROM ({IP_WINDOW_METRICS_SQL}) WHERE client_ip = '198.18.7.23' AND {_RANGE}
ORDER BY window_start DESC LIMIT 10000
"""

STATUS_RANGE_LOOKUP_SQL = f"""
SELECT * FROM ({STATUS_WINDOW_METRICS_SQL}) WHERE status_class = '4xx' AND {_RANGE}
ORDER BY window_start DESC LIMIT 10000
"""

PATH_RANGE_TOTALS_SQL = f"""
SELECT path, CAST(sum(hit_count) AS BIGINT) AS total_hits, CAST(sum(byte_total) AS BIGINT) AS total_bytes,
       CAST(count(*) AS BIGINT) AS windows_aggregated
FROM ({PATH_WINDOW_METRICS_SQL}) WHERE path = '/shop/index.html' AND {_RANGE} GROUP BY path
"""

IP_RANGE_TOTALS_SQL = f"""
SELECT client_ip, CAST(sum(request_count) AS BIGINT) AS total_requests, CAST(count(*) AS BIGINT) AS windows_aggregated
FROM ({IP_WINDOW_METRICS_SQL}) WHERE client_ip = '198.18.7.23' AND {_RANGE} GROUP BY client_ip
"""

STATUS_RANGE_TOTALS_SQL = f"""
SELECT status_class, CAST(sum(count) AS BIGINT) AS total_count, CAST(count(*) AS BIGINT) AS windows_aggregated
FROM ({STATUS_WINDOW_METRICS_SQL}) WHERE status_class = '4xx' AND {_RANGE} GROUP BY status_class
"""

TOP_IPS_FOR_WINDOW_SQL = f"""
SELECT client_ip, request_count FROM ({IP_WINDOW_METRICS_SQL})
WHERE window_start = TIMESTAMP '2025-09-10 14:20:00' ORDER BY request_count DESC, client_ip LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'metrics_by_path' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({PATH_WINDOW_METRICS_SQL})
UNION ALL SELECT 'metrics_by_ip', CAST(count(*) AS BIGINT) FROM ({IP_WINDOW_METRICS_SQL})
UNION ALL SELECT 'metrics_by_status', CAST(count(*) AS BIGINT) FROM ({STATUS_WINDOW_METRICS_SQL})
UNION ALL SELECT 'top_ips_by_window', CAST(count(*) AS BIGINT) FROM ({IP_LEADERBOARD_SQL})
UNION ALL SELECT 'anomalies', CAST(count(*) AS BIGINT) FROM ({WINDOW_ANOMALIES_SQL})
"""

TABLE_PREVIEW_SQL = f"SELECT * FROM ({PATH_WINDOW_METRICS_SQL}) ORDER BY path, window_start DESC LIMIT 10"

BACKFILL_ACCESS_METRICS_SQL = f"""
SELECT 'path' AS series, path AS subject, window_start, hit_count, byte_total FROM ({PATH_WINDOW_METRICS_SQL})
UNION ALL SELECT 'ip', client_ip, window_start, request_count, CAST(NULL AS BIGINT) FROM ({IP_WINDOW_METRICS_SQL})
UNION ALL SELECT 'status', status_class, window_start, count, CAST(NULL AS BIGINT) FROM ({STATUS_WINDOW_METRICS_SQL})
"""

_UTC_TEXT = "strftime(window_start, '%Y-%m-%dT%H:%M:%SZ')"

EXPORT_PATH_RECORDS_SQL = f"SELECT path, {_UTC_TEXT} AS windowStart, hit_count AS hitCount, byte_total AS byteTotal FROM ({PATH_RANGE_LOOKUP_SQL})"
EXPORT_IP_RECORDS_SQL = f"SELECT client_ip AS clientIp, {_UTC_TEXT} AS windowStart, request_count AS requestCount FROM ({IP_RANGE_LOOKUP_SQL})"
EXPORT_STATUS_RECORDS_SQL = f"SELECT status_class AS statusClass, {_UTC_TEXT} AS windowStart, count FROM ({STATUS_RANGE_LOOKUP_SQL})"
EXPORT_TOP_IP_RECORDS_SQL = f"SELECT client_ip AS clientIp, request_count AS requestCount FROM ({TOP_IPS_FOR_WINDOW_SQL})"
EXPORT_ANOMALY_RECORDS_SQL = f"SELECT {_UTC_TEXT} AS windowStart, metric, subject, value, threshold FROM ({ANOMALIES_FOR_DAY_SQL})"

LAND_PARSED_EVENTS_SQL = f"""
SELECT line_id, host, client_ip, event_time, method, path, protocol, status, bytes, status_class,
       CAST(event_time AS DATE) AS day
FROM ({_EVENTS})
"""
