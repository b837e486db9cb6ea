"""The batch jobs over the log against their DuckDB statements, on the odd-rows tables."""

import duckdb
import pytest

from hitlens.plans import access_log, access_log_sql, backfill

CASES = [
    ("DECODE_LOG_LINES_SQL", access_log.decode_log_lines),
    ("PARSE_CLF_EVENTS_SQL", access_log.parse_clf_events),
    ("CLF_REJECT_REASONS_SQL", access_log.clf_reject_reasons),
    ("CLF_FIELD_EXTRACT_SQL", access_log.clf_field_extract),
    ("CLF_TIMESTAMP_PARSE_SQL", access_log.clf_timestamp_parse),
    ("INGEST_ACCOUNTING_SQL", access_log.ingest_accounting),
    ("ENRICH_EVENTS_SQL", access_log.enrich_events),
    ("PATH_WINDOW_METRICS_SQL", access_log.path_window_metrics),
    ("IP_WINDOW_METRICS_SQL", access_log.ip_window_metrics),
    ("STATUS_WINDOW_METRICS_SQL", access_log.status_window_metrics),
    ("IP_LEADERBOARD_SQL", access_log.ip_leaderboard),
    ("TOP_IPS_EVERY_WINDOW_SQL", access_log.top_ips_every_window),
    ("WINDOW_ANOMALIES_SQL", access_log.window_anomalies),
    ("ANOMALIES_FOR_DAY_SQL", access_log.anomalies_for_day),
    ("PATH_RANGE_LOOKUP_SQL", access_log.path_range_lookup),
    ("IP_RANGE_TOTALS_SQL", access_log.ip_range_totals),
    ("TOP_IPS_FOR_WINDOW_SQL", access_log.top_ips_for_window),
    ("TABLE_ROW_COUNTS_SQL", access_log.table_row_counts),
    ("TABLE_PREVIEW_SQL", access_log.table_preview),
    ("BACKFILL_ACCESS_METRICS_SQL", backfill.backfill_access_metrics),
    ("EXPORT_ANOMALY_RECORDS_SQL", access_log.export_anomaly_records),
]


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM '{odd}/access_lines.parquet'")
    return con


def _norm(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


@pytest.mark.parametrize("name, job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, odd, name, job):
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(getattr(access_log_sql, name)).fetchall()), key=repr)
    got = sorted((tuple(r) for r in job(spark, odd).collect()), key=repr)
    assert got == want


def test_spike_rules_match_sql_at_low_floors(spark, duck, odd):
    for job, sql in [
        (lambda s, d: access_log.ip_request_spikes(s, d, 3), access_log_sql.ip_request_spikes_sql(3)),
        (lambda s, d: access_log.error_status_spikes(s, d, 5), access_log_sql.error_status_spikes_sql(5)),
    ]:
        want = sorted(tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall())
        got = sorted(tuple(r) for r in job(spark, odd).collect())
        assert got and got == want
