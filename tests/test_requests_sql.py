"""Bulk request jobs and landing jobs against their DuckDB statements, on the odd-rows tables."""

import duckdb
import pytest

from hitlens.plans import access_log_sql, backfill, messages, oracles, requests, requests_sql

CASES = [
    (requests_sql.BULK_RANGE_ROWS_SQL, requests.bulk_range_rows),
    (requests_sql.BULK_RANGE_TOTALS_SQL, requests.bulk_range_totals),
    (requests_sql.BULK_WIDEN_EMPTY_SQL, requests.bulk_widen_empty),
    (requests_sql.REQUEST_ANSWER_ROWS_SQL, requests.request_answer_rows),
    (requests_sql.BULK_TOP_IPS_SQL, requests.bulk_top_ips),
    (requests_sql.BULK_DAY_ANOMALIES_SQL, requests.bulk_day_anomalies),
    (access_log_sql.LAND_PARSED_EVENTS_SQL, backfill.land_parsed_events),
    (oracles.LAND_DECODED_MESSAGES_SQL, messages.land_decoded_messages),
]


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "lookup_requests", "event_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con


def _norm(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


@pytest.mark.parametrize("sql, job", CASES, ids=[c[1].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, odd, sql, job):
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(r) for r in job(spark, odd).collect()), key=repr)
    assert got == want
