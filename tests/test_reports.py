"""Reports against their SQL on whole tables, and against small made-up logs."""

from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pytest

from hitlens.config import Settings
from hitlens.operators import compaction, reports
from hitlens.plans import access_log, messages, reports_sql
from hitlens.plans import reports as plans
from hitlens.sources.tables import window_updates

LOW = Settings(ip_floor=4, status_floor=12)
CASES = [
    (lambda s, d: plans.anomaly_traffic_breakdown(s, d, LOW), reports_sql.anomaly_traffic_sql(LOW.ip_floor, LOW.status_floor)),
    (plans.daily_traffic_report, reports_sql.DAILY_TRAFFIC_SQL),
    (plans.client_sessions, reports_sql.CLIENT_SESSIONS_SQL),
    (plans.unusual_windows, reports_sql.UNUSUAL_WINDOWS_SQL),
    (plans.reconcile_stored_windows, reports_sql.RECONCILE_STORED_WINDOWS_SQL),
]


def _plain(row):
    return tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in row)


@pytest.mark.parametrize("job, sql", CASES, ids=["anomalies", "days", "sessions", "unusual", "reconcile"])
def test_report_matches_sql(spark, odd, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("access_lines", "event_messages", "window_updates"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    want = Counter(_plain(r) for r in con.execute(sql).fetchall())
    assert want and Counter(_plain(r) for r in job(spark, odd).collect()) == want


def test_requests_add_up(spark, odd):
    accepted = access_log.parse_clf_events(spark, odd).count()
    assert sum(r.requests for r in plans.daily_traffic_report(spark, odd).collect()) == accepted
    assert sum(r.requests for r in plans.client_sessions(spark, odd).collect()) == accepted
    traffic = Counter()
    for r in plans.anomaly_traffic_breakdown(spark, odd, LOW).collect():
        traffic[r.window_start, r.metric, r.subject] += r.requests
    flagged = access_log.anomalies(spark, odd, LOW.ip_floor, LOW.status_floor).collect()
    assert traffic == {(r.window_start, r.metric, r.subject): r.value for r in flagged}


def test_every_window_is_missing_surplus_different_or_right(spark, odd):
    found = Counter(r.finding for r in plans.reconcile_stored_windows(spark, odd).collect())
    stored, counted = compaction.compact(window_updates(spark, odd)), messages.message_window_metrics(spark, odd)
    assert stored.count() - found["surplus"] == counted.count() - found["missing"]
    assert not reports.compare_windows(stored.limit(0), counted.limit(0)).collect()


def _events(spark, *rows):
    midnight = datetime(2025, 9, 2)
    made = [(i, ip, midnight + timedelta(seconds=at), path, status, size) for i, (ip, at, path, status, size) in enumerate(rows)]
    return spark.createDataFrame(made, "line_id long, client_ip string, event_time timestamp, path string, status int, bytes long")


def test_session_ends(spark):
    found = reports.client_sessions(_events(
        spark, ("a", 1790, "/z", 200, 5), ("a", -10, "/x", 200, 1), ("a", -10, "/y", 200, None), ("a", 3590, "/x", 200, 2),
        ("a", 5391, "/late", 200, 0), ("b", 0, "/one", 200, 7), ("a", 1790, "/w", 200, 0))).collect()
    day = datetime(2025, 9, 2)
    at = lambda seconds: day + timedelta(seconds=seconds)
    assert sorted(tuple(r) for r in found) == [
        ("a", at(-10), at(3590), 5, 8, 4, "/x", "/x"),
        ("a", at(5391), at(5391), 1, 0, 1, "/late", "/late"),
        ("b", at(0), at(0), 1, 7, 1, "/one", "/one"),
    ]


def test_busiest_of_equals_is_the_first(spark):
    rows = reports.daily_traffic(_events(
        spark, ("b", 1, "/é", 404, 1), ("a", 2, "/z", 500, 1), ("b", 3, "/z", 200, 1), ("a", 4, "/é", 0, 1), ("c", -1, "/", 200, 1))).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == [
        (1, 1, 1, 0, 0, "/", 1, "c", 1), (4, 4, 2, 1, 1, "/z", 2, "a", 2)]
