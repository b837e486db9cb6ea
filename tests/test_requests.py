from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hitlens.operators import bulk, lookups, requests
from hitlens.plans import access_log
from hitlens.plans import requests as plans

SCHEMA = "request_id bigint, metric string, subject string, `from` string, `to` string, day string, n int"

# Made-up typed requests: each row names the rule it exercises.
ROWS = [
    (1, "hits_for_path", "/a", "2025-09-01T00:00:00Z", "2025-09-02T00:00:00Z", None, None, None),
    (2, "Hits_For_Path", "/a", None, None, None, None, "could not map question to a known metric"),
    (3, None, None, None, None, None, None, "could not map question to a known metric"),
    (4, "hits_for_path", None, None, None, None, None, "invalid or missing parameter"),
    (5, "hits_for_path", "   ", None, None, None, None, "path must not be blank"),
    (6, "hits_for_path", "", None, None, None, None, "path must not be blank"),
    (7, "ip_volume", "1.2.3", None, None, None, None, "ip must be a valid IPv4 address"),
    (8, "ip_volume", "256.1.1.1", None, None, None, None, "ip must be a valid IPv4 address"),
    (9, "ip_volume", "010.001.002.003", None, None, None, None, None),
    (10, "status_distribution", "4XX", None, None, None, None, "statusClass must be one of: 1xx 2xx 3xx 4xx 5xx"),
    (11, "status_distribution", "200", None, None, None, None, "statusClass must be one of: 1xx 2xx 3xx 4xx 5xx"),
    (12, "status_distribution", "5xx", "yesterday", None, None, None, "invalid ISO-8601 value for parameter: from"),
    (13, "status_distribution", "5xx", None, "tomorrow", None, None, "invalid ISO-8601 value for parameter: to"),
    (14, "status_distribution", "5xx", "2025-09-02", "2025-09-01", None, None, "to must not be before from"),
    (15, "top_ips", None, None, None, None, 5, "invalid or missing parameter"),
    (16, "top_ips", None, "yesterday", None, None, 5, "invalid ISO-8601 value for parameter: window"),
    (17, "top_ips", None, "2025-09-10T14:20:00Z", None, None, 101, "n must be between 1 and 100"),
    (18, "top_ips", None, "2025-09-10T14:20:00Z", None, None, -1, "n must be between 1 and 100"),
    (19, "top_ips", None, "2025-09-10T14:20:00Z", None, None, 0, None),
    (20, "anomalies", None, None, None, None, None, "invalid or missing parameter"),
    (21, "anomalies", None, None, None, "07-03-1995", None, "invalid date for parameter: day (expected YYYY-MM-DD)"),
    (22, "anomalies", None, None, None, "2025-09-18", None, None),
    (23, "ip_volume", "1.2.3.4", "2025-09-01 10:00", "2025-09-01T10:00:00.000+02:00", None, None, "to must not be before from"),
    (24, "ip_volume", "1.2.3.4", "09/04/2025 10:00", None, None, None, "invalid ISO-8601 value for parameter: from"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([r[:7] for r in ROWS], SCHEMA)


def test_validation_messages(spark, table):
    got = {r.request_id: r.error for r in requests.validate(table).collect()}
    assert got == {r[0]: r[7] for r in ROWS}


def test_normalisation(spark, table):
    n = {r.request_id: r for r in requests.normalise(table).collect()}
    assert n[1].tool == "count_hits" and n[1].from_ts == datetime(2025, 9, 1) and n[1].window_ts is None
    assert n[9].from_ts == datetime(2025, 9, 1) and n[9].to_ts == datetime(2025, 10, 1)
    assert n[19].n_final == 10 and n[19].window_ts == datetime(2025, 9, 10, 14, 20) and n[19].from_ts is None
    assert n[22].tool == "list_anomalies" and n[22].day_date == date(2025, 9, 18)
    assert n[23].from_ts == datetime(2025, 9, 1, 10, 0) and n[23].to_ts == datetime(2025, 9, 1, 8, 0)
    assert n[2].tool is None and n[2].from_ts is None


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_bulk_matches_single_lookups(spark, sf001):
    validated = requests.validate(spark.read.parquet(f"{sf001}/lookup_requests.parquet"))
    valid = validated.filter("error IS NULL").collect()
    series = access_log.window_series(spark, sf001).cache()
    path = access_log.path_window_metrics(spark, sf001).cache()
    ip = access_log.ip_window_metrics(spark, sf001).cache()
    st = access_log.status_window_metrics(spark, sf001).cache()
    bounds = bulk.day_bounds(series)
    valid_df = validated.filter("error IS NULL")
    totals = {r.request_id: (r.total, r.total_bytes, r.windows_aggregated) for r in bulk.bulk_range_totals(valid_df, series).collect()}
    rows = {}
    for r in bulk.bulk_range_rows(valid_df, series, bounds).collect():
        rows.setdefault(r.request_id, []).append((r.window_start, r.value, r.byte_total))
    tops = {}
    for r in bulk.bulk_top_ips(valid_df, ip).collect():
        tops.setdefault(r.request_id, []).append((r.rank, r.client_ip, r.request_count))
    checked = 0
    for q in valid:
        if q.tool in ("count_hits", "ip_volume", "status_distribution"):
            frm, to = iso(q.from_ts), iso(q.to_ts)
            if q.tool == "count_hits":
                single = lookups.path_totals(path, q.subject, frm, to).collect()
                want = [(r.total_hits, r.total_bytes, r.windows_aggregated) for r in single]
                want_rows = [(r.window_start, r.hit_count, r.byte_total) for r in lookups.path_range(path, q.subject, frm, to).collect()]
            elif q.tool == "ip_volume":
                single = lookups.ip_totals(ip, q.subject, frm, to).collect()
                want = [(r.total_requests, None, r.windows_aggregated) for r in single]
                want_rows = [(r.window_start, r.request_count, None) for r in lookups.ip_range(ip, q.subject, frm, to).collect()]
            else:
                single = lookups.status_totals(st, q.subject, frm, to).collect()
                want = [(r.total_count, None, r.windows_aggregated) for r in single]
                want_rows = [(r.window_start, r["count"], None) for r in lookups.status_range(st, q.subject, frm, to).collect()]
            assert ([totals[q.request_id]] if q.request_id in totals else []) == want
            assert sorted(rows.get(q.request_id, []), reverse=True) == want_rows
            checked += 1
        elif q.tool == "top_ips":
            want = [(r.client_ip, r.request_count) for r in lookups.top_ips(ip, iso(q.window_ts), q.n_final).collect()]
            got = [(c, n) for _, c, n in sorted(tops.get(q.request_id, []))]
            assert got == want
            checked += 1
    assert checked > 20


def test_widen_empty(spark):
    series = spark.createDataFrame(
        [("path", "/a", datetime(2025, 9, 5, 10, 0), 3, 30), ("ip", "1.2.3.4", datetime(2025, 9, 6, 10, 0), 2, None)],
        "series string, subject string, window_start timestamp, hit_count bigint, byte_total bigint",
    )
    reqs = spark.createDataFrame(
        [
            (1, "hits_for_path", "/a", "2025-09-05T00:00:00Z", "2025-09-05T23:59:59Z", None, None),
            (2, "hits_for_path", "/a", "2025-09-07T00:00:00Z", "2025-09-08T00:00:00Z", None, None),
            (3, "ip_volume", "9.9.9.9", "2025-09-07T00:00:00Z", "2025-09-08T00:00:00Z", None, None),
            (4, "hits_for_path", "/a", "2025-09-07T00:00:00Z", "2025-09-08T00:00:00Z", None, None),
        ],
        SCHEMA,
    )
    valid = requests.valid_requests(reqs)
    got = {r.request_id: (r.widened, r.total, r.total_bytes, r.windows_aggregated) for r in bulk.bulk_widen_empty(valid, series).collect()}
    assert got == {1: (False, 3, 30, 1), 2: (True, 3, 30, 1), 3: (True, None, None, 0), 4: (True, 3, 30, 1)}


def test_bulk_answers_cover_every_request(spark, sf001):
    out = plans.bulk_request_answers(spark, sf001)
    n = spark.read.parquet(f"{sf001}/lookup_requests.parquet").count()
    assert out.count() == n == out.select("request_id").distinct().count()
    assert out.filter(F.col("error").isNotNull() & F.col("total").isNotNull()).count() == 0


def test_shuffled_range_join_gives_the_same_answers(spark, sf001):
    valid = requests.valid_requests(spark.read.parquet(f"{sf001}/lookup_requests.parquet"))
    series = access_log.window_series(spark, sf001).cache()
    bounds = bulk.day_bounds(series)
    broadcast = sorted(tuple(r) for r in bulk.bulk_range_rows(valid, series, bounds).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = bulk.bulk_range_rows(valid, series, bounds)
        assert "SortMergeJoin" in shuffled_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in shuffled_df.collect()) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_request_jobs_match_sql(spark, which, request):
    import duckdb

    from hitlens.plans import oracles

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW lookup_requests AS SELECT * FROM '{folder}/lookup_requests.parquet'")
    for fn, sql in [(plans.request_normalisation, oracles.REQUEST_NORMALISATION_SQL), (plans.request_validation, oracles.REQUEST_VALIDATION_SQL)]:
        want = {r[0]: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in con.execute(sql).fetchall()}
        got = {r[0]: tuple(r) for r in fn(spark, folder).collect()}
        assert got == want


def test_answer_rows_follow_the_single_lookups(spark, odd):
    valid = requests.valid_requests(spark.read.parquet(f"{odd}/lookup_requests.parquet")).cache()
    series = access_log.window_series(spark, odd).cache()
    flagged = access_log.anomalies(spark, odd, 3, 10).cache()
    found = {}
    for r in bulk.answer_rows(valid, series, flagged, bulk.day_bounds(series)).orderBy("request_id", "row_no").collect():
        found.setdefault(r.request_id, []).append(r)
    assert all([r.row_no for r in rows] == list(range(1, len(rows) + 1)) for rows in found.values())
    days = [q for q in valid.collect() if q.tool == "list_anomalies"]
    assert any(q.request_id in found for q in days)
    for q in days:
        want = lookups.anomalies_for_day(flagged, str(q.day_date)).collect()
        assert [(r.window_start, r.metric, r.subject, r.value, r.threshold) for r in found.get(q.request_id, [])] == [tuple(w) for w in want]
