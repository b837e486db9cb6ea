from collections import defaultdict
from datetime import date, datetime

import pytest

from hitlens.operators import anomalies as anom
from hitlens.operators import lookups, metrics
from hitlens.plans import access_log
from tests import brute


@pytest.fixture(scope="module")
def events(odd):
    return brute.accepted_events(odd)


def test_series_against_plain_python(spark, odd, events):
    c, b = brute.series_counts(events, lambda e: e["path"])
    got = {(r.path, r.window_start): (r.hit_count, r.byte_total) for r in access_log.path_window_metrics(spark, odd).collect()}
    assert got == {k: (c[k], b[k]) for k in c}
    c, _ = brute.series_counts(events, lambda e: e["host"])
    got = {(r.client_ip, r.window_start): r.request_count for r in access_log.ip_window_metrics(spark, odd).collect()}
    assert got == dict(c)
    c, _ = brute.series_counts(events, lambda e: brute.status_class(e["status"]))
    got = {(r.status_class, r.window_start): r["count"] for r in access_log.status_window_metrics(spark, odd).collect()}
    assert got == dict(c)
    assert sum(got.values()) == len(events)


def test_combined_series_equal_single_series(spark, odd):
    s = access_log.window_series(spark, odd)
    for name in ("metrics_by_path", "metrics_by_ip", "metrics_by_status"):
        one = getattr(access_log, {"metrics_by_path": "path_window_metrics", "metrics_by_ip": "ip_window_metrics", "metrics_by_status": "status_window_metrics"}[name])(spark, odd)
        assert sorted(metrics.series_table(s, name).collect()) == sorted(one.collect())


def test_leaderboard(spark, odd, events):
    c, _ = brute.series_counts(events, lambda e: e["host"])
    per_window = defaultdict(list)
    for (ip, w), n in c.items():
        per_window[w].append((ip, n))
    want = {}
    for w, rows in per_window.items():
        for rank, (ip, n) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])), start=1):
            want[(w, ip)] = (n, rank)
    got = {(r.window_start, r.client_ip): (r.request_count, r.rank) for r in access_log.ip_leaderboard(spark, odd).collect()}
    assert got == want
    top3 = {(r.window_start, r.client_ip) for r in access_log.top_ips_every_window(spark, odd, n=3).collect()}
    assert top3 == {k for k, v in want.items() if v[1] <= 3}


def test_tie_break_is_text_order(spark):
    rows = [("10.0.0.2", datetime(2025, 9, 10, 14, 20), 3), ("10.0.0.10", datetime(2025, 9, 10, 14, 20), 3), ("10.66.66.66", datetime(2025, 9, 10, 14, 20), 1500)]
    ip = spark.createDataFrame(rows, "client_ip string, window_start timestamp, request_count bigint")
    got = [r.client_ip for r in lookups.top_ips(ip, "2025-09-10T14:20:00Z", 3).collect()]
    assert got == ["10.66.66.66", "10.0.0.10", "10.0.0.2"]
    assert lookups.top_ips(ip, "2025-09-10T14:21:00Z", 3).count() == 0
    with pytest.raises(ValueError, match="n must be between 1 and 100"):
        lookups.top_ips(ip, "2025-09-10T14:20:00Z", 101)


def test_spike_floors_inclusive(spark):
    w = datetime(1995, 7, 4, 2, 0)
    ip = spark.createDataFrame([("a", w, 499), ("b", w, 500)], "client_ip string, window_start timestamp, request_count bigint")
    st = spark.createDataFrame([("4xx", w, 150), ("5xx", w, 150), ("2xx", w, 900), ("5xx", datetime(1995, 7, 3, 16, 20), 200)], "status_class string, window_start timestamp, count bigint")
    got = sorted((r.subject, r.metric, r.value, r.threshold, r.day) for r in anom.window_anomalies(ip, st, 500, 200).collect())
    assert got == [("5xx", "status_5xx_spike", 200, 200, date(1995, 7, 3)), ("b", "ip_request_spike", 500, 500, date(1995, 7, 4))]


def test_anomalies_against_plain_python(spark, odd, events):
    ipc, _ = brute.series_counts(events, lambda e: e["host"])
    stc, _ = brute.series_counts(events, lambda e: brute.status_class(e["status"]))
    floor_ip, floor_st = 3, 5
    want = {(w, "ip_request_spike", ip): n for (ip, w), n in ipc.items() if n >= floor_ip}
    want.update({(w, f"status_{s}_spike", s): n for (s, w), n in stc.items() if s in ("4xx", "5xx") and n >= floor_st})
    got = access_log.window_anomalies(spark, odd, floor_ip, floor_st).collect()
    assert {(r.window_start, r.metric, r.subject): r.value for r in got} == want
    assert all(r.day == r.window_start.date() for r in got)
    counts = {r.table_name: r.row_count for r in access_log.table_row_counts(spark, odd, floor_ip, floor_st).collect()}
    assert counts["anomalies"] == len(want)
    assert counts["metrics_by_ip"] == counts["top_ips_by_window"] == len(ipc)


def test_range_bounds_apply_to_window_start(spark):
    rows = [("/a", datetime(1995, 7, 3, 16, 20), 5, 10), ("/a", datetime(1995, 7, 3, 16, 30), 2, 4), ("/A", datetime(1995, 7, 3, 16, 30), 1, 1)]
    p = spark.createDataFrame(rows, "path string, window_start timestamp, hit_count bigint, byte_total bigint")
    got = lookups.path_range(p, "/a", "1995-07-03T16:21:00Z", "1995-07-03T16:30:00Z").collect()
    assert [(r.window_start, r.hit_count) for r in got] == [(datetime(1995, 7, 3, 16, 30), 2)]
    same = lookups.path_range(p, "/a", "1995-07-03T16:20:00Z", "1995-07-03T16:20:00Z").collect()
    assert len(same) == 1
    t = lookups.path_totals(p, "/a", "1995-07-01T00:00:00Z", "1995-08-01T00:00:00Z").collect()
    assert [(r.total_hits, r.total_bytes, r.windows_aggregated) for r in t] == [(7, 14, 2)]
    assert lookups.path_totals(p, "/a", "2000-01-01T00:00:00Z", "2000-01-02T00:00:00Z").count() == 0
    for bad, msg in [("   ", "path must not be blank")]:
        with pytest.raises(ValueError, match=msg):
            lookups.path_range(p, bad, "1995-07-01", "1995-08-01")
    with pytest.raises(ValueError, match="to must not be before from"):
        lookups.path_range(p, "/a", "1995-08-01T00:00:00Z", "1995-07-01T00:00:00Z")
    with pytest.raises(ValueError, match="parameter: from"):
        lookups.path_range(p, "/a", "yesterday", "1995-07-01T00:00:00Z")


def test_ip_and_status_argument_rules(spark):
    ip = spark.createDataFrame([("010.001.002.003", datetime(2025, 9, 1), 1)], "client_ip string, window_start timestamp, request_count bigint")
    assert lookups.ip_range(ip, "010.001.002.003", "2025-09-01", "2025-10-01").count() == 1
    assert lookups.ip_range(ip, "10.1.2.3", "2025-09-01", "2025-10-01").count() == 0
    for bad in ["not-an-ip", "hostname.example.com", "1.2.3", "256.1.1.1", " 1.2.3.4"]:
        with pytest.raises(ValueError, match="ip must be a valid IPv4 address"):
            lookups.ip_range(ip, bad, "2025-09-01", "2025-10-01")
    st = spark.createDataFrame([("4xx", datetime(2025, 9, 1), 1)], "status_class string, window_start timestamp, count bigint")
    for bad in ["invalid", "6xx", "200", "ok", "error", "4XX", "0xx"]:
        with pytest.raises(ValueError, match="statusClass must be one of"):
            lookups.status_range(st, bad, "2025-09-01", "2025-10-01")


def test_anomalies_for_day_order(spark):
    rows = [
        (date(1995, 7, 3), datetime(1995, 7, 3, 16, 20), "status_4xx_spike", "4xx", 600, 200),
        (date(1995, 7, 3), datetime(1995, 7, 3, 16, 20), "ip_request_spike", "10.66.66.66", 1500, 500),
        (date(1995, 7, 3), datetime(1995, 7, 3, 17, 0), "ip_request_spike", "10.0.0.1", 700, 500),
        (date(1995, 7, 4), datetime(1995, 7, 4, 0, 0), "ip_request_spike", "10.0.0.1", 700, 500),
    ]
    a = spark.createDataFrame(rows, "day date, window_start timestamp, metric string, subject string, value bigint, threshold bigint")
    got = [(r.window_start.hour, r.metric) for r in lookups.anomalies_for_day(a, "1995-07-03").collect()]
    assert got == [(17, "ip_request_spike"), (16, "ip_request_spike"), (16, "status_4xx_spike")]
    for bad in ["07-03-1995", "not-a-date", "1995-02-30"]:
        with pytest.raises(ValueError, match="expected YYYY-MM-DD"):
            lookups.anomalies_for_day(a, bad)


def test_ranking_splits_a_busy_window(spark):
    # One window holds most rows, with long runs of tied counts.
    busy = datetime(2025, 9, 10, 14, 20)
    rows = [(f"10.0.{i // 250}.{i % 250}", busy, (i % 7) + 1) for i in range(3000)]
    rows += [(f"172.16.0.{i}", datetime(2025, 9, 10, 14, 30), i % 3) for i in range(40)]
    ip = spark.createDataFrame(rows, "client_ip string, window_start timestamp, request_count bigint")
    got = {(r.window_start, r.client_ip): r.rank for r in metrics.rank_by_range(ip, partitions=16).collect()}
    want = {}
    for w in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == w), key=lambda r: (-r[2], r[0]))
        for rank, r in enumerate(ordered, start=1):
            want[(w, r[0])] = rank
    assert got == want


def test_three_series_share_the_grand_total(spark, odd, events):
    s = access_log.window_series(spark, odd)
    totals = {r.series: r.total for r in s.groupBy("series").agg({"hit_count": "sum"}).withColumnRenamed("sum(hit_count)", "total").collect()}
    assert totals == {"path": len(events), "ip": len(events), "status": len(events)}
