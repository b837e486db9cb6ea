"""The tables that the continuous job keeps current; all messages are made up for the tests."""

import shutil
from datetime import datetime

from pyspark.sql import functions as F

from hitlens.config import Settings
from hitlens.operators import metrics
from hitlens.plans import messages, streams
from hitlens.plans.backfill import read_series
from hitlens.sources.tables import LOOKUP_REQUESTS, lookup_requests, stream_table
from hitlens.sources.versions import read_current, replace_days, replace_table, versions
from hitlens.streaming import tables
from tests.test_streaming import _land_script

LOW = Settings(ip_floor=3, status_floor=4)


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def _run(spark, root):
    events = streams.message_events(stream_table(spark, f"{root}/landing", "event_messages", max_files_per_trigger=1))
    tables.start(events, f"{root}/store", f"{root}/tables", f"{root}/checkpoint", LOW).awaitTermination()


def _board(spark, root):
    rows = tables.read_table(spark, f"{root}/tables", tables.LEADERBOARD).collect()
    return sorted((r.window_start.strftime("%d %H:%M"), r.rank, r.client_ip, r.request_count) for r in rows)


def test_tables_stay_current_over_batches_and_restarts(spark, tmp_path):
    root = str(tmp_path)
    _land_script(spark, f"{root}/landing", [[("a", "00:01"), ("b", "00:02")], [("a", "00:03"), ("b", "00:03"), ("b", "00:04")]])
    _run(spark, root)
    assert _board(spark, root) == [("01 00:00", 1, "b", 3), ("01 00:00", 2, "a", 2)]
    _land_script(spark, f"{root}/landing", [[("a", "00:05"), ("a", "00:06"), ("c", "00:12")]], start=2)
    _run(spark, root)
    assert _board(spark, root) == [("01 00:00", 1, "a", 4), ("01 00:00", 2, "b", 3), ("01 00:10", 1, "c", 1)]
    flagged = tables.read_table(spark, f"{root}/tables", tables.ANOMALIES).select("metric", "subject", "value")
    assert _rows(flagged) == [("ip_request_spike", "a", 4), ("ip_request_spike", "b", 3)]

    day = "2025-09-01"
    asked = [
        (1, "hits_for_path", "/x", f"{day}T00:00:00Z", f"{day}T00:10:00Z", None, None),
        (2, "ip_volume", "198.51.100.9", None, None, None, None),
        (3, "top_ips", None, f"{day}T00:00:00Z", None, None, 1),
        (4, "anomalies", None, None, None, day, None),
        (5, "status_distribution", "2xx", f"{day}T00:00:01Z", f"{day}T00:09:59Z", None, None),
        (6, "hits_for_path", " ", None, None, None, None),
    ]
    answers = streams.answer_from_tables(spark.createDataFrame(asked, LOOKUP_REQUESTS), f"{root}/tables", LOW)
    assert _rows(answers) == [(1, "count_hits", 2, 8, 80), (3, "top_ips", 1, 4, None), (4, "list_anomalies", 2, 7, None)]


def test_publishing_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    _land_script(spark, f"{root}/landing", [[("a", "00:01"), ("b", "00:02")]])
    _run(spark, root)
    before = versions(spark, f"{root}/tables/{tables.LEADERBOARD}")
    tables.publish(spark, f"{root}/store", f"{root}/tables", LOW)
    assert versions(spark, f"{root}/tables/{tables.LEADERBOARD}") == before
    # Stopped before it noted what it had published, the job writes these days again.
    shutil.rmtree(f"{root}/tables/published")
    tables.publish(spark, f"{root}/store", f"{root}/tables", LOW)
    assert versions(spark, f"{root}/tables/{tables.LEADERBOARD}") != before
    assert _board(spark, root) == [("01 00:00", 1, "a", 1), ("01 00:00", 2, "b", 1)]


def test_stream_answers_equal_batch_answers(spark, odd):
    answers = {r.request_id: r for r in streams.stream_answer_requests(spark, odd).collect()}
    s = messages.message_window_metrics(spark, odd).collect()
    hits = {}
    for r in s:
        hits.setdefault((r.series, r.subject), []).append((r.window_start, r.hit_count, r.byte_total))
    valid = streams.requests.valid_requests(lookup_requests(spark, odd)).collect()
    names = {"count_hits": "path", "ip_volume": "ip", "status_distribution": "status"}
    checked = 0
    for q in valid:
        if q.tool in names:
            inside = [h for h in hits.get((names[q.tool], q.subject), []) if q.from_ts <= h[0] <= q.to_ts]
            a = answers.get(q.request_id)
            assert (a is not None) == bool(inside)
            if inside:
                checked += 1
                assert (a.answer_rows, a.total) == (len(inside), sum(h[1] for h in inside))
                assert a.total_bytes == (sum(h[2] for h in inside) if q.tool == "count_hits" else None)
        elif q.tool == "top_ips":
            top = sorted((-h[1] for (name, _), rows in hits.items() if name == "ip" for h in rows if h[0] == q.window_ts))[:q.n_final]
            a = answers.get(q.request_id)
            assert (a.answer_rows, a.total) == (len(top), -sum(top)) if top else a is None
    assert checked


def test_stream_anomalies_and_leaderboard(spark, odd):
    low = Settings(ip_floor=4, status_floor=30)
    want = _rows(messages.message_anomalies(spark, odd, low.ip_floor, low.status_floor))
    assert want and _rows(streams.stream_anomalies(spark, odd, low)) == want
    board = streams.stream_top_ips(spark, odd).select("window_start", "client_ip", "request_count")
    ip = messages.message_window_metrics(spark, odd).where(F.col("series") == metrics.IP)
    assert _rows(board) == _rows(ip.select("window_start", "subject", "hit_count"))


def test_replaced_tables(spark, tmp_path):
    schema, table = "k string, n int, day date", str(tmp_path / "t")
    day = [datetime(2025, 9, d).date() for d in (1, 2, 3)]
    frame = lambda *rows: spark.createDataFrame(list(rows), schema)
    current = lambda: _rows(read_current(spark, table, schema))
    assert current() == []
    replace_table(frame(("a", 1, day[0]), ("b", 2, day[1])), table, "k")
    reader = read_current(spark, table, schema)
    replace_days(frame(("c", 3, day[1]), ("d", 4, day[2])), table, "k")
    assert current() == [("a", 1, day[0]), ("c", 3, day[1]), ("d", 4, day[2])]
    # A write that was cut off has no marker and is not read.
    frame(("x", 9, day[0])).write.partitionBy("day").parquet(f"{table}/base=1/version=0")
    (tmp_path / "t/base=1/version=0/_SUCCESS").unlink()
    assert len(current()) == 3
    replace_table(frame(("e", 5, day[2])), table, "k")
    assert current() == [("e", 5, day[2])]
    assert _rows(reader) == [("a", 1, day[0]), ("b", 2, day[1])]
    replace_table(frame().limit(0), table, "k")
    assert current() == []
