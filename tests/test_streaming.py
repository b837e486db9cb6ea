import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hitlens.plans import access_log, messages, stored, streams
from hitlens.sources.tables import EVENT_MESSAGES, stream_table
from hitlens.streaming import jobs, upsert


def _message(i, ip, ts):
    # Made-up request event for the test.
    v = {"host": ip, "client_ip": ip, "timestamp": ts, "method": "GET", "path": "/x", "protocol": "HTTP/1.0", "status": 200, "bytes": 10}
    return (ip.encode(), json.dumps(v).encode(), "access-logs", 0, i, datetime(2025, 1, 1), 0)


SCRIPT = [
    [("a", "00:01"), ("a", "00:02"), ("a", "00:03")],
    [("a", "00:04"), ("a", "00:05")],
    [("b", "00:30")],
    [("b", "00:31")],
    [("a", "00:06"), ("c", "00:21")],
]


def _land_script(spark, folder, batches, start=0):
    i = start * 10
    for batch in batches:
        rows = []
        for ip, hm in batch:
            rows.append(_message(i, ip, f"2025-09-01T{hm}:00Z"))
            i += 1
        spark.createDataFrame(rows, EVENT_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root):
    src = stream_table(spark, f"{root}/landing", "event_messages", max_files_per_trigger=1)
    m = jobs.start_metrics(streams.message_events(src), f"{root}/store", f"{root}/ck/m")
    a = jobs.start_accounting(streams.message_outcomes(src), f"{root}/store", f"{root}/ck/a")
    jobs.run_to_end(m, a)


def _ip_counts(spark, root):
    s = jobs.stored_series(spark, f"{root}/store").filter(F.col("series") == "ip")
    return {(r.subject, r.window_start.strftime("%H:%M")): r.hit_count for r in s.collect()}


def test_counts_accumulate_and_late_rows_drop(spark, tmp_path):
    root = str(tmp_path)
    _land_script(spark, f"{root}/landing", SCRIPT)
    _run(spark, root)
    assert _ip_counts(spark, root) == {("a", "00:00"): 5, ("b", "00:30"): 2, ("c", "00:20"): 1}
    events = jobs.stored_series(spark, f"{root}/store").filter(F.col("series") == "events").agg(F.sum("hit_count")).first()[0]
    usable = {r.outcome: r.lines for r in jobs.stored_outcomes(spark, f"{root}/store", streams.MESSAGE_OUTCOMES).collect()}["usable"]
    assert (usable, events) == (9, 8)


def test_resume_after_first_batch(spark, tmp_path):
    root = str(tmp_path)
    _land_script(spark, f"{root}/landing", SCRIPT[:1])
    _run(spark, root)
    assert _ip_counts(spark, root) == {("a", "00:00"): 3}
    _land_script(spark, f"{root}/landing", SCRIPT[1:2], start=1)
    _run(spark, root)
    assert _ip_counts(spark, root) == {("a", "00:00"): 5}


def test_single_batch_stream_equals_batch(spark, odd):
    batch = sorted(tuple(r) for r in messages.message_window_metrics(spark, odd).collect())
    stream = sorted(tuple(r) for r in streams.stream_access_metrics(spark, odd).collect())
    assert stream == batch
    drops = streams.stream_late_drops(spark, odd).first()
    assert drops.dropped == 0 and drops.usable == drops.counted


def test_resumed_stream_within_bounds(spark, odd):
    batch = {(r.series, r.subject, r.window_start): r.hit_count for r in messages.message_window_metrics(spark, odd).collect()}
    resumed = {(r.series, r.subject, r.window_start): r.hit_count for r in streams.stream_resume_after_stop(spark, odd).collect()}
    assert resumed and set(resumed) <= set(batch)
    assert all(0 < v <= batch[k] for k, v in resumed.items())


def test_resumed_stream_counts_equal_arrival_times(spark, tmp_path):
    # Made-up messages; those from 450 to 799 arrive at the same moment.
    rows = [
        (*_message(i, "a", "2025-09-01T00:01:00Z")[:5], datetime(2025, 9, 1) + timedelta(seconds=450 if 450 <= i < 800 else i), 0)
        for i in range(1000)
    ]
    spark.createDataFrame(rows, EVENT_MESSAGES).write.parquet(f"{tmp_path}/event_messages.parquet")
    found = {r.series: r.hit_count for r in streams.stream_resume_after_stop(spark, str(tmp_path)).collect()}
    assert found == {"path": 1000, "ip": 1000, "status": 1000}


def test_upsert_sink_equals_compaction(spark, odd, tmp_path):
    want = sorted(tuple(r) for r in stored.compact_window_updates(spark, odd, out=str(tmp_path / "c")).collect())
    got = sorted(tuple(r) for r in streams.stream_upsert_sink(spark, odd).collect())
    assert got == want


def test_many_source_batches_share_files_and_replays_replace(spark, tmp_path):
    folder = str(tmp_path / "updates")
    upsert.write_source_batches(spark.range(300).selectExpr("id div 2 as batch_id", "id as hits"), folder, 0)
    upsert.write_source_batches(spark.createDataFrame([(7, 99)], "batch_id long, hits long"), folder, 1)
    found = upsert.read_source_batches(spark, folder, "batch_id long, hits long")
    assert sorted(map(tuple, found.collect())) == sorted([(i // 2, i) for i in range(300) if i // 2 != 7] + [(7, 99)])
    assert len(found.inputFiles()) < 20


def test_stream_ingest_and_replay_equal_batch(spark, odd):
    counts = {r.outcome: r.lines for r in streams.stream_ingest_counts(spark, odd).collect()}
    acc = access_log.ingest_accounting(spark, odd).agg(*[F.sum(c).alias(c) for c in ("lines", "accepted", "malformed", "bad_timestamp", "non_ip_host")]).first()
    assert counts == {k: acc[k] for k in ("accepted", "malformed", "bad_timestamp", "non_ip_host")}
    assert sum(counts.values()) == acc.lines
    batch = {r.line_id: (r.key, json.loads(r.value)) for r in access_log.replay_log_to_messages(spark, odd).collect()}
    stream = {r.line_id: (r.key, json.loads(r.value)) for r in streams.stream_replay_log_to_messages(spark, odd).collect()}
    assert stream == batch


def test_stream_decode_and_lines_equal_batch(spark, odd):
    assert sorted(tuple(r) for r in streams.stream_decode_messages(spark, odd).collect()) == sorted(
        tuple(r) for r in messages.decode_event_messages(spark, odd).collect()
    )
    assert sorted(tuple(r) for r in streams.stream_log_lines_metrics(spark, odd).collect()) == sorted(
        tuple(r) for r in access_log.window_series(spark, odd).collect()
    )


def test_snapshots_keep_current_values(spark, tmp_path):
    root = str(tmp_path)
    _land_script(spark, f"{root}/landing", SCRIPT[:2])
    _run(spark, root)
    assert jobs.snapshot_store(spark, f"{root}/store")["series_updates"] is not None
    assert _ip_counts(spark, root) == {("a", "00:00"): 5}
    _land_script(spark, f"{root}/landing", SCRIPT[2:], start=2)
    _run(spark, root)
    assert _ip_counts(spark, root) == {("a", "00:00"): 5, ("b", "00:30"): 2, ("c", "00:20"): 1}
    jobs.snapshot_store(spark, f"{root}/store")
    assert _ip_counts(spark, root) == {("a", "00:00"): 5, ("b", "00:30"): 2, ("c", "00:20"): 1}
    outcomes = {r.outcome: r.lines for r in jobs.stored_outcomes(spark, f"{root}/store", streams.MESSAGE_OUTCOMES).collect()}
    assert outcomes["usable"] == 9


def _bounds(odd):
    """Per-key upper (all usable events) and lower (events not late) totals, by the lateness rule."""
    import pyarrow.parquet as pq

    from tests import brute

    rows = pq.read_table(f"{odd}/event_messages.parquet").to_pylist()
    events = []
    for m in rows:
        d = brute.decode_message(m["value"])
        t = brute.message_time(d["timestamp"]) if d else None
        if t is not None:
            events.append((m["timestamp"], d, t))
    events.sort(key=lambda e: e[0])
    upper, lower = {}, {}
    max_before, running, i = None, None, 0
    while i < len(events):
        j = i
        while j < len(events) and events[j][0] == events[i][0]:
            j += 1
        for arrival, d, t in events[i:j]:
            w = brute.window_start(t)
            late = max_before is not None and w + timedelta(minutes=10) <= max_before - timedelta(minutes=5)
            keys = []
            if d["path"] is not None:
                keys.append(("path", d["path"], w))
            if d["client_ip"] is not None:
                keys.append(("ip", d["client_ip"], w))
            if d["status"] is not None:
                keys.append(("status", brute.status_class(d["status"]), w))
            for k in keys:
                upper[k] = upper.get(k, 0) + 1
                if not late:
                    lower[k] = lower.get(k, 0) + 1
        for _, _, t in events[i:j]:
            running = t if running is None or t > running else running
        max_before = running
        i = j
    return upper, lower


def test_resumed_stream_respects_lateness_bounds(spark, odd):
    upper, lower = _bounds(odd)
    got = {(r.series, r.subject, r.window_start): r.hit_count for r in streams.stream_resume_after_stop(spark, odd).collect()}
    assert all(lower.get(k, 0) <= v <= upper[k] for k, v in got.items())
    assert all(k in got for k, v in lower.items() if v > 0)


def test_closed_windows_are_final_counts(spark, odd):
    upper, lower = _bounds(odd)
    rows = streams.stream_closed_windows(spark, odd).collect()
    assert rows
    for r in rows:
        k = (r.series, r.subject, r.window_start)
        assert lower.get(k, 0) <= r.hit_count <= upper[k]
    assert len({(r.series, r.subject, r.window_start) for r in rows}) == len(rows)
