import json
import os

from pyspark.sql import functions as F

from hitlens.plans import access_log, backfill, messages
from tests import brute


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_parsed_events_idempotent(spark, odd, tmp_path):
    out = str(tmp_path / "landed")
    first = _rows(backfill.land_parsed_events(spark, odd, out=out))
    again = _rows(backfill.land_parsed_events(spark, odd, out=out))
    assert first == again
    events = _rows(access_log.parse_clf_events(spark, odd))
    assert [r[:9] for r in first] == events
    q = spark.read.parquet(f"{out}/quarantine")
    reasons = {r.line_id: r.reason for r in q.collect()}
    assert reasons == {r.line_id: r.reason for r in access_log.clf_reject_reasons(spark, odd).collect()}
    assert len(first) + len(reasons) == len(brute.lines(odd))


def test_land_decoded_messages(spark, odd, tmp_path):
    out = str(tmp_path / "landed")
    landed = _rows(messages.land_decoded_messages(spark, odd, out=out))
    decoded = messages.decode_event_messages(spark, odd).filter(F.col("event_time").isNotNull())
    assert len(landed) == decoded.count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert set(r.reason for r in q.collect()) <= {"undecodable", "bad_time"}
    assert len(landed) + q.count() == spark.read.parquet(f"{odd}/event_messages.parquet").count()


def test_backfill_writes_tables_and_reruns_cleanly(spark, odd, tmp_path):
    out = str(tmp_path / "bf")
    first = _rows(backfill.backfill_access_metrics(spark, odd, out=out))
    again = _rows(backfill.backfill_access_metrics(spark, odd, out=out))
    assert first == again == _rows(access_log.window_series(spark, odd))
    for t in ("metrics_by_path", "metrics_by_ip", "metrics_by_status", "top_ips_by_window", "anomalies"):
        assert os.path.isdir(f"{out}/{t}")
    assert spark.read.parquet(f"{out}/metrics_by_ip").count() == spark.read.parquet(f"{out}/top_ips_by_window").count()


def test_backfill_counts_the_outcomes_of_each_file(spark, odd, tmp_path):
    backfill.backfill_access_metrics(spark, odd, out=str(tmp_path))
    counts = spark.read.parquet(f"{tmp_path}/ingest")
    assert _rows(counts) == _rows(access_log.ingest_accounting(spark, odd).select(*counts.columns))
    assert sum(r.lines for r in counts.collect()) == len(brute.lines(odd))


def test_replay_counts_the_lines_it_skips(spark, odd, tmp_path):
    def outcomes(folder, out):
        n_messages = access_log.replay_log_to_messages(spark, folder, out=out).count()
        counts = {r.outcome: r.lines for r in spark.read.json(f"{out}/_ingest").collect()}
        assert counts["accepted"] == n_messages
        return counts

    reasons = access_log.clf_reject_reasons(spark, odd).groupBy("reason").count().collect()
    found = outcomes(odd, str(tmp_path / "all"))
    assert {name: n for name, n in found.items() if n and name != "accepted"} == {r.reason: r["count"] for r in reasons}
    spark.read.parquet(f"{odd}/access_lines.parquet").where("false").write.parquet(f"{tmp_path}/none/access_lines.parquet")
    assert set(outcomes(str(tmp_path / "none"), str(tmp_path / "empty")).values()) == {0}


def test_export_writes_json_records(spark, sf001, tmp_path):
    out = str(tmp_path / "records")
    rows = access_log.export_path_records(spark, sf001, out=out).collect()
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written += [json.loads(line) for line in fh]
    assert [tuple(d.values()) for d in written] == [tuple(r) for r in rows]
    assert all(set(d) == {"path", "windowStart", "hitCount", "byteTotal"} for d in written)
    assert all(d["windowStart"].endswith("Z") for d in written)


def test_anomaly_export_is_written_in_ordered_parts(spark, tmp_path, monkeypatch):
    # Made-up anomalies, more than one task should write.
    found = spark.range(1000).selectExpr(
        "timestamp_seconds(1756684800 + id * 60) AS window_start", "'ip' AS metric", "string(id) AS subject", "id AS value", "1L AS threshold")
    monkeypatch.setattr(access_log, "anomalies_for_day", lambda *_: found.orderBy(F.col("window_start").desc()))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        rows = access_log.export_anomaly_records(spark, "", out=str(tmp_path / "records")).collect()
    finally:
        spark.conf.unset(merging)
    parts = sorted((tmp_path / "records").glob("*.json"))
    assert len(parts) > 1
    written = [json.loads(line) for part in parts for line in part.read_text(encoding="utf-8").splitlines()]
    assert [tuple(d.values()) for d in written] == [tuple(r) for r in rows]


def test_replay_messages_carry_the_event(spark, odd):
    events = {r.line_id: r for r in access_log.parse_clf_events(spark, odd).collect()}
    msgs = access_log.replay_log_to_messages(spark, odd).collect()
    assert len(msgs) == len(events)
    for m in msgs:
        e = events[m.line_id]
        v = json.loads(m.value)
        assert m.key == e.client_ip
        assert (v["host"], v["client_ip"], v["method"], v["path"], v["protocol"], v["status"], v["bytes"]) == (
            e.host, e.client_ip, e.method, e.path, e.protocol, e.status, e.bytes
        )
        assert brute.message_time(v["timestamp"]) == e.event_time


def test_rerun_replaces_the_anomalies(spark, odd, tmp_path):
    out = str(tmp_path / "anomalies")
    assert access_log.window_anomalies(spark, odd, 3, 10, out=out).count() > 0
    assert access_log.window_anomalies(spark, odd, 10**9, 10**9, out=out).count() == 0
