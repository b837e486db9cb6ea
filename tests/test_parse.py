from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hitlens.operators import parse
from hitlens.plans import access_log
from tests import brute

TS = "[01/Jul/1995:00:00:01 -0400]"

# Made-up log lines covering each grammar rule, with the expected outcome.
VECTORS = [
    (f'10.0.0.1 - - {TS} "GET /a HTTP/1.0" 200 6245', ("GET", "/a", "HTTP/1.0", 200, 6245)),
    (f'10.0.0.1 id bob {TS} "GET /a?q=1 HTTP/1.0" 304 -', ("GET", "/a?q=1", "HTTP/1.0", 304, 0)),
    (f'10.0.0.1 - - {TS} "get /a HTTP/1.0" - -', ("get", "/a", "HTTP/1.0", 0, 0)),
    (f'10.0.0.1 - - {TS} "G3T /a HTTP/1.0" 400 1', ("UNKNOWN", "/a", "HTTP/1.0", 400, 1)),
    (f'10.0.0.1 - - {TS} "GET /a b.html HTTP/1.0" 200 1', ("GET", "/a", "b.html HTTP/1.0", 200, 1)),
    (f'10.0.0.1 - - {TS} "GET /a " 200 1', ("GET", "/a", "", 200, 1)),
    (f'10.0.0.1 - - {TS} "GET /caf\xe9 HTTP/1.0" 200 1', ("GET", "/caf\xe9", "HTTP/1.0", 200, 1)),
    (f'999.1.1.1 - - {TS} "GET /a HTTP/1.0" 200 1', ("GET", "/a", "HTTP/1.0", 200, 1)),
    (f'  10.0.0.1 - - {TS} "GET /a HTTP/1.0" 200 1\r', ("GET", "/a", "HTTP/1.0", 200, 1)),
    (f'10.0.0.1 - - {TS} "GET /a" 200 1', "malformed"),
    (f'10.0.0.1 - - {TS} "GET /a HTTP/1.0" 20 1', "malformed"),
    (f'10.0.0.1 - - {TS} "GET /a HTTP/1.0" 200 1 "-" "curl"', "malformed"),
    ("", "malformed"),
    ('10.0.0.1 - - [31/Feb/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 1', "bad_timestamp"),
    ('10.0.0.1 - - [01/Jul/1995:00:00:01] "GET /a HTTP/1.0" 200 1', "bad_timestamp"),
    ('10.0.0.1 - - [01/Xxx/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 1', "bad_timestamp"),
    ('10.0.0.1 - - [1995-07-01T00:00:01Z] "GET /a HTTP/1.0" 200 1', "bad_timestamp"),
    (f'www.example.com - - {TS} "GET /a HTTP/1.0" 200 1', "non_ip_host"),
    (f'::1 - - {TS} "GET /a HTTP/1.0" 200 1', "non_ip_host"),
]


def _frame(spark, texts):
    rows = [(i, "f", bytearray(t.encode("latin-1"))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line binary")


def test_vectors(spark):
    df = _frame(spark, [v[0] for v in VECTORS])
    got = {r.line_id: r for r in parse.classify_lines(df).collect()}
    for i, (_, want) in enumerate(VECTORS):
        r = got[i]
        if isinstance(want, str):
            assert r.reason == want, (i, r)
        else:
            assert r.reason is None, (i, r)
            assert (r.method_norm, r.path, r.protocol, r.status, r.bytes) == want
            assert r.event_time == datetime(1995, 7, 1, 4, 0, 1)


def test_offsets_and_case(spark):
    texts = [
        '1.2.3.4 - - [01/sep/2025:00:00:01 +0530] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [01/SEP/2025:00:00:01 +2330] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [01/Sep/2025:00:00:01 +2400] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [01/Sep/2025:00:00:01 -0060] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [03/Jul/1995:22:00:00 -0400] "GET / HTTP/1.0" 200 1',
    ]
    got = {r.line_id: r.event_time for r in parse.classify_lines(_frame(spark, texts)).collect()}
    assert got[0] == datetime(2025, 8, 31, 18, 30, 1)
    assert got[1] == datetime(2025, 8, 31, 0, 30, 1)
    assert got[2] is None and got[3] is None
    assert got[4] == datetime(1995, 7, 4, 2, 0, 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whole_table_against_plain_python(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = {}
    for line_id, _, raw in brute.lines(folder):
        reason, f = brute.parse(raw)
        expected[line_id] = (reason, f)
    rejects = {r.line_id: r.reason for r in access_log.clf_reject_reasons(spark, folder).collect()}
    assert rejects == {k: v[0] for k, v in expected.items() if v[0] is not None}
    events = {r.line_id: r for r in access_log.parse_clf_events(spark, folder).collect()}
    accepted = {k: v[1] for k, v in expected.items() if v[0] is None}
    assert set(events) == set(accepted)
    for k, f in accepted.items():
        e = events[k]
        assert (e.host, e.client_ip, e.event_time, e.method, e.path, e.protocol, e.status, e.bytes) == (
            f["host"], f["host"], f["event_time"], f["method_norm"], f["path"], f["protocol"], f["status"], f["bytes"],
        ), k
    fields = {r.line_id: r for r in access_log.clf_field_extract(spark, folder).collect()}
    matched = {k: v[1] for k, v in expected.items() if v[1] is not None}
    assert set(fields) == set(matched)
    for k, f in matched.items():
        r = fields[k]
        assert (r.host, r.time_text, r.method, r.path, r.protocol, r.status_text, r.bytes_text) == (
            f["host"], f["time_text"], f["method"], f["path"], f["protocol"], f["status_text"], f["bytes_text"],
        )
    times = {r.line_id: r.event_time for r in access_log.clf_timestamp_parse(spark, folder).collect()}
    assert times == {k: f["event_time"] for k, f in matched.items()}


def test_decode_round_trip(spark, odd):
    df = access_log.decode_log_lines(spark, odd)
    back = df.select("line_id", F.encode("text", "ISO-8859-1").alias("b"))
    raw = {r.line_id: r.line for r in spark.read.parquet(f"{odd}/access_lines.parquet").collect()}
    for r in back.collect():
        assert bytes(r.b) == bytes(raw[r.line_id])


def test_ingest_accounting_law(spark, odd):
    rows = access_log.ingest_accounting(spark, odd).collect()
    want = {}
    for _, fname, raw in brute.lines(odd):
        reason, _ = brute.parse(raw)
        c = want.setdefault(fname, {"lines": 0, "accepted": 0, "malformed": 0, "bad_timestamp": 0, "non_ip_host": 0})
        c["lines"] += 1
        c[reason or "accepted"] += 1
    got = {r.file_name: {k: r[k] for k in ("lines", "accepted", "malformed", "bad_timestamp", "non_ip_host")} for r in rows}
    assert got == want
    for r in rows:
        assert r.lines == r.accepted + r.malformed + r.bad_timestamp + r.non_ip_host


def test_raw_log_files_read_as_latin1(spark, tmp_path):
    from hitlens.sources.logs import read_log_files

    # Made-up log file with a Latin-1 path, a CR line end and an empty line.
    lines = [f'10.0.0.1 - - {TS} "GET /caf\xe9 HTTP/1.0" 200 1\r', "", f'10.0.0.2 - - {TS} "GET /b HTTP/1.0" 404 -']
    (tmp_path / "access.log").write_bytes("\n".join(lines).encode("latin-1"))
    text = read_log_files(spark, str(tmp_path)).withColumn("line_id", F.monotonically_increasing_id())
    got = parse.classify_lines(text, keep=("line_id",), text_col="text").collect()
    assert sorted(r.path for r in got if r.reason is None) == ["/b", "/caf\xe9"]
    assert sum(1 for r in got if r.reason == "malformed") == 1


def test_strip_keeps_a_final_next_line_character(spark):
    # Made-up line ending in a space and U+0085, which is not stripped.
    df = _frame(spark, [f'10.0.0.1 - - {TS} "GET /a HTTP/1.0" 200 1 \x85'])
    r = parse.classify_lines(df).collect()[0]
    assert r.reason == "malformed"
