from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitlens.functions import events as ev
from hitlens.operators import decode
from hitlens.plans import messages
from tests import brute


@pytest.fixture(scope="module")
def raw(odd):
    return pq.read_table(f"{odd}/event_messages.parquet").to_pylist()


def test_decode_against_plain_python(spark, odd, raw):
    got = {(r.partition, r.offset): r for r in messages.decode_event_messages(spark, odd).collect()}
    assert len(got) == len({(m["partition"], m["offset"]) for m in raw})
    for m in raw:
        want = brute.decode_message(m["value"])
        r = got[(m["partition"], m["offset"])]
        if want is None:
            assert all(r[f] is None for f in ("host", "client_ip", "timestamp", "method", "path", "protocol", "status", "bytes"))
            assert r.event_time is None
        else:
            for f, v in want.items():
                if f in ("status",) and isinstance(v, int) and not -(2**31) <= v < 2**31:
                    v = None
                assert r[f] == v, (f, m)
            assert r.event_time == brute.message_time(want["timestamp"])


def test_reject_counts_law(spark, odd, raw):
    r = messages.message_reject_counts(spark, odd).collect()[0]
    assert r.messages == len(raw) == r.undecodable + r.bad_time + r.usable
    undecodable = sum(1 for m in raw if brute.decode_message(m["value"]) is None)
    assert r.undecodable == undecodable


def test_message_series_against_plain_python(spark, odd, raw):
    events = []
    for m in raw:
        d = brute.decode_message(m["value"])
        if d is None:
            continue
        t = brute.message_time(d["timestamp"])
        if t is None:
            continue
        events.append(dict(d, event_time=t))
    want = Counter()
    for e in events:
        w = brute.window_start(e["event_time"])
        if e["path"] is not None:
            want[("path", e["path"], w)] += 1
        if e["client_ip"] is not None:
            want[("ip", e["client_ip"], w)] += 1
        if e["status"] is not None:
            want[("status", brute.status_class(e["status"]), w)] += 1
    got = {(r.series, r.subject, r.window_start): r.hit_count for r in messages.message_window_metrics(spark, odd).collect()}
    assert got == dict(want)


def test_undecodable_shapes(spark):
    # Made-up message values: valid, empty object, cut off, trailing text, array, bare text.
    values = ['{"host":"a","status":"200","bytes":5}', "{}", '{"host":"a"', '{"host":"a"} xx', '[{"host":"a"}]', "ping"]
    df = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    got = {r.offset: r for r in decode.decode_messages(df).collect()}
    assert [got[i].decodable for i in range(6)] == [True, True, False, False, False, False]
    assert got[0].host == "a" and got[0].status is None and got[0].bytes == 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_jobs_match_sql(spark, which, request):
    import duckdb

    from hitlens.plans import oracles

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW event_messages AS SELECT * FROM '{folder}/event_messages.parquet'")
    cases = [
        (messages.decode_event_messages, oracles.DECODE_EVENT_MESSAGES_SQL),
        (messages.message_reject_counts, oracles.MESSAGE_REJECT_COUNTS_SQL),
        (messages.message_window_metrics, oracles.MESSAGE_WINDOW_METRICS_SQL),
        (lambda s, d: messages.message_anomalies(s, d, 2, 3), oracles.message_anomalies_sql(2, 3)),
    ]
    for fn, sql in cases:
        want = sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in con.execute(sql).fetchall())
        got = sorted(tuple(r) for r in fn(spark, folder).collect())
        assert got == want


def test_only_one_json_object_is_decodable(spark):
    # Made-up message values and whether each is exactly one JSON object.
    made = {
        '{"host":"a"}': True, ' {"host":"a", "n":{"x":[1]}}\n': True, "{}": True, '{"a":1,"a":2}': True,
        '{"host":"a"}{"host":"b"}': False, "{'host':'a'}": False, '{"host":"a"} x}': False, '{"host":"a"},{}': False,
        '[{"host":"a"}]': False, "null": False, "1": False, "": False, '{"host":"a"': False,
    }
    rows = spark.createDataFrame([(t,) for t in made], "t string").select("t", ev.is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == made
