"""Continuous jobs fed the whole input in one micro-batch against their DuckDB statements."""

import duckdb
import pytest

from hitlens.plans import streams, streams_sql

CASES = [
    (streams_sql.STREAM_ACCESS_METRICS_SQL, streams.stream_access_metrics),
    (streams_sql.STREAM_TOP_IPS_SQL, streams.stream_top_ips),
    (streams_sql.STREAM_LATE_DROPS_SQL, streams.stream_late_drops),
    (streams_sql.STREAM_UPSERT_SINK_SQL, streams.stream_upsert_sink),
    (streams_sql.STREAM_INGEST_COUNTS_SQL, streams.stream_ingest_counts),
]


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "event_messages", "window_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con


def _norm(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


@pytest.mark.parametrize("sql, job", [c for c in CASES if c[1]], ids=[c[1].__name__ for c in CASES if c[1]])
def test_stream_matches_sql(spark, duck, odd, sql, job):
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(r) for r in job(spark, odd).collect()), key=repr)
    assert got == want
