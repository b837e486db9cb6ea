import duckdb

from hitlens.plans import oracles, stored


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW window_updates AS SELECT * FROM '{folder}/window_updates.parquet'")
    return con.execute(sql).fetchall()


def _naive(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo is not None else v


def test_compaction_matches_sql_and_is_idempotent(spark, odd, tmp_path):
    out = str(tmp_path / "stored")
    first = sorted(tuple(r) for r in stored.compact_window_updates(spark, odd, out=out).collect())
    want = sorted(tuple(_naive(v) for v in r) for r in _duck(odd, oracles.COMPACT_WINDOW_UPDATES_SQL))
    assert first == want
    again = sorted(tuple(r) for r in stored.compact_window_updates(spark, odd, out=out).collect())
    assert again == first
    previous = stored.read_compacted(spark, out)
    updates = spark.read.parquet(f"{odd}/window_updates.parquet")
    merged = stored.compact_updates(updates, str(tmp_path / "merged"), previous=previous)
    assert sorted(tuple(r) for r in merged.select(*stored.STORED_COLUMNS).collect()) == first


def test_stored_lookups_match_sql(spark, sf001):
    cases = [
        (stored.stored_path_range_lookup, oracles.STORED_PATH_RANGE_LOOKUP_SQL),
        (stored.stored_ip_range_lookup, oracles.STORED_IP_RANGE_LOOKUP_SQL),
        (stored.stored_top_ips_for_window, oracles.STORED_TOP_IPS_FOR_WINDOW_SQL),
        (stored.stored_status_range_lookup, oracles.STORED_STATUS_RANGE_LOOKUP_SQL),
        (stored.stored_anomalies_for_day, oracles.STORED_ANOMALIES_FOR_DAY_SQL),
    ]
    for fn, sql in cases:
        got = [tuple(r) for r in fn(spark, sf001).collect()]
        want = [tuple(_naive(v) for v in r) for r in _duck(sf001, sql)]
        assert got == want, fn.__name__


def test_served_lookups_prune_days(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    stored.compact_window_updates(spark, sf001, out=out)
    served = stored.served_path_range(spark, out, "/shop/index.html", "2025-09-05T00:00:00Z", "2025-09-06T12:00:00Z")
    lazy = stored.stored_path_range_lookup(spark, sf001, "/shop/index.html", "2025-09-05T00:00:00Z", "2025-09-06T12:00:00Z")
    assert [tuple(r) for r in served.collect()] == [tuple(r) for r in lazy.collect()]
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series" in plan and "day" in plan.split("PartitionFilters:")[1].split("]")[0]
    ip = stored.served_ip_range(spark, out, "198.18.7.23", "2025-09-01T00:00:00Z", "2025-10-01T00:00:00Z")
    assert [tuple(r) for r in ip.collect()] == [tuple(r) for r in stored.stored_ip_range_lookup(spark, sf001).collect()]
