import zlib
from collections import Counter, defaultdict

from hitlens.llm import queries, shards


def check(found, docs, n_shards):
    """Every row once, slots without gaps, equal texts together; returns the shards' loads."""
    sizes = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == sizes
    slots, loads, homes = defaultdict(list), [0] * n_shards, defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[r.size, r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    return loads


def test_whole_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
        loads = check(queries.sharded_documents(spark, f"{data_root}/{name}").collect(), docs, 8)
        assert max(loads) - min(loads) < 0.001 * sum(loads)


def test_small_groups_are_bundled(spark, monkeypatch):
    monkeypatch.setattr(shards, "UNITS", 64)
    docs = [(i, f"text {i} " * (1 + i % 7)) for i in range(3000)] + [(3000 + i, "the same text") for i in range(500)]
    loads = check(shards.assign(spark.createDataFrame(docs, "doc_id long, text string"), 5).collect(), docs, 5)
    assert max(loads) - min(loads) < 0.02 * sum(loads)


def test_hot_group_nulls_and_extra_columns(spark):
    docs = [(i, "copied text " * 10) for i in range(60)] + [(60, None), (61, ""), (61, ""), (None, "x" * 500)]
    docs += [(100 + i, "own text %d" % i) for i in range(40)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, shard int, size int")
    loads = check(shards.assign(frame, 3).collect(), docs, 3)
    assert max(loads) == 60 * 121
    assert not shards.assign(frame.limit(0), 3).collect()


def test_largest_first_to_the_least_loaded():
    assert shards.schedule([9, 7, 6, 5, 4, 3], 3) == [0, 1, 2, 2, 1, 0]
