import math
import re
from collections import Counter

import pytest

from hitlens.llm import queries, search


def rank_all(docs, items, top=50):
    """Scores every document for every item, one by one."""
    def split(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    counts = [(doc, Counter(split(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(split(text))
    rows = set()
    for item, terms in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms if t in c)
            if score > 0:
                scored.append((-score, (doc is not None, doc or 0), doc))
        rows |= {(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scored)[:top])}
    return rows


def found(frame):
    rows = [tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(queries.documents_for_benchmark(spark, folder)) == rank_all(docs, items)


def test_many_bundles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BUNDLE_ITEMS", 3)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 40)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(words[(i * j * j + j) % (3 + i % 57)] for j in range(1 + i % 23))) for i in range(500)]
    docs += [(500 + i, "Copied W1 w2 w50") for i in range(200)] + [(3, "w1 w1"), (3, "w1 w1"), (None, "w2"), (900, None), (901, "-")]
    items = [(i, " ".join(words[(7 * i + j * i) % 60] for j in range(9))) for i in range(10)]
    items += [(1, "w5 copied"), (None, "w50 w50"), (11, None), (12, "unseen"), (13, "")]
    extra = "term string, block int"
    got = search.search(
        spark.createDataFrame([(*d, "w1", 0) for d in docs], f"doc_id long, text string, {extra}"),
        spark.createDataFrame([(*i, "w1", 0) for i in items], f"item_id long, text string, {extra}"), top=5)
    assert found(got) == rank_all(docs, items, top=5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert not search.search(docs.limit(0), items).collect()
    assert not search.search(docs, items.limit(0)).collect()
