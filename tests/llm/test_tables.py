"""Whole tables, clean and odd, against plain single-process versions of each operator."""

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from hitlens.llm import queries


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def got(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def sha(data):
    return hashlib.sha256(data).hexdigest()


def smallest_reachable(ids, pairs):
    """Smallest id of each item's group, by repeated relabelling."""
    group = list(range(len(ids)))

    def find(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for a, b in pairs:
        group[find(a)] = find(b)
    low = defaultdict(list)
    for i, item in enumerate(ids):
        low[find(i)].append(item)
    return [min((x for x in low[find(i)] if x is not None), default=None) for i in range(len(ids))]


def test_encoding_equals_whole_texts(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    want = Counter()
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[doc, len(ids), sha(" ".join(map(str, ids)).encode()), sha(decoded.encode())] += 1
    assert got(queries.encoded_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_near_duplicates_equal_all_pairs(spark, folder):
    docs = rows(spark, folder, "documents", "doc_id", "text")
    prints = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        ones = Counter(bit for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for bit in range(64) if h >> bit & 1)
        prints.append(sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles)))
    bits = np.array(prints, np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3)
    groups = smallest_reachable([d for d, _ in docs], pairs)
    want = Counter((doc, f"{p:016x}", g) for (doc, _), p, g in zip(docs, prints, groups))
    assert got(queries.near_duplicate_documents(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_token_store_round_trip(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    want = Counter()
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    stored = [tuple(r) for r in queries.stored_tokens(spark, folder).select("start", "n_tokens", "doc_id", "ids_crc32").collect()]
    assert Counter((d, n, c) for _, n, d, c in stored) == want
    stored.sort(key=lambda r: r[0])
    assert [r[0] for r in stored] == [0, *itertools.accumulate(r[1] for r in stored)][:-1]
    ids = [r[2] for r in stored if r[2] is not None]
    assert ids == sorted(ids)


def test_repeats_equal_a_table_of_all_strings(spark, folder):
    docs = [(doc, (text or "").encode()) for doc, text in rows(spark, folder, "documents", "doc_id", "text")]
    first = {}
    for doc, data in docs:
        for i in range(len(data) - 49 if doc is not None else 0):
            piece = hash(data[i:i + 50])
            first[piece] = min(doc, first.get(piece, doc))
    want = Counter()
    for doc, data in docs:
        gone = bytearray(len(data))
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[hash(data[i:i + 50])] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(kept)] += 1
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert got(queries.documents_without_repeats(spark, folder), *columns) == want


def test_leaks_equal_window_lookup(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in rows(spark, folder, "benchmark", "item_id", "text"):
        found = words(text)
        for i in range(max(len(found) - 9, 1) if found else 0):
            windows[tuple(found[i:i + 10])].add("" if item is None else str(item))
    lengths = {len(w) for w in windows}
    want = Counter()
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        found, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if names := windows.get(tuple(found[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= names
        want[doc, len(found), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit)] += 1
    columns = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    assert got(queries.benchmark_leaks(spark, folder), *columns) == want


def test_vector_links_equal_all_pairs(spark, folder):
    vectors = rows(spark, folder, "embeddings", "vec_id", "embedding", "label")
    usable, units = [], []
    for i, (_, vector, label) in enumerate(vectors):
        if vector and label is not None and None not in vector and np.isfinite(vector).all() and any(vector):
            usable.append(i)
            units.append(np.array(vector) / np.linalg.norm(vector))
    units, labels = np.array(units), np.array([vectors[i][2] for i in usable])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    links = dict(zip(usable, near.sum(axis=1).tolist()))
    groups = smallest_reachable([v[0] for v in vectors], [(usable[a], usable[b]) for a, b in np.argwhere(near)])
    want = Counter((v[0], links.get(i, 0), g) for i, (v, g) in enumerate(zip(vectors, groups)))
    assert got(queries.near_duplicate_vectors(spark, folder), "vec_id", "n_links", "component_id") == want


def test_languages_on_held_out_documents(spark, folder):
    lang = dict(rows(spark, folder, "documents", "doc_id", "lang"))
    found = queries.document_languages(spark, folder).where("held_out and lang_pred != 'und'").collect()
    right = [r["lang_pred"] == lang[r["doc_id"]] for r in found if lang[r["doc_id"]]]
    assert np.mean(right) > 0.9


def test_toxicity_on_held_out_documents(spark, folder):
    toxic = dict(rows(spark, folder, "labels", "doc_id", "toxic"))
    found = [r for r in queries.toxic_documents(spark, folder).where("held_out").collect() if toxic.get(r["doc_id"]) is not None]
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in found]) > 0.9


def test_every_page_has_two_records(spark, folder):
    want = Counter((url, kind) for url, in rows(spark, folder, "pages", "url") for kind in ("metadata", "conversion"))
    assert got(queries.page_derivatives(spark, folder), "target_uri", "warc_type") == want
