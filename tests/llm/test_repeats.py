import random

import numpy as np
import pandas as pd

from hitlens.llm import repeats


def removed(docs):
    """Kept bytes of each document by looking up every string of an earlier one."""
    size, kept = repeats.MATCH_BYTES, {}
    for doc, text in docs:
        data = text.encode()
        earlier = {d[i:i + size] for other, t in docs if other < doc for d in [t.encode()] for i in range(len(d) - size + 1)}
        gone = {i + k for i in range(len(data) - size + 1) if data[i:i + size] in earlier for k in range(size)}
        kept[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    return kept


def test_popular_string_with_other_text_around_it(spark):
    # Made-up texts: one short string in all of them, and a long passage around it in some.
    dice = random.Random(5)

    def noise(n):
        return "".join(dice.choices("abcdefghij ", k=n))

    common, passage = "the same thirty bytes in each .", noise(40)
    docs = [(i, noise(60) + (passage if i % 7 == 0 else noise(40)) + common + noise(60)) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: bytes(r["repeats"]["kept"]) for r in repeats.remove_repeats(frame).collect()}
    assert found == removed(docs)
    assert sum(len(found[i]) < len(text) for i, text in docs) == 8


def test_short_strings_in_common_are_not_compared(spark, monkeypatch):
    # Made-up texts that share a string longer than a q-gram, but no match.
    dice, stored = random.Random(9), []
    keep = repeats._stored
    monkeypatch.setattr(repeats, "_stored", lambda rows: stored.append(keep(rows)) or stored[-1])

    def noise(n):
        return "".join(dice.choices("abcdefghij ", k=n))

    docs = [(i, noise(90) + "the same thirty bytes in each ." + noise(90)) for i in range(20)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    assert found.where("repeats.n_removed > 0").count() == 0
    assert stored[0].count() > 0 and stored[1].count() == 0


def test_strings_that_repeat_within_a_text(spark):
    # Made-up texts of short pieces in ever different order, many with a period.
    dice = random.Random(10)
    pieces = ["=" * 45, "| --- " * 7, "ab" * 18, "abcdefghijklmnopqrstu", "one more piece of text, ", "x", "yz"]
    docs = [(i, "".join(dice.choices(pieces, k=12))) for i in range(40)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: bytes(r["repeats"]["kept"]) for r in found.collect()} == removed(docs)


def test_cut_characters_go_whole(spark):
    # The second text repeats the first from the middle of a character on: é and ã share their first byte.
    tail = "".join(chr(0x430 + i % 32) for i in range(40))
    docs = spark.createDataFrame([(1, "xé" + tail), (2, "yĩ" + tail)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs, whole_characters=True).selectExpr(
        "doc_id", "cast(repeats.kept as string) as text").collect()}
    assert kept == {1: "xé" + tail, 2: "y"}


def test_runs_to_compare_travel_as_their_bytes():
    text = "".join(random.Random(6).choices("abcdefghij ", k=400))
    found = repeats.runs(text.encode())
    spans = found["start"] * (repeats.REACH + 1) + found["positions"]
    rows = pd.DataFrame([(1, 0, text, np.zeros(0, np.int64), spans, found["gram"])])
    sent = pd.concat(repeats._open_runs([rows]))
    assert len(sent) == len(spans) and sent["positions"].sum() == len(text) - repeats.MATCH_BYTES + 1
    assert [c.decode() for c in sent["content"]] == [
        text[start:start + n + repeats.MATCH_BYTES - 1] for start, n in zip(found["start"], found["positions"])]
