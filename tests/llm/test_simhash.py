import numpy as np

from hitlens.llm import simhash
from hitlens.llm.common import local_roots
from hitlens.session import ensure_checkpoint_dir


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: exact copies, a repeated row, and rows without an id or a text.
    words = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"term{i * i}" for i in range(200))
    made = [(5, words), (3, words), (3, words), (9, other), (7, None), (8, ""), (None, "a text of its own without an id")]
    docs = spark.createDataFrame([(*m, "kept") for m in made], "doc_id long, text string, lang string")
    left = simhash.drop_near_duplicates(docs)
    found = sorted(map(tuple, left.collect()), key=repr)
    assert found == sorted([(3, words, "kept"), (9, other, "kept"), (7, None, "kept"), (None, made[-1][1], "kept")], key=repr)
    assert left.columns == docs.columns


def test_split_tries_link_like_all_pairs(spark, monkeypatch):
    # Fingerprints made to crowd into a few tries: most bits are equal, many pairs are near.
    monkeypatch.setattr(simhash, "PIECE", 16)
    dice = np.random.default_rng(4)
    crowd = np.full(600, 0xF00F_1234_8000_0001, np.uint64)
    for _ in range(4):
        crowd = crowd ^ (np.uint64(1) << dice.integers(0, 64, 600, np.uint64))
    prints = np.unique(np.r_[crowd, dice.integers(0, 2**64, 300, np.uint64)])
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits long")
    ensure_checkpoint_dir(spark)
    found = simhash.links(frame).toPandas()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.MAX_BITS)
    got = local_roots(len(prints), found["node"].map(place).to_numpy(), found["root"].map(place).to_numpy())
    assert got.tolist() == local_roots(len(prints), near[:, 0], near[:, 1]).tolist()
    assert len(set(got.tolist())) < len(prints) - 100
