import numpy as np
import pytest

from hitlens.llm import embeddings


@pytest.fixture
def vectors():
    dice = np.random.default_rng(4)
    apart = dice.normal(size=(60, 16))
    return np.concatenate([apart, apart[:30] + dice.normal(size=(30, 16)) * 0.25, apart[:10]])


def test_each_vector_is_sent_once_per_piece(spark, vectors):
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)]
    classes = spark.createDataFrame(rows, "node long, embedding array<double>, label int, copies long")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    cells = embeddings._cells(embeddings._unit(vectors[:embeddings.PIVOTS]), 0.4)
    assert embeddings._blocks(classes, cells).count() == len(rows)


def test_links_across_pieces_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(embeddings, "PIECE", 16)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    near = (units @ units.T >= embeddings.MIN_COSINE) & (label[:, None] == label)
    assert near.sum() > len(rows) + 20
    assert {r["vec_id"]: r["n_links"] for r in found.collect()} == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}
