from collections import Counter

import numpy as np
import pytest

from hitlens.llm import queries, whitening


def check(found, vectors, components=8):
    """Against one plain eigendecomposition over all rows, copies and all."""
    fit = [(i, v) for i, v in vectors if v is not None and len(v) and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in fit], float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = Counter()
    for (i, _), row in zip(fit, x.tolist()):
        deviation = sum((n * a - int(s)) ** 2 for a, s in zip(row, sums))
        want.update((i, c + 1, n, deviation) for c in range(components))
    assert Counter((r.vec_id, r.component, r.n, r.deviation) for r in found) == want
    for c in range(components):
        rows = sorted((r.vec_id is not None, r.vec_id or 0, abs(r.whitened)) for r in found if r.component == c + 1)
        plain = centred @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose([r[2] for r in rows], [
            r[2] for r in sorted((i is not None, i or 0, abs(z)) for (i, _), z in zip(fit, plain))], atol=1e-6)
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[c + 1] for c in range(components)], values[::-1][:components] / values.sum())
    assert max(r.identity_error for r in found) < 1e-6


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, name):
    rows = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(queries.whitened_vectors(spark, f"{data_root}/{name}").collect(), [tuple(r) for r in rows])


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, vector int, n int")


def test_copies_and_unusable_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=3).astype(np.float32).tolist()) for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(300)] + [(1, rows[1][1]), (None, rows[2][1])]
    bad = [(500, None), (501, []), (502, [1.0, None, 2.0]), (503, [1.0, float("nan"), 2.0]), (504, [1.0, float("inf"), 2.0])]
    check(whitening.whiten(frame(spark, rows + bad)).collect(), rows, components=3)
    assert {r.n for r in whitening.whiten(frame(spark, rows), count_copies=False).collect()} == {40}
    odd_length = [(600, [1.0, 2.0]), (601, [1e30, 0.0, 0.0])]
    assert not {600, 601} & {r.vec_id for r in whitening.whiten(frame(spark, rows + odd_length)).collect()}


def test_without_variance(spark):
    equal = frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert not whitening.whiten(equal).collect()
    assert not whitening.whiten(equal.limit(0)).collect()
    line = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
