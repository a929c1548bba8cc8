"""Whitened vectors against NumPy, with odd rows and several panels."""

import numpy as np
import pytest

from wattframe.llm import whitening

KIND = "vec_id long, embedding array<float>, n int"


def _expected(vectors):
    x = np.floor(64 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return ((n * x - total) ** 2).sum(axis=1), centred @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("panel_blocks", [1, 1 << 16])
def test_same_as_numpy(spark, monkeypatch, panel_blocks):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 6 * 40)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(150, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    vectors += vectors[:3]
    odd = [None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], []]
    rows = [(k, v, 0) for k, v in enumerate(vectors)] + [(1000 + k, v, 0) for k, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, KIND), 4, panel_blocks).toPandas()
    deviation, whitened, explained = _expected(vectors)
    assert len(got) == len(vectors) * 4 and (got["n"] == len(vectors)).all() and (got["identity_error"] < 1e-9).all()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * whitened[:, :4]).sum(axis=0))
    np.testing.assert_allclose(table * signs, whitened[:, :4], atol=1e-9)
    assert got.groupby("vec_id")["deviation"].first().tolist() == deviation.tolist()
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), explained[:4], rtol=1e-9)


def test_flat_and_missing_vectors(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0], 1), (7, [3.0, 2.0], 1), (7, [3.0, 2.0], 1)], KIND)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(rows).collect()}
    assert len(got) == 4 and got[None, 1].explained == 1 and abs(abs(got[None, 1].whitened) - 2 ** 0.5) < 1e-12
    assert got[7, 2].whitened == 0 and got[7, 2].explained == 0
    assert got[7, 1].identity_error < 1e-12
    alone = whitening.whiten(rows.limit(1)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in alone] == [(1, 0, 0.0)] * 2
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 0.0], 1), (2, [0.0, -3e38], 1)], KIND))
    assert huge.count() == 4
    empty = whitening.whiten(rows.limit(0))
    assert empty.count() == 0 and empty.columns == whitening.whiten(rows).columns
