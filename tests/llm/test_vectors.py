"""Near vectors against comparing all pairs."""

import numpy as np

from tests.llm.test_near_copies import _plain_components
from wattframe.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id int"


def test_same_links_as_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    x = (centres[rng.integers(30, size=1500)] + rng.normal(size=(1500, 8)) * rng.choice([0.1, 0.4, 1], (1500, 1))).astype(np.float32)
    x[1400:] = x[7]  # many equal vectors
    labels = rng.integers(2, size=1500)
    rows = [(i, v.tolist(), int(k), 0) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(2000, None, 1, 0), (2001, [0.0] * 8, 1, 0), (2002, [None] + [1.0] * 7, 1, 0), (2003, [float("nan")] * 8, 1, 0),
           (2004, x[7].tolist(), None, 0), (2005, [], 1, 0), (2006, [1.0, 2.0], 1, 0), (2007, [2.0, 4.0], 1, 0), (2008, [1e-30] * 8, 7, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = _plain_components(np.argwhere(linked).tolist())
    expected = {i: (int(linked[i].sum()), group.get(i, i)) for i in range(1500)}
    expected |= {i: (0, i) for i in range(2000, 2009)} | {2006: (1, 2006), 2007: (1, 2006)}
    assert got == expected


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in near_vectors(spark.createDataFrame([(1, None, None, 0)], SCHEMA)).collect()] == [(1, 0, 1)]
