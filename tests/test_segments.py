"""K-means and PCA on array features: planted groups, nearest-centre assignment, SVD agreement."""

import numpy as np
import pytest

from wattframe.operators import kmeans_batch
from wattframe.operators.kmeans import nearest_centre, pca_components, project, standardize_arrays
from wattframe.operators.segments import cluster_days


def planted(spark, n_per=40, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10]], dtype=float)
    rows = []
    for g, c in enumerate(centres):
        for i in range(n_per):
            rows.append((g, i, (c + rng.normal(scale=0.5, size=3)).tolist()))
    return spark.createDataFrame(rows, "g int, i int, profile array<double>"), centres


def test_kmeans_finds_a_rare_far_group_among_many_rows(spark):
    rows = [(float(i % 100) / 100, 0.0) for i in range(25_000)] + [(50.0 + i % 2, 0.0) for i in range(25_000)]
    rows += [(0.0, 1000.0)] * 2 + [(None, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double").selectExpr("array(x, y) AS profile")
    centres, _ = kmeans_batch.fit(df, "profile", 3, n_init=3, seed=1, max_iter=20)
    assert sorted(round(c[1]) for c in centres) == [0, 0, 1000]


def test_kmeans_recovers_planted_groups(spark):
    df, _ = planted(spark)
    centres, cost = kmeans_batch.fit(df, "profile", 4, n_init=5, seed=3)
    got = df.withColumn("c", nearest_centre("profile", centres)).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, set()).add(r.c)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 4
    # every row is nearest to the mean of its own cluster
    X = np.array([r.profile for r in got])
    lab = np.array([r.c for r in got])
    means = np.array([X[lab == c].mean(0) for c in range(4)])
    d = ((X[:, None, :] - means[None]) ** 2).sum(2)
    assert (d.argmin(1) == lab).all()


def test_cluster_days_numbers_by_total(spark):
    df, _ = planted(spark)
    out, profiles = cluster_days(df, 3, 4, n_init=3)
    totals = [sum(p) for _, p, _ in sorted(profiles)]
    assert totals == sorted(totals)
    assert sum(n for _, _, n in profiles) == out.count() == 160


def test_pca_matches_numpy_eigenvectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 2)) @ np.array([[3.0, 1.0, 0.5, 0.0], [0.0, 1.0, -1.0, 2.0]])
    X = base + rng.normal(scale=0.1, size=(200, 4))
    df = spark.createDataFrame([(x.tolist(),) for x in X], "profile array<double>")
    z = standardize_arrays(df, "profile", "_z", 4)
    comps = np.array(pca_components(z, "_z", 2))
    Z = (X - X.mean(0)) / X.std(0)
    vals, vecs = np.linalg.eigh(np.cov(Z.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for mine, ref in zip(comps, top):
        ref = ref if ref[np.argmax(np.abs(ref))] >= 0 else -ref
        assert mine == pytest.approx(ref, abs=1e-6)
        assert mine[np.argmax(np.abs(mine))] > 0
    proj = np.array([r.pc for r in z.withColumn("pc", project("_z", comps.tolist())).collect()])
    assert proj == pytest.approx(Z @ comps.T, abs=1e-6)


def test_several_cluster_counts_cost_no_more_than_each_alone(spark):
    rng = np.random.default_rng(5)
    X = np.concatenate([rng.normal(c, 0.3, (60, 4)) for c in (-6, -2, 2, 6)])
    df = spark.createDataFrame([(x.tolist(),) for x in X], "profile array<double>")
    fits = kmeans_batch.fit_counts(df, "profile", [2, 4], n_init=5)
    for k, (cost, smallest) in fits.items():
        assert cost <= kmeans_batch.fit(df, "profile", k, n_init=5)[1] * 1.03
        assert smallest == 240 // k
