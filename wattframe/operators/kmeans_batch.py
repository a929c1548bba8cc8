"""K-means with many starts advanced together: one pass over the data per step for all starts.

Seeding is k-means++ over all rows for every start: each pass draws, per start,
one row with probability proportional to its squared distance to that start's
chosen centres (exponential-key sampling: the row with the smallest
``-log(u) / D^2`` wins, a mergeable minimum).

Lloyd steps on the full data compute, per partition and start, the count, sum
and squared error of every cluster with vectorized NumPy inside
``mapInPandas``; only starts x k partial sums reach the driver, which averages
them into new centres.  Starts stop once their centres no longer move, so the
result is a converged Lloyd solution on all rows.  Randomness is a hash of
(seed, start, step, row id); results are reproducible for a given input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import wattframe.operators.kmeans_batch as _self
from wattframe.session import materialize

# Coordinates of a centre that is out of use: too far away to be the nearest of any row.
_UNUSED = 1e12
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _uniform(row_ids: np.ndarray, salt: int) -> np.ndarray:
    """splitmix64 of (row id, salt) mapped to (0, 1)."""
    with np.errstate(over="ignore"):
        z = (row_ids.astype(np.uint64) + np.uint64(salt) * np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _batches(it):
    for pdf in it:
        if len(pdf):
            yield (pdf["_id"].to_numpy(np.int64), np.stack(pdf["_x"].to_numpy()).astype(float),
                   pdf["_w"].to_numpy(float))


def _sqdist(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """(n, m) squared distances between rows of X and rows of C."""
    return np.maximum((X * X).sum(1)[:, None] - 2.0 * X @ C.T + (C * C).sum(1)[None, :], 0.0)


def _seed_step(centres: list[np.ndarray] | None, salt: int):
    """Per partition and start: the row with the smallest -log(u) / D^2 key."""
    def run(it):
        best = {}
        for ids, X, w in _batches(it):
            n_starts = len(centres)
            for r in range(n_starts):
                u = _uniform(ids, salt * 1000 + r)
                if centres[r] is None:
                    key = -np.log(u) / np.maximum(w, 1e-300)
                else:
                    d2 = _sqdist(X, centres[r]).min(1) * w
                    key = np.where(d2 > 0, -np.log(u) / np.where(d2 > 0, d2, 1.0), np.inf)
                i = int(np.argmin(key))
                if np.isfinite(key[i]) and (r not in best or key[i] < best[r][0]):
                    best[r] = (float(key[i]), X[i].tolist())
        rows = [(r, k, x) for r, (k, x) in best.items()]
        yield pd.DataFrame(rows, columns=["start", "key", "x"])
    return run


def _lloyd_step(centres: np.ndarray):
    """Per partition: count, weighted sum and squared error per (start, cluster)."""
    n_starts, k, d = centres.shape
    flat = centres.reshape(n_starts * k, d)

    def run(it):
        cnt = np.zeros((n_starts, k))
        tot = np.zeros((n_starts, k, d))
        sse = np.zeros((n_starts, k))
        for _, X, w in _batches(it):
            D = _sqdist(X, flat).reshape(len(X), n_starts, k)
            lab = D.argmin(2)
            for r in range(n_starts):
                dist = D[np.arange(len(X)), r, lab[:, r]]
                np.add.at(cnt[r], lab[:, r], w)
                np.add.at(tot[r], lab[:, r], X * w[:, None])
                np.add.at(sse[r], lab[:, r], dist * w)
        rows = [(r, c, float(cnt[r, c]), tot[r, c].tolist(), float(sse[r, c]))
                for r in range(n_starts) for c in range(k)]
        yield pd.DataFrame(rows, columns=["start", "cluster", "n", "s", "sse"])
    return run


cloudpickle.register_pickle_by_value(_self)


def fit(df: DataFrame, features: str, k: int, n_init: int = 10, seed: int = 42, max_iter: int = 300,
        tol: float = 1e-9, weight: str | None = None) -> tuple[list[list[float]], float]:
    """Best of ``n_init`` k-means++ starts by within-cluster sum of squares: (centres, cost).

    Rows whose features are null or hold a null are not fitted.
    """
    data = _rows(df, features, weight)
    centres, cost, _ = _refine(data, _seeds(data, k, n_init, seed), max_iter, tol)
    data.unpersist()
    best = int(np.argmin(cost))
    return centres[best].tolist(), float(cost[best])


def fit_counts(df: DataFrame, features: str, ks: list[int], n_init: int = 10, seed: int = 42, max_iter: int = 300,
               tol: float = 1e-9) -> dict[int, tuple[float, int]]:
    """Per number of clusters: (lowest cost of ``n_init`` starts, size of its smallest cluster).

    The first k centres of a k-means++ start are themselves a start for k clusters, so all counts
    share one seeding, and their passes over the data too.  Needs as many distinct vectors as the
    largest count.
    """
    data = _rows(df, features, None)
    seeds = _seeds(data, max(ks), n_init, seed)
    starts = np.concatenate([seeds] * len(ks))
    for i, k in enumerate(ks):
        starts[i * n_init:(i + 1) * n_init, k:] = _UNUSED
    _, cost, sizes = _refine(data, starts, max_iter, tol)
    data.unpersist()
    out = {}
    for i, k in enumerate(ks):
        mine = range(i * n_init, (i + 1) * n_init)
        # A start that lost a cluster on the way counts only if all did.
        best = min(mine, key=lambda r: (sizes[r, :k].min() == 0, cost[r]))
        out[k] = float(cost[best]), int(sizes[best, :k].min())
    return out


def _rows(df: DataFrame, features: str, weight: str | None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    complete = F.forall(features, lambda v: v.isNotNull())
    rows = df.where(complete).select(F.col(features).alias("_x"), w.alias("_w")).withColumn("_id", F.monotonically_increasing_id())
    return materialize(rows, "kmeans_rows").persist()


def _seeds(data: DataFrame, k: int, n_init: int, seed: int) -> np.ndarray:
    """(starts, k, width): k-means++ centres of every start, drawn from all rows."""
    chosen: list[list[np.ndarray]] = [[] for _ in range(n_init)]
    for j in range(k):
        current = [np.array(c) if c else None for c in chosen]
        got = data.mapInPandas(_seed_step(current, seed * 7919 + j), "start int, key double, x array<double>").collect()
        best = {}
        for row in got:
            if row["start"] not in best or row["key"] < best[row["start"]][0]:
                best[row["start"]] = (row["key"], row["x"])
        for r in range(n_init):
            if r in best:
                chosen[r].append(list(best[r][1]))
            else:  # fewer distinct points than k: repeat the last centre
                chosen[r].append(chosen[r][-1])
    return np.array(chosen, dtype=float)


def _refine(data: DataFrame, centres: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Batched Lloyd passes on the full data until every start's centres stop moving.

    Returns the centres, the cost of every start and the weight of each of its clusters.
    """
    n_init = len(centres)
    moving = np.arange(n_init)  # finished starts take no part in later passes
    for _ in range(max_iter):
        now = centres[moving]
        got = data.mapInPandas(_lloyd_step(now), "start int, cluster int, n double, s array<double>, sse double").collect()
        cnt = np.zeros(now.shape[:2])
        tot = np.zeros(now.shape)
        for row in got:
            cnt[row["start"], row["cluster"]] += row["n"]
            tot[row["start"], row["cluster"]] += np.asarray(row["s"])
        new = np.where(cnt[:, :, None] > 0, tot / np.maximum(cnt, 1e-300)[:, :, None], now)
        centres[moving] = new
        moving = moving[((new - now) ** 2).sum(2).max(1) > tol]
        if not len(moving):
            break
    # One more pass gives the cost of the final centres.
    got = data.mapInPandas(_lloyd_step(centres), "start int, cluster int, n double, s array<double>, sse double").collect()
    cost, sizes = np.zeros(n_init), np.zeros(centres.shape[:2])
    for row in got:
        cost[row["start"]] += row["sse"]
        sizes[row["start"], row["cluster"]] += row["n"]
    return centres, cost, sizes
