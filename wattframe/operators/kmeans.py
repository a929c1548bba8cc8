"""K-means with restarts, standardization and PCA projection on array features.

Features are ``array<double>`` columns; MLlib vectors appear only at the fit.
The fit runs MLlib's distributed k-means (k-means|| seeding) from several
seeds on one checkpointed copy of the features and keeps the lowest
within-cluster sum of squares.  Only the k centres reach the driver; rows are
then assigned to their nearest centre with a column expression, so the
assignment needs neither a model broadcast nor a join back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.operators import kmeans_batch
from wattframe.session import checkpoint_root, materialize


def standardize_arrays(df: DataFrame, col: str, out: str, width: int) -> DataFrame:
    """Slot-wise (x - mean) / population std over all rows; a constant slot becomes 0.

    The statistics are one grouped aggregate over (slot, value) pairs, giving
    ``width`` rows for the driver.
    """
    cells = df.select(F.posexplode(col).alias("slot", "v"))
    stats = {r["slot"]: (r["m"], r["s"]) for r in
             cells.groupBy("slot").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()}
    means = [(stats.get(i, (0.0, 0.0))[0] or 0.0) for i in range(width)]
    stds = [(stats.get(i, (0.0, 0.0))[1] or 0.0) for i in range(width)]
    m_arr = F.array(*[F.lit(float(x)) for x in means])
    s_arr = F.array(*[F.lit(float(x)) for x in stds])
    scaled = F.transform(F.col(col), lambda x, i: F.when(s_arr[i] > 0, (x - m_arr[i]) / s_arr[i]).otherwise(F.lit(0.0)))
    return df.withColumn(out, scaled)


def fit_kmeans(df: DataFrame, features: str, k: int, n_init: int = 10, seed: int = 42,
               max_iter: int = 300, tol: float = 1e-9, weight: str | None = None,
               parallelism: int = 4, engine: str = "batched") -> tuple[list[list[float]], float]:
    """Best of ``n_init`` seeded k-means fits: (centres, within-cluster sum of squares).

    ``engine="batched"`` advances all starts in the same passes over the data
    (``wattframe.operators.kmeans_batch``); ``"mllib"`` runs one MLlib fit per
    seed, several at a time.
    """
    checkpoint_root(df.sparkSession)
    if engine == "batched":
        return kmeans_batch.fit(df, features, k, n_init=n_init, seed=seed, max_iter=max_iter, tol=tol,
                                weight=weight)
    cols = [array_to_vector(F.col(features)).alias("_features")]
    if weight:
        cols.append(F.col(weight).cast("double").alias("_w"))
    data = materialize(df.select(*cols), "kmeans_features").persist()

    def one(s: int):
        km = KMeans(k=k, seed=s, maxIter=max_iter, tol=tol, featuresCol="_features", initMode="k-means||")
        if weight:
            km = km.setWeightCol("_w")
        model = km.fit(data)
        return model.summary.trainingCost, [list(map(float, c)) for c in model.clusterCenters()]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = list(pool.map(one, [seed + i for i in range(n_init)]))
    data.unpersist()
    cost, centres = min(fits, key=lambda f: f[0])
    return centres, cost


def nearest_centre(features: str, centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), the lowest index on ties."""
    dists = []
    for i, c in enumerate(centres):
        lit = F.array(*[F.lit(float(x)) for x in c])
        d = F.aggregate(F.zip_with(F.col(features), lit, lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, x: acc + x)
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*dists))["i"].cast("int")


def renumber(centres: list[list[float]], order_key) -> tuple[list[list[float]], list[int]]:
    """Sort centres by ``order_key(index)``; returns sorted centres and old index per new one."""
    order = sorted(range(len(centres)), key=order_key)
    return [centres[i] for i in order], order


def pca_components(df: DataFrame, features: str, k: int) -> list[list[float]]:
    """Top-k unit eigenvectors of the covariance, each signed so its largest-magnitude loading is positive."""
    vec = df.select(array_to_vector(F.col(features)).alias("_features"))
    model = PCA(k=k, inputCol="_features", outputCol="_pc").fit(vec)
    comps = np.asarray(model.pc.toArray()).T  # k x d
    out = []
    for v in comps:
        j = int(np.argmax(np.abs(v)))
        out.append(list(map(float, v if v[j] >= 0 else -v)))
    return out


def project(features: str, components: list[list[float]]) -> Column:
    """Array of dot products of the feature array with each component."""
    parts = []
    for comp in components:
        lit = F.array(*[F.lit(float(x)) for x in comp])
        parts.append(F.aggregate(F.zip_with(F.col(features), lit, lambda a, b: a * b),
                                 F.lit(0.0), lambda acc, x: acc + x))
    return F.array(*parts)
