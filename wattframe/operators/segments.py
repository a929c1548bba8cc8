"""Clustering of meter-days by their load profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.operators.kmeans import (fit_kmeans, nearest_centre, pca_components, project,
                                        standardize_arrays)


def whole(profile: str = "profile") -> Column:
    """Whether a profile has all its values; those of a meter without any power reading have none."""
    return F.forall(profile, lambda v: v.isNotNull())


def cluster_days(days: DataFrame, width: int, k: int, n_init: int = 10, seed: int = 42,
                 profile: str = "profile") -> tuple[DataFrame, list[tuple[int, list[float], int]]]:
    """K-means on standardized profiles; clusters renumbered by ascending total of the mean profile.

    Returns the days with ``cluster`` and the list (cluster, mean unscaled
    profile, n_days) -- k small rows, computed by one grouped aggregate.  Days with a missing value
    take no part and get a null cluster.
    """
    scaled = standardize_arrays(days, profile, "_z", width)
    centres, _ = fit_kmeans(scaled.where(whole(profile)).select("_z"), "_z", k, n_init=n_init, seed=seed)
    assigned = scaled.withColumn("_old", F.when(whole(profile), nearest_centre("_z", centres)))
    means = assigned.where("_old IS NOT NULL").groupBy("_old").agg(
        *[F.avg(F.col(profile)[i]).alias(f"p{i}") for i in range(width)],
        F.count(F.lit(1)).alias("n")).collect()
    rows = [(r["_old"], [r[f"p{i}"] for i in range(width)], r["n"]) for r in means]
    rows.sort(key=lambda r: (sum(r[1]), r[0]))
    new_id = {old: new for new, (old, _, _) in enumerate(rows)}
    mapping = F.create_map(*[x for old, new in new_id.items() for x in (F.lit(old), F.lit(new))])
    out = assigned.withColumn("cluster", F.element_at(mapping, F.col("_old")).cast("int")).drop("_z", "_old")
    return out, [(new_id[old], prof, n) for old, prof, n in rows]


def projection(days: DataFrame, width: int, k_clusters: int, profile: str = "profile") -> DataFrame:
    """Adds ``pc``: 3 principal components of the standardized profile if k > 2, else 2.

    It is null for profiles with a missing value, which the components are fitted without.
    """
    scaled = standardize_arrays(days, profile, "_z", width)
    complete = scaled.where(whole(profile))
    if complete.isEmpty():
        return days.withColumn("pc", F.lit(None).cast("array<double>"))
    comps = pca_components(complete, "_z", 3 if k_clusters > 2 else 2)
    return scaled.withColumn("pc", F.when(whole(profile), project("_z", comps))).drop("_z")
