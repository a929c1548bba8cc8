"""Exact and approximate percentiles of many columns, distributed.

``exact_percentiles`` selects order statistics by counting values in ever finer
cells (:mod:`wattframe.operators.histograms`): a few scans, and shuffles whose
size does not depend on the number of values.

Percentiles interpolate linearly between the closest ranks (position
``p * (n - 1)``), which is how NumPy and pandas define them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.histograms import values_at


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    return (df.select(F.explode(cells).alias("_e")).select("_e.*")
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def exact_percentiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """{column: {p: value}} with exact, interpolated percentiles of non-null values."""
    found = values_at(df, {c: lambda n: {k for p in probs for k in _ranks(p, n)} for c in cols})
    out: dict[str, dict[float, float | None]] = {}
    for c, (n, values) in found.items():
        out[c] = dict.fromkeys(probs)
        for p in probs if n else []:
            position = p * (n - 1)
            a, b = values[math.floor(position)], values[math.ceil(position)]
            out[c][p] = a if a == b else a + (b - a) * (position - math.floor(position))
    return out


def _ranks(p: float, n: int) -> set[int]:
    if n == 0:
        return set()
    pos = p * (n - 1)
    return {math.floor(pos), math.ceil(pos)}


def approx_percentiles(df: DataFrame, cols: list[str], probs: list[float],
                       accuracy: int = 10000) -> DataFrame:
    """(column_name, p_i...) from mergeable sketches; rank error at most n / accuracy."""
    long = _long(df, cols)
    return long.groupBy("column_name").agg(
        F.percentile_approx("v", list(probs), accuracy).alias("q"))


def column_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min and max of each column in one distributed pass."""
    return _long(df, cols).groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
