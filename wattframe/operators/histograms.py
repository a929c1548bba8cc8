"""Exact order statistics and one-dimensional clusters by counting, without sorting or shuffling values.

Each pass deals the values into a bounded number of cells that ascend with them, and brings back one
small row a cell: how many values it holds, their sums, and the least and the greatest.  Cells that
may still hold the answer are cut finer in the next pass, until each holds a single value.  So the
shuffled rows depend on the number of cells and tasks, not on how many values there are or differ.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 512  # cells that a span is cut into
_MOST = sys.float_info.max

Span = tuple[float, float]


def cell(value: Column, spans: list[Span], parts: int = PARTS) -> Column:
    """Number of the cell that ``value`` lies in; greater values never have a lower one.

    ``spans`` are ascending and disjoint.  Each is cut into ``parts`` cells of equal width and one for
    its greatest value; what lies before, between or after spans is one cell each.
    """
    out = F.lit((parts + 2) * len(spans))
    for k, (low, high) in reversed([*enumerate(spans)]):
        first = 1 + (parts + 2) * k
        scale = 0.25 if high - low == float("inf") else 1.0
        share = (value * scale - low * scale) / (high * scale - low * scale) if high > low else F.lit(0.0)
        out = F.when(value < low, F.lit(first - 1)).when(value <= high, F.lit(first) + F.floor(share * parts).cast("int")).otherwise(out)
    return out


def finite_span(low: float, high: float) -> Span:
    """The span without infinite ends, which then have cells of their own."""
    return max(low, -_MOST), min(high, _MOST)


def counted(df: DataFrame, spans: dict[str, list[Span]], parts: int = PARTS) -> dict[str, list]:
    """Rows (cell, n, low, high) of every column, in ascending order; nulls and NaN are left out."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v"),
                               cell(F.col(c).cast("double"), s, parts).alias("cell")) for c, s in spans.items()])
    rows = df.select(F.explode(cells).alias("e")).select("e.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    # At most (parts + 2) rows for every span.
    found = rows.groupBy("name", "cell").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    out: dict[str, list] = {c: [] for c in spans}
    for r in sorted(found, key=lambda r: r["cell"]):
        out[r["name"]].append(r)
    return out


def values_at(df: DataFrame, ranks: dict[str, Callable[[int], Iterable[int]]], parts: int = PARTS) -> dict[str, tuple[int, dict[int, float]]]:
    """{column: (n, {rank: value})} for the 0-based ranks that ``ranks[column](n)`` asks for among n values."""
    found: dict[str, dict[int, float]] = {c: {} for c in ranks}
    sizes: dict[str, int] = {}
    wanted: dict[str, set[int]] = {}
    spans: dict[str, list[Span]] = {c: [] for c in ranks}
    while spans:
        again: dict[str, list[Span]] = {}
        for name, cells in counted(df, spans, parts).items():
            if name not in wanted:
                sizes[name] = sum(r["n"] for r in cells)
                wanted[name] = set(ranks[name](sizes[name]))
            before, open_ = 0, []
            for r in cells:
                inside = {k for k in wanted[name] - found[name].keys() if before <= k < before + r["n"]}
                if inside and r["low"] == r["high"]:
                    found[name] |= dict.fromkeys(inside, r["low"])
                elif inside:
                    open_.append(finite_span(r["low"], r["high"]))
                before += r["n"]
            if open_:
                again[name] = open_
        spans = again
    return {c: (sizes[c], found[c]) for c in ranks}


def three_groups(df: DataFrame, value: str, most_parts: int = PARTS) -> tuple[float, float]:
    """The two cuts that part a column's values into three groups with the least sum of squares.

    Values up to the first cut form the lowest group, those beyond the second one the highest.  The
    result is the optimum over all partitions: a cell is only given up if no partition with a cut in
    it can be as good as the best one known.  Columns with fewer than three different values have as
    many groups.  Values should be of moderate size, as after standardizing.
    """
    spans: list[Span] = []
    best, x, parts = (float("inf"), 0.0, 0.0), F.col(value), most_parts
    while True:
        rows = df.where(x.isNotNull()).groupBy(cell(x, spans, parts).alias("cell")).agg(
            F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("q"), F.min(x).alias("low"), F.max(x).alias("high"))
        rows = sorted(rows.collect(), key=lambda r: r["cell"])
        if not rows:
            return 0.0, 0.0
        n, s, q, low, high = (np.array([r[c] for r in rows], float) for c in ("n", "s", "q", "low", "high"))
        possible = np.array([not spans or any(a <= v <= b for a, b in spans) for v in low])  # the rest was ruled out before
        cost, first, second, least = _partitions(n, s, q, low, high, possible)
        best = min(best, (cost, float(high[first]), float(high[second])))
        open_ = least <= best[0] + 1e-12 * q.sum()
        if not (open_ & (low < high)).any():
            return best[1:]
        spans = [(float(low[k]), float(high[k])) for k in np.flatnonzero(open_)]
        parts = max(2, most_parts // len(spans))


def _partitions(n, s, q, low, high, possible) -> tuple[float, int, int, np.ndarray]:
    """The best partition of whole cells into three groups, and what one with a cut inside a cell costs at least.

    Returns its cost, the last cells of its two lower groups, and the bound of every cell.  Cuts lie in
    ``possible`` cells only, for which the bound is finite.
    """
    m = len(n)
    count, total, square = (np.concatenate([[0.0], np.cumsum(v)]) for v in (n, s, q))

    def group(a, b):
        """Size, mean and sum of squares about the mean of the cells from a to b (excluded)."""
        size, part = count[b] - count[a], total[b] - total[a]
        mean = np.divide(part, size, out=np.zeros(np.broadcast(part, size).shape), where=size > 0)
        return np.maximum(size, 0), mean, np.where(size > 0, np.maximum(square[b] - square[a] - part * mean, 0), 0)

    a, b = np.arange(1, m + 1)[:, None], np.arange(m, 0, -1)[None, :]
    costs = np.where(a <= b, group(0, a)[2] + group(a, np.maximum(a, b))[2] + group(b, m)[2], np.inf)
    i, j = np.unravel_index(np.argmin(costs), costs.shape)

    # With cuts inside cells i < j, three groups of whole cells are certain.  The values of both cells
    # cost at least their distance from the nearer neighbouring group, as it moves when they join it.
    one, two = np.arange(m)[:, None], np.arange(m)[None, :]
    (na, ma, ca), (nb, mb, cb), (nc, mc, cc) = group(0, one), group(np.minimum(one + 1, two), two), group(two + 1, m)
    n1, n2 = n[:, None], n[None, :]
    fa, fb, fc = na / (na + n1), nb / (nb + n1 + n2), nc / (nc + n2)
    more = n1 * np.minimum(fa * (low[:, None] - ma) ** 2, fb * np.maximum(mb - high[:, None], 0) ** 2)
    more += n2 * np.minimum(fb * np.maximum(low[None, :] - mb, 0) ** 2, fc * (mc - high[None, :]) ** 2)
    least = np.where((one < two) & possible[:, None] & possible[None, :], ca + cb + cc + more, np.inf)
    both = group(0, np.arange(m))[2] + group(np.arange(m) + 1, m)[2]  # both cuts in one cell
    both = np.where(possible, both, np.inf)
    return float(costs[i, j]), int(a[i, 0]) - 1, int(b[0, j]) - 1, np.minimum(np.minimum(least.min(axis=1), least.min(axis=0)), both)
