"""Order statistics and three groups by counting, against sorting and trying every partition."""

import itertools
import random

import numpy as np
import pytest

from wattframe.operators.histograms import three_groups, values_at


def _table(spark, values):
    return spark.createDataFrame([(v, -v if v is not None else None) for v in values], "x double, y double")


def test_values_at_ranks(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.gauss(0, 1), rng.gauss(5, 1e-9), 7.25, 1e9 * rng.random(), -1e-9]) for _ in range(3000)]
    values += [float("inf"), float("-inf"), 1e12, -1e12]
    df = _table(spark, [*values, None, float("nan")])
    ranks = [0, 1, 2, 700, 1501, 1502, len(values) - 2, len(values) - 1]
    got = values_at(df, {"x": lambda n: ranks, "y": lambda n: [n // 2]}, parts=64)
    assert got["x"] == (len(values), {k: sorted(values)[k] for k in ranks})
    assert got["y"][1] == {len(values) // 2: sorted(-v for v in values)[len(values) // 2]}
    assert values_at(df.limit(0), {"x": lambda n: range(n)}) == {"x": (0, {})}


def _cost(groups):
    return sum(float(np.var(g) * len(g)) for g in groups if len(g))


@pytest.mark.parametrize("seed", range(6))
def test_three_groups_are_the_best_of_all(spark, seed):
    rng = np.random.default_rng(seed)
    values = [rng.normal(size=150), rng.exponential(size=150), np.repeat(rng.normal(size=20), 9), rng.random(200),
              np.concatenate([rng.normal(c, 0.1, 40) for c in (0, 1, 1.2, 9)]), np.round(rng.normal(size=300), 1)][seed]
    first, second = three_groups(_table(spark, values.tolist()), "x", most_parts=12)
    x = np.sort(values)
    got = _cost([x[x <= first], x[(x > first) & (x <= second)], x[x > second]])
    best = min(_cost(np.split(x, cut)) for cut in itertools.combinations(range(1, len(x)), 2))
    assert got == pytest.approx(best, rel=1e-9)


def test_few_different_values(spark):
    assert three_groups(_table(spark, [2.0, 2.0, None]), "x") == (2.0, 2.0)
    first, second = three_groups(_table(spark, [2.0, 3.0, 2.0]), "x")
    assert 2.0 <= first < 3.0 <= second
    assert three_groups(_table(spark, [1.0]).limit(0), "x") == (0.0, 0.0)
