"""Synthetic hourly readings with region, coordinates and income, at any size.

Every random draw is a hash of (seed, meter, hour, stream), turned into a
uniform in [0, 1) or, with Box-Muller, a normal.  Rows therefore depend only
on the seed and the meter list -- never on partitioning or task order -- and
generation is a plain ``explode`` per meter, so it scales with the meters.

Region, income class, customer profile, income and location are drawn once
per meter (a household does not move every hour); power is drawn per hour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.scalars import round_half_even

INCOME_CLASSES = ("Low", "Medium", "High")
# Monthly household income range per class, currency units: [low, high).
INCOME_RANGES = {"Low": (2_000_000, 8_000_000), "Medium": (8_000_000, 20_000_000),
                 "High": (20_000_000, 50_000_000)}
# Consumption multiplier per income class.
INCOME_FACTORS = {"Low": 0.8, "Medium": 1.0, "High": 1.4}
# Income-class weights (Low, Medium, High) for a region without its own weights.
DEFAULT_INCOME_WEIGHTS = (0.4, 0.4, 0.2)
# The same weights in developed and in remote regions.
DEVELOPED_INCOME_WEIGHTS = (0.3, 0.4, 0.3)
REMOTE_INCOME_WEIGHTS = (0.5, 0.3, 0.2)
# Customer profiles: peak hours, base consumption, peak multiplier.
PROFILES = {
    "nighttime": ((22, 23, 0, 1, 2), 0.8, 2.5),
    "morning": ((6, 7, 8, 9, 10), 1.0, 2.0),
    "daytime": ((11, 12, 13, 14, 15), 1.2, 1.8),
    "evening": ((17, 18, 19, 20, 21), 0.9, 2.2),
    "stable": (tuple(range(24)), 1.1, 1.2),
}
# Profile weights (nighttime, morning, daytime, evening, stable) per income class.
PROFILE_WEIGHTS = {"High": (0.1, 0.2, 0.3, 0.3, 0.1), "Low": (0.3, 0.3, 0.1, 0.2, 0.1),
                   "Medium": (0.2, 0.2, 0.2, 0.3, 0.1)}

_SCALE = float(1 << 53)


def uniform(seed: int, *parts) -> Column:
    """Deterministic uniform in [0, 1) from the hash of the seed and the given columns/literals."""
    cols = [F.lit(seed)] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def normal(seed: int, *parts, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Box-Muller normal from two hashed uniforms."""
    u1 = F.lit(1.0) - uniform(seed, *parts, "n1")  # in (0, 1]
    u2 = uniform(seed, *parts, "n2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def weighted_choice(u: Column, labels, weights) -> Column:
    """Label whose cumulative-weight interval holds ``u``."""
    expr = None
    acc = 0.0
    for lab, w in zip(labels, weights):
        acc += w
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def demographics(ids: DataFrame, key: str, regions: DataFrame, seed: int = 42,
                 income_weights: dict[str, tuple[float, float, float]] | None = None) -> DataFrame:
    """(key, region, lat, lon, income_category, income, profile) drawn once per distinct key.

    ``regions`` is the small fixed region table (region, lat/lon bounds); it is broadcast with its
    index for the uniform region draw.  ``income_weights`` gives a region its own weights of the
    income classes.
    """
    reg = regions.select("region", "lat_min", "lat_max", "lon_min", "lon_max")
    n_regions = reg.count()
    # The region table is a fixed dimension (a handful of rows): ranking it in one task is fine.
    indexed = reg.withColumn("_ri", F.row_number().over(Window.orderBy("region")) - 1)
    m = ids.select(key).distinct()
    m = m.withColumn("_ri", F.floor(uniform(seed, F.col(key), "region") * n_regions).cast("int"))
    m = m.join(F.broadcast(indexed), "_ri")
    u = uniform(seed, F.col(key), "income_class")
    category = weighted_choice(u, INCOME_CLASSES, DEFAULT_INCOME_WEIGHTS)
    for name, weights in (income_weights or {}).items():
        category = F.when(F.col("region") == name, weighted_choice(u, INCOME_CLASSES, weights)).otherwise(category)
    m = m.withColumn("income_category", category)
    u = uniform(seed, F.col(key), "profile")
    profile = F.coalesce(*[F.when(F.col("income_category") == c, weighted_choice(u, list(PROFILES), PROFILE_WEIGHTS[c]))
                           for c in INCOME_CLASSES])
    lo, hi = (F.element_at(F.create_map(*[F.lit(x) for c in INCOME_CLASSES for x in (c, INCOME_RANGES[c][i])]),
                           F.col("income_category")) for i in (0, 1))

    def within(axis: str) -> Column:
        low, high = F.col(f"{axis}_min"), F.col(f"{axis}_max")
        return F.round(low + (high - low) * uniform(seed, F.col(key), axis), 6).alias(axis)

    return m.select(key, "region", within("lat"), within("lon"), "income_category",
                    F.floor(lo + (hi - lo) * uniform(seed, F.col(key), "income")).cast("long").alias("income"),
                    profile.alias("profile"))


def synthetic_readings(meters: DataFrame, regions: DataFrame, days: int = 30,
                       start: str = "2006-12-16 00:00:00", seed: int = 42,
                       income_weights: dict[str, tuple[float, float, float]] | None = None) -> DataFrame:
    """(meter_id, date, time, global_active_power, income, income_category, region, lat, lon)."""
    m = demographics(meters, "meter_id", regions, seed, income_weights)
    rows = m.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))))
    day = F.floor(F.col("_k") / 24)
    hour = F.col("_k") % 24
    ts = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("_k").cast("int"))
    base = F.element_at(F.create_map(*[x for p, (_, b, _) in PROFILES.items() for x in (F.lit(p), F.lit(b))]),
                        F.col("profile"))
    mult = F.element_at(F.create_map(*[x for p, (_, _, k) in PROFILES.items() for x in (F.lit(p), F.lit(k))]),
                        F.col("profile"))
    peak_hours = F.element_at(F.create_map(*[x for p, (hrs, _, _) in PROFILES.items()
                                             for x in (F.lit(p), F.array(*[F.lit(h) for h in hrs]))]),
                              F.col("profile"))
    peak = F.when(F.array_contains(peak_hours, hour.cast("int")), mult).otherwise(F.lit(1.0))
    factor = F.element_at(F.create_map(*[x for c in INCOME_CLASSES for x in (F.lit(c), F.lit(INCOME_FACTORS[c]))]),
                          F.col("income_category"))
    noise = normal(seed, F.col("meter_id"), F.col("_k"), "power", mean=1.0, sd=0.15)
    power = (F.lit(100.0) * base * peak * (1 + 0.1 * F.sin(F.lit(2 * math.pi) * day / 30))
             * (1 + 0.05 * F.sin(F.lit(2 * math.pi) * hour / 24)) * noise * factor)
    return rows.select(
        "meter_id", F.date_format(ts, "yyyy-MM-dd").alias("date"), F.date_format(ts, "HH:mm:ss").alias("time"),
        F.round(F.greatest(power, F.lit(10.0)), 3).alias("global_active_power"),
        "income", "income_category", "region", "lat", "lon")


def group_stats(readings: DataFrame) -> DataFrame:
    """Power statistics per income class and per region (the generator's own summary)."""
    p = F.col("global_active_power")
    aggs = [round_half_even(F.avg(p), 2).alias("mean"), round_half_even(F.stddev_samp(p), 2).alias("std"),
            round_half_even(F.min(p), 2).alias("min"), round_half_even(F.max(p), 2).alias("max"),
            F.avg("income").alias("mean_income"), F.count(F.lit(1)).alias("n")]
    by_class = readings.groupBy(F.lit("income_category").alias("grouping"),
                                F.col("income_category").alias("group_value")).agg(*aggs)
    by_region = readings.groupBy(F.lit("region").alias("grouping"), F.col("region").alias("group_value")).agg(*aggs)
    return by_class.unionByName(by_region)
