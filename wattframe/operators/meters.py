"""Meter readings to hours and days.

Readings are reduced to one row per meter and clock hour in the first
shuffle; everything after works on that hourly table (bounded per meter by
its time span, not by its reading rate).  Mean imputation is folded into the
hourly aggregate: an hour's sum of imputed values is the sum of its observed
values plus its number of missing values times the meter mean, and the meter
mean itself comes from the hourly partial sums.  So a meter that delivers a
third of all rows is combined map-side and never meets a per-row window or a
join of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.labels import peak_hour_group
from wattframe.functions.scalars import peak_hour
from wattframe.session import materialize


DEFAULT_REGION = "Jawa"  # region given to an hour without a recorded region


def clock_hour(ts: str = "ts") -> Column:
    """Start of the clock hour, in local time and whatever the session's time zone is."""
    return F.col(ts).cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def meter_means(readings: DataFrame, measures: list[str], key: str = "meter_id") -> DataFrame:
    """(key, <m>_mean...) over each meter's non-missing values."""
    return readings.groupBy(key).agg(*[F.avg(m).alias(f"{m}_mean") for m in measures])


def impute_with_meter_mean(readings: DataFrame, measure: str, key: str = "meter_id") -> DataFrame:
    """Row-level imputation: missing values become the meter's mean.

    The per-meter means (one row per meter) are written once.  Adaptive
    execution broadcasts them while their measured bytes are small, so the
    readings are not shuffled; beyond that it splits the busy meter's part of
    the shuffle join.
    """
    means = materialize(meter_means(readings, [measure], key), "meter_means")
    return (readings.join(means, key, "left")
            .withColumn("was_missing", F.col(measure).isNull())
            .withColumn(measure, F.coalesce(F.col(measure), F.col(f"{measure}_mean")))
            .drop(f"{measure}_mean"))


def hourly_partials(readings: DataFrame, measures: list[str], key: str = "meter_id",
                    with_region: bool = False) -> DataFrame:
    """(key, hour, n_rows, <m>_sum, <m>_obs[, region]) per occupied clock hour.

    Readings with a null ``ts`` (unparsed) fall into a null hour, dropped here
    by a condition on an aggregate, which the optimizer cannot move below the
    aggregation (a condition on the hour itself would be pushed down and parse
    every timestamp twice).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count("ts").alias("_parsed")]
    for m in measures:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_obs")]
    hours = readings.groupBy(key, clock_hour().alias("hour"), *(["region"] if with_region else [])).agg(*aggs)
    if with_region:
        # Readings are counted by region first; the most frequent one, ties to the smallest, is then
        # picked from a few rows an hour.
        votes = F.when(F.col("region").isNotNull(), F.struct((-F.col("n_rows")).alias("votes"), "region"))
        hours = hours.groupBy(key, "hour").agg(
            *[F.sum(c).alias(c) for c in hours.columns if c not in (key, "hour", "region")],
            F.min(votes)["region"].alias("region"))
    return hours.where(F.col("_parsed") > 0).drop("_parsed")


def _with_meter_means(partials: DataFrame, measures: list[str], key: str) -> DataFrame:
    """Adds each measure's meter mean and ``_gap``, the hours to the meter's next occupied hour.

    Both come from one window over the meter's occupied hours (bounded by its
    time span, not its reading rate).
    """
    whole = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.partitionBy(key).orderBy("hour")
    out = partials
    for m in measures:
        out = out.withColumn(f"{m}_mean", F.sum(f"{m}_sum").over(whole) / F.sum(f"{m}_obs").over(whole))
    gap = F.timestamp_diff("HOUR", F.col("hour"), F.lead("hour").over(ordered))
    return out.withColumn("_gap", F.coalesce(gap, F.lit(1)))


def fill_hours(hourly: DataFrame, key: str, values: dict, empty: dict) -> DataFrame:
    """Dense hours from occupied ones: each occupied hour also emits the empty hours up to the next.

    ``values`` are the columns of an occupied hour, ``empty`` those of an
    empty one.  No join with a calendar is needed.
    """
    steps = hourly.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
    occupied = F.col("_i") == 0
    cols = [key, (F.col("hour") + F.make_dt_interval(F.lit(0), F.col("_i").cast("int"))).alias("hour")]
    cols += [F.when(occupied, v).otherwise(empty[name]).alias(name) for name, v in values.items()]
    return steps.select(*cols)


def hourly_imputed_sums(readings: DataFrame, measure: str, key: str = "meter_id") -> DataFrame:
    """(key, hour, y, n_rows): dense hourly sums of mean-imputed values; empty hours 0."""
    p = _with_meter_means(hourly_partials(readings, [measure], key), [measure], key)
    filled = F.coalesce(F.col(f"{measure}_sum"), F.lit(0.0)) + \
        (F.col("n_rows") - F.col(f"{measure}_obs")) * F.col(f"{measure}_mean")
    # A meter without any observed value keeps null sums for its occupied hours.
    y = F.when(F.col(f"{measure}_mean").isNull(), F.lit(None).cast("double")).otherwise(filled)
    return fill_hours(p, key, {"y": y, "n_rows": F.col("n_rows").cast("int")},
                      {"y": F.lit(0.0), "n_rows": F.lit(0)})


def hourly_imputed_means(readings: DataFrame, measures: list[str], key: str = "meter_id",
                         default_region: str = DEFAULT_REGION) -> DataFrame:
    """(key, hour, m1.., region): dense hourly means of mean-imputed channels and modal region.

    Empty hours have null means and the default region, as does an hour whose
    rows carry no region.
    """
    p = _with_meter_means(hourly_partials(readings, measures, key, with_region=True), measures, key)
    values, empty = {}, {}
    for i, m in enumerate(measures, start=1):
        total = F.coalesce(F.col(f"{m}_sum"), F.lit(0.0)) + \
            (F.col("n_rows") - F.col(f"{m}_obs")) * F.col(f"{m}_mean")
        values[f"m{i}"] = total / F.col("n_rows")
        empty[f"m{i}"] = F.lit(None).cast("double")
    values["region"] = F.coalesce(F.col("region"), F.lit(default_region))
    empty["region"] = F.lit(default_region)
    return fill_hours(p, key, values, empty)


def day_profiles_complete(hourly: DataFrame, key: str = "meter_id", value: str = "y") -> DataFrame:
    """(key, day, profile[24]) for days whose 24 hours are all present in the hourly grid."""
    h = F.hour("hour")
    days = hourly.groupBy(key, F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(h == i, F.col(value))).alias(f"_h{i}") for i in range(24)])
    return days.where(F.col("_n") == 24).select(
        key, "day", F.array(*[F.col(f"_h{i}") for i in range(24)]).alias("profile"))


def submeter_days(hourly: DataFrame, key: str = "meter_id", channels: int = 3) -> DataFrame:
    """(key, day, profile[24 * channels], s1.., region) for every day with an hour in the grid.

    The profile lists channel 1 hours 0..23, then channel 2, ...; a null or
    absent hour is 0.  s_i sums the day's non-null hourly means (0 if none);
    region is the day's most frequent hourly region, ties to the smallest.
    """
    h = F.hour("hour")
    aggs = []
    for c in range(1, channels + 1):
        aggs += [F.max(F.when(h == i, F.col(f"m{c}"))).alias(f"_c{c}_{i}") for i in range(24)]
        aggs.append(F.coalesce(F.sum(f"m{c}"), F.lit(0.0)).alias(f"s{c}"))
    aggs.append(F.mode("region", deterministic=True).alias("region"))
    days = hourly.groupBy(key, F.to_date("hour").alias("day")).agg(*aggs)
    profile = F.array(*[F.coalesce(F.col(f"_c{c}_{i}"), F.lit(0.0))
                        for c in range(1, channels + 1) for i in range(24)])
    return days.select(key, "day", profile.alias("profile"),
                       *[f"s{c}" for c in range(1, channels + 1)], "region")


def peak_summary(profiles: DataFrame, col: str = "profile") -> DataFrame:
    """Adds peak_hour (earliest maximum), peak_value and day_total."""
    return profiles.select(
        "*", peak_hour(col).alias("peak_hour"), F.array_max(col).alias("peak_value"),
        F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x).alias("day_total"))


def peak_group_cluster(profile: str = "profile", start: int = 0) -> Column:
    """Rule-based day cluster 0..3 by the earliest peak hour of a 24-value block."""
    return peak_hour_group(peak_hour(profile, start, 24))


def cluster_mean_profiles(days: DataFrame, cluster: str = "cluster", profile: str = "profile",
                          width: int = 24) -> DataFrame:
    """(cluster, profile, n_days): slot-wise mean profile per cluster."""
    return days.groupBy(cluster).agg(
        F.array(*[F.avg(F.col(profile)[i]) for i in range(width)]).alias("profile"),
        F.count(F.lit(1)).alias("n_days"))
