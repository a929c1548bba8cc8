"""Meter-log jobs: ingestion, imputation, hourly and daily load, load-shape segments.

All jobs start from ``meter_readings`` parsed by one projection.  The first
shuffle reduces readings to (meter, clock hour); profiles, clusters and
reports are computed from that hourly table.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.labels import intensity_label, peak_hour_label
from wattframe.functions.scalars import peak_hour, round_half_even
from wattframe.operators import customers as cu
from wattframe.operators import kmeans_batch
from wattframe.operators import meters as mt
from wattframe.operators.kmeans import standardize_arrays
from wattframe.operators.segments import cluster_days, projection, whole
from wattframe.session import checkpoint_root, materialize, output_root
from wattframe.sources import deliveries, model_store
from wattframe.sources import meter_log as ml
from wattframe.sources.tables import folder_tag, read_table, write_result

LOAD_SHAPE_K = 4
SUBMETER_K = 4


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.read_raw_log(spark, f"{data_dir}/meter_readings.parquet")


def readings(spark: SparkSession, data_dir: str, measures=ml.MEASURES,
             keep=("region", "file_seq"), drop_unparsed: bool = True) -> DataFrame:
    return ml.parse_readings(raw_log(spark, data_dir), measures, keep=keep, drop_unparsed=drop_unparsed)


def hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir, [ml.POWER], keep=(), drop_unparsed=False)
    return mt.hourly_imputed_sums(r, ml.POWER)


def day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.day_profiles_complete(hourly_power(spark, data_dir))


def hourly_submeters(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir, ml.SUBMETERS, keep=("region",), drop_unparsed=False)
    return mt.hourly_imputed_means(r, ml.SUBMETERS)


def submeter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(meter_id, day, profile[72], s1, s2, s3, region, cluster) with the rule-based cluster."""
    days = mt.submeter_days(hourly_submeters(spark, data_dir))
    return days.withColumn("cluster", mt.peak_group_cluster("profile", 48))


def peak_rule_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete day profiles with the rule-based cluster of their own peak hour.

    Days of meters without any power reading have no peak and are left out.
    """
    return _whole_profiles(day_profiles(spark, data_dir)).withColumn("cluster", mt.peak_group_cluster("profile"))


def _intensity_table(days: DataFrame, low: float = 50.0, high: float = 200.0) -> DataFrame:
    means = mt.cluster_mean_profiles(days, width=72)
    return means.select(
        "cluster", "profile", "n_days",
        F.aggregate("profile", F.lit(0.0), lambda a, x: a + x).alias("total"),
        peak_hour("profile", 48, 24).alias("peak_hour_3"),
        intensity_label("profile", low, high).alias("label"))


# ---------------------------------------------------------------- queries


def meter_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log, quarantine bad times, and store every file's rows once, by reading date."""
    table = f"{output_root(spark)}/meter_log-{folder_tag(data_dir)}"
    deliveries.ingest(spark, raw_log(spark, data_dir), table)
    return deliveries.stored_log(spark, table).drop("read_day")


def meter_power_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active power with missing values replaced by the meter's mean."""
    r = readings(spark, data_dir, [ml.POWER], keep=())
    return mt.impute_with_meter_mean(r, ml.POWER).select(
        "meter_id", "ts", F.col(ml.POWER).alias("power"), "was_missing")


def hourly_meter_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly sums of imputed active power per meter; empty hours 0."""
    return hourly_power(spark, data_dir)


def complete_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour load profile per meter-day, for days with all 24 hours."""
    return day_profiles(spark, data_dir)


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak hour, peak value and total of every complete meter-day."""
    return mt.peak_summary(day_profiles(spark, data_dir)).select(
        "meter_id", "day", "peak_hour", "peak_value", "day_total")


def load_shape_segmentation(spark: SparkSession, data_dir: str, k: int = LOAD_SHAPE_K,
                            n_init: int = 10) -> DataFrame:
    """K-means of standardized day profiles, clusters named by their mean profile's peak hour.

    Day assignments and cluster profiles are written as tables.  Days of meters without any power
    reading keep a null cluster and label.
    """
    if not 2 <= k <= 8:
        raise ValueError("k must be between 2 and 8")
    checkpoint_root(spark)
    days = materialize(day_profiles(spark, data_dir), "load_shape_days")
    assigned, profiles = cluster_days(days, 24, k, n_init=n_init)
    prof = spark.createDataFrame(
        [(c, p, n) for c, p, n in profiles], "cluster int, profile array<double>, n_days long").select(
        "cluster", "profile", "n_days", peak_hour("profile").alias("peak_hour"),
        peak_hour_label(peak_hour("profile")).alias("label"))
    write_result(prof, data_dir, "load_shape_cluster_profiles")
    out = assigned.join(F.broadcast(prof.select("cluster", "label")), "cluster", "left").select(
        "meter_id", "day", "profile", "cluster", "label")
    return write_result(out, data_dir, "load_shape_days")


def load_shape_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled 24-hour profile and size of each (peak-hour rule) day cluster."""
    return mt.cluster_mean_profiles(peak_rule_days(spark, data_dir))


def load_shape_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each day cluster by the peak hour of its mean profile."""
    prof = mt.cluster_mean_profiles(peak_rule_days(spark, data_dir))
    ph = peak_hour("profile")
    return prof.select("cluster", ph.alias("peak_hour"), peak_hour_label(ph).alias("label"))


def load_shape_projection(spark: SparkSession, data_dir: str, k: int = LOAD_SHAPE_K) -> DataFrame:
    """Leading principal components of standardized day profiles (3 if k > 2, else 2)."""
    checkpoint_root(spark)
    days = materialize(day_profiles(spark, data_dir), "load_shape_days")
    return projection(days, 24, k).select("meter_id", "day", "pc")


def hourly_submeter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly means of the three imputed sub-meter channels and the modal region."""
    return hourly_submeters(spark, data_dir)


def submeter_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three 24-hour channel profiles of each meter-day side by side (72 values)."""
    return mt.submeter_days(hourly_submeters(spark, data_dir)).select("meter_id", "day", "profile")


def submeter_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of the hourly channel means and the day's modal region."""
    return mt.submeter_days(hourly_submeters(spark, data_dir)).select(
        "meter_id", "day", "region", "s1", "s2", "s3")


def submeter_segmentation(spark: SparkSession, data_dir: str, k: int = SUBMETER_K,
                          n_init: int = 10) -> DataFrame:
    """K-means of standardized 72-value day profiles, labelled by intensity, rolled up by region.

    Writes day assignments, cluster profiles and the regional map table.
    """
    from wattframe.plans import regions

    if not 2 <= k <= 4:
        raise ValueError("k must be between 2 and 4")
    checkpoint_root(spark)
    days = materialize(mt.submeter_days(hourly_submeters(spark, data_dir)), "submeter_days")
    assigned, profiles = cluster_days(days, 72, k, n_init=n_init)
    prof = spark.createDataFrame(
        [(c, p, n) for c, p, n in profiles], "cluster int, profile array<double>, n_days long").select(
        "cluster", "profile", "n_days", intensity_label("profile").alias("label"))
    write_result(prof, data_dir, "submeter_cluster_profiles")
    out = assigned.join(F.broadcast(prof.select("cluster", "label")), "cluster").select(
        "meter_id", "day", "region", "profile", "cluster", "label")
    out = write_result(out, data_dir, "submeter_days")
    regional = regions.cluster_map(spark, data_dir, out, prof.select("cluster", "label"))
    write_result(regional, data_dir, "submeter_regional_map")
    return out


def intensity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (rule-based) sub-meter cluster: total, channel-3 peak hour and intensity label."""
    return _intensity_table(submeter_days(spark, data_dir)).select("cluster", "total", "peak_hour_3", "label")


def cluster_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-meter cluster: label, days, total load and peak hour of the channel sum."""
    t = _intensity_table(submeter_days(spark, data_dir))
    summed = F.transform(F.sequence(F.lit(0), F.lit(23)),
                         lambda i: F.col("profile")[i] + F.col("profile")[i + 24] + F.col("profile")[i + 48])
    return t.select("cluster", "label", "n_days", "total", peak_hour(summed).alias("peak_hour"))


def cluster_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mean sub-meter profiles as heat-map cells (cluster, channel, hour, value)."""
    means = mt.cluster_mean_profiles(submeter_days(spark, data_dir), width=72)
    cells = means.select("cluster", F.posexplode("profile").alias("slot", "value"))
    return cells.select("cluster", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("channel"),
                        (F.col("slot") % 24).cast("int").alias("hour"), "value")


def _per_meter_power(r, by=("meter_id",)):
    """Mergeable power statistics per meter (and group): n, mean, M2, min, max.

    Readings are combined map-side per meter before any join, so a meter that
    delivers a third of all rows costs one small row per group downstream.
    """
    p = F.col(ml.POWER)
    return r.groupBy(*by).agg(
        F.count(p).alias("_n"), F.avg(p).alias("_mean"), (F.var_pop(p) * F.count(p)).alias("_m2"),
        F.min(p).alias("_min"), F.max(p).alias("_max"), F.count(F.lit(1)).alias("_rows"))


def _merge_moments(parts, group: str):
    """Per ``group``: count, mean, sample std, min and max from per-part moments (Chan et al.).

    The group means are an aggregate of their own, joined back, so no group is gathered in one task.
    """
    parts = materialize(parts.where(F.col("_n") > 0), "power_moments")
    means = parts.groupBy(group).agg((F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_gmean"))
    spread = parts.join(means, group)
    dev = F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("_gmean")) ** 2
    return spread.groupBy(group).agg(
        F.sum("_n").alias("n"), F.first("_gmean").alias("mean"),
        F.when(F.sum("_n") > 1, F.sqrt(F.sum(dev) / (F.sum("_n") - 1))).alias("std"),
        F.min("_min").alias("min"), F.max("_max").alias("max"))


def income_class_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-power mean, std, min and max per household income class (2 decimals)."""
    r = readings(spark, data_dir, [ml.POWER], keep=())
    meters = read_table(spark, data_dir, "meters", ["meter_id", "income_category"])
    parts = _per_meter_power(r).join(meters, "meter_id").where(F.col("income_category").isNotNull())
    stats = _merge_moments(parts, "income_category")
    return stats.select(
        "income_category", round_half_even("mean", 2).alias("mean"), round_half_even("std", 2).alias("std"),
        round_half_even("min", 2).alias("min"), round_half_even("max", 2).alias("max"), F.col("n").cast("long"))


def region_income_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading region: mean power, row-weighted mean income and number of income classes."""
    r = readings(spark, data_dir, [ml.POWER], keep=("region",)).where(F.col("region").isNotNull())
    parts = _per_meter_power(r, ("region", "meter_id"))
    meters = read_table(spark, data_dir, "meters", ["meter_id", "income_monthly", "income_category"])
    j = parts.join(meters, "meter_id", "left")
    with_income = F.col("income_monthly").isNotNull()
    return j.groupBy("region").agg(
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("mean_power"),
        (F.sum(F.when(with_income, F.col("_rows") * F.col("income_monthly")))
         / F.sum(F.when(with_income, F.col("_rows")))).alias("mean_income"),
        F.count_distinct("income_category").alias("n_income_classes"))


def readings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time range and the distinct regions and income classes of the log.

    Readings are first reduced per (meter, region); the final one-row
    aggregate keeps sets bounded by the number of distinct regions and classes.
    """
    r = readings(spark, data_dir, [], keep=("region",))
    per = r.groupBy("meter_id", "region").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    meters = read_table(spark, data_dir, "meters", ["meter_id", "income_category"])
    j = per.join(meters, "meter_id", "left")
    return j.agg(
        F.sum("_rows").alias("n_rows"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
        F.array_join(F.array_sort(F.collect_set("region")), ", ").alias("regions"),
        F.array_join(F.array_sort(F.collect_set("income_category")), ", ").alias("income_categories"))


def current_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per meter and instant, kept as a table that every delivery updates."""
    table = f"{output_root(spark)}/current_meter_readings-{folder_tag(data_dir)}"
    ml.apply_delivery(spark, raw_log(spark, data_dir), table)
    return ml.current_readings(spark, table)


def segment_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 24-hour load of each customer segment, with its peak hour, meters and meter-days.

    Days are summed per meter before the joins, so these see one row per meter however long it has
    been read.  A customer whose repeated rows fall into several segments counts in each of them.
    """
    hours = range(24)
    per_meter = day_profiles(spark, data_dir).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        *[F.sum(F.col("profile")[h]).alias(f"_s{h}") for h in hours],
        *[F.count(F.col("profile")[h]).alias(f"_n{h}") for h in hours])
    segments = cu.quadrant_segments(read_table(spark, data_dir, "customer_profiles")).select(
        "user_id", F.col("cluster_label").alias("segment")).distinct()
    owners = read_table(spark, data_dir, "meters", ["meter_id", "user_id"]).where(F.col("user_id").isNotNull())
    out = per_meter.join(owners, "meter_id").join(segments, "user_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_meters"), F.sum("n_days").alias("n_days"),
        F.array(*[F.try_divide(F.sum(f"_s{h}"), F.sum(f"_n{h}")) for h in hours]).alias("profile"))
    return out.withColumn("peak_hour", peak_hour("profile"))


def load_shape_cluster_count(spark: SparkSession, data_dir: str, n_init: int = 10) -> DataFrame:
    """How much of the variation between days 2 to 8 load-shape clusters explain.

    Counts above the number of distinct profiles give no row.
    """
    checkpoint_root(spark)
    days = materialize(_whole_profiles(day_profiles(spark, data_dir)), "load_shape_days")
    scaled = standardize_arrays(days, "profile", "_z", 24).select("_z")
    distinct = scaled.distinct().limit(8).count()
    square = F.aggregate("_z", F.lit(0.0), lambda acc, x: acc + x * x)
    n_days, total = scaled.agg(F.count(F.lit(1)), F.sum(square)).first()
    ks = [k for k in range(2, 9) if k <= distinct]
    fits = kmeans_batch.fit_counts(scaled, "_z", ks, n_init=n_init) if ks else {}
    rows = [(k, n_days, total, cost, 1.0 - cost / total, smallest) for k, (cost, smallest) in fits.items()]
    return spark.createDataFrame(rows, "k int, n_days long, total_ss double, within_ss double, explained double, "
                                       "smallest_cluster long")


def _whole_profiles(days: DataFrame) -> DataFrame:
    return days.where(whole("profile"))


def _load_shape_model(history: DataFrame) -> dict[str, DataFrame]:
    """Tables ``hours`` (mean, deviation of each hour) and ``clusters`` (mean profile, label)."""
    cells = history.select(F.posexplode("profile").alias("hour", "v"))
    hours = cells.groupBy("hour").agg(
        F.avg("v").alias("mean"),
        F.when(F.max("v") > F.min("v"), F.stddev_pop("v")).otherwise(F.lit(0.0)).alias("deviation"))
    clusters = mt.cluster_mean_profiles(history.withColumn("cluster", mt.peak_group_cluster("profile")))
    return {"hours": hours, "clusters": clusters.withColumn("label", peak_hour_label(peak_hour("profile")))}


def load_shape_day_scoring(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01",
                           model_dir: str | None = None) -> DataFrame:
    """Assign the days from ``cutoff`` on to the load-shape clusters of a stored model.

    The model is built from the days before ``cutoff`` only where ``model_dir`` (by default a folder
    for this data folder and cutoff) holds none yet.  Each new day gets the cluster whose mean
    profile is nearest after scaling every hour by the history's mean and deviation.
    """
    checkpoint_root(spark)
    days = materialize(_whole_profiles(day_profiles(spark, data_dir)), "load_shape_days")
    new = F.col("day") >= F.lit(cutoff).cast("date")
    path = model_dir or f"{output_root(spark)}/models/load_shape-{cutoff}-{folder_tag(data_dir)}"
    history = days.where(~new)
    if not model_store.exists(spark, path) and history.isEmpty():  # an empty model would be kept for good
        return spark.createDataFrame([], "meter_id long, day date, cluster int, label string, distance double")
    model = model_store.load_or_fit(spark, path, ["hours", "clusters"], lambda: _load_shape_model(history))
    # At most 24 hours and four clusters.
    scale = [(r["mean"], r["deviation"]) for r in model["hours"].orderBy("hour").collect()]
    clusters = model["clusters"].orderBy("cluster").collect()

    def squares(profile) -> Column:
        return sum(((F.col("profile")[h] - F.lit(profile[h])) / F.lit(sd)) ** 2
                   for h, (_, sd) in enumerate(scale) if sd > 0) + F.lit(0.0)

    nearest = F.array_min(F.array(*[
        F.struct(F.sqrt(squares(c["profile"])).alias("distance"), F.lit(c["cluster"]).alias("cluster"),
                 F.lit(c["label"]).alias("label")) for c in clusters]))
    return days.where(new).withColumn("_c", nearest).select(
        "meter_id", "day", "_c.cluster", "_c.label", "_c.distance")
