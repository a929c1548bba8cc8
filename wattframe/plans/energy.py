"""Metered energy: customer bills, checks of declared consumption, peak shares and outages.

Jobs on energy start from one value for each meter and clock hour: the mean power of the readings
that stand (of re-sent rows, the latest file's).  A meter that reads more often, or rows sent again,
therefore add nothing.  That table is a single shuffle of the log by meter and hour; all joins see
rows that are summed per meter first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.functions.labels import quadrant_label
from wattframe.operators import customers as cu
from wattframe.operators.meters import clock_hour
from wattframe.plans.meters import readings
from wattframe.session import materialize
from wattframe.sources.meter_log import POWER
from wattframe.sources.tables import read_table

TARIFF = 0.1  # per kWh
NO_SEGMENT = "No segment"


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(meter_id, hour, kwh) of every clock hour with a power value."""
    rows = readings(spark, data_dir, [POWER], keep=("file_seq",), drop_unparsed=False).withColumn("hour", clock_hour())
    # Dealt by meter and hour, both groupings below need no further shuffle.
    dealt = rows.repartition("meter_id", "hour")
    # Power is the first measure, so the greatest pair is the power of the reading that stands.
    current = dealt.groupBy("meter_id", "hour", "ts").agg(F.max(F.struct("file_seq", POWER))[POWER].alias("power"))
    hours = current.groupBy("meter_id", "hour").agg(F.avg("power").alias("kwh"), F.count("ts").alias("_parsed"))
    return hours.where("_parsed > 0 AND kwh IS NOT NULL").drop("_parsed")


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meters", ["meter_id", "user_id"]).where("user_id IS NOT NULL")


def customer_monthly_bills(spark: SparkSession, data_dir: str, tariff: float = TARIFF) -> DataFrame:
    """Energy of every customer and month over all their meters, priced at a flat tariff."""
    months = hourly_energy(spark, data_dir).groupBy("meter_id", F.trunc("hour", "month").alias("month")).agg(
        F.count("*").alias("n_hours"), F.sum("kwh").alias("kwh"))
    bills = months.join(_owners(spark, data_dir), "meter_id").groupBy("user_id", "month").agg(
        F.count("*").alias("n_meters"), F.sum("n_hours").alias("n_hours"), F.sum("kwh").alias("kwh"))
    return bills.withColumn("cost", F.lit(tariff) * F.col("kwh"))


def declared_consumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against metered daily consumption, and the segment that either puts a customer in.

    Only days with all 24 hours count.  Customers without such a day are left out.
    """
    days = hourly_energy(spark, data_dir).groupBy("meter_id", F.to_date("hour").alias("day")).agg(
        F.count("*").alias("n"), F.sum("kwh").alias("kwh")).where("n = 24")
    meters = days.groupBy("meter_id").agg(F.avg("kwh").alias("daily"), F.count("*").alias("n_days"))
    metered = meters.join(_owners(spark, data_dir), "meter_id").groupBy("user_id").agg(
        F.sum("daily").alias("metered_daily"), F.sum("n_days").alias("n_days"))
    declared = F.col(cu.CONSUMPTION)
    return cu.quadrant_segments(read_table(spark, data_dir, "customer_profiles")).join(metered, "user_id").select(
        "user_id", declared.alias("declared_daily"), "metered_daily", (F.col("metered_daily") - declared).alias("difference"),
        "n_days", F.col("cluster_label").alias("declared_segment"),
        quadrant_label("metered_daily", cu.AREA, F.col("median_consumption"), F.col("median_area")).alias("metered_segment"))


def segment_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's hour of highest load, and how much of it every customer segment causes."""
    hours = materialize(hourly_energy(spark, data_dir), "hourly_energy")
    system = hours.groupBy("hour").agg(F.sum("kwh").alias("system_kwh"))
    # The greatest load comes first, then the earliest hour.
    peaks = system.groupBy(F.trunc("hour", "month").alias("month")).agg(
        F.min(F.struct((-F.col("system_kwh")).alias("load"), "hour", "system_kwh")).alias("p")).select("month", "p.hour", "p.system_kwh")
    segments = cu.quadrant_segments(read_table(spark, data_dir, "customer_profiles")).select(
        "user_id", F.col("cluster_label").alias("segment")).distinct()
    owned = _owners(spark, data_dir).join(segments, "user_id").select("meter_id", "segment")
    loads = hours.join(peaks, "hour").join(owned, "meter_id", "left")
    return loads.groupBy("month", F.coalesce("segment", F.lit(NO_SEGMENT)).alias("segment"), F.col("hour").alias("peak_hour"), "system_kwh").agg(
        F.sum("kwh").alias("segment_kwh"), F.count("*").alias("n_meters")).select(
        "month", "segment", "peak_hour", "system_kwh", "segment_kwh",
        F.try_divide("segment_kwh", "system_kwh").alias("share"), "n_meters")


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of clock hours in which a meter sent nothing, between its first and last row."""
    rows = readings(spark, data_dir, [], keep=(), drop_unparsed=False)
    hours = rows.groupBy("meter_id", clock_hour().alias("hour")).agg(F.count("ts").alias("n")).where("n > 0")
    following = F.lead("hour").over(Window.partitionBy("meter_id").orderBy("hour"))
    gaps = hours.select("meter_id", "hour", following.alias("next")).where("next > hour + INTERVAL 1 HOUR")
    return gaps.select("meter_id", F.expr("hour + INTERVAL 1 HOUR").alias("start_hour"), F.expr("next - INTERVAL 1 HOUR").alias("end_hour")).select(
        "*", (F.timestamp_diff("HOUR", F.col("start_hour"), F.col("end_hour")) + 1).alias("n_hours"),
        (F.date_diff("end_hour", "start_hour") + 1).cast("long").alias("n_days"))
