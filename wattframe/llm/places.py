"""Consecutive numbers for the rows of a large table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import materialize


def with_places(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, in the order of the partitions) and ``size`` within their ``group``.

    ``group`` must not be null.  Rows of a group are expected to lie together, as after
    ``repartitionByRange``; then one number for every partition and group is enough to shift the
    places within partitions.
    """
    held = materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "places").withColumn(
        "_part", F.shiftright("_at", 33))
    runs = held.groupBy("_part", group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_part", group, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("size"))
    return held.join(runs, ["_part", group]).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_part", "_at", "_shift")
