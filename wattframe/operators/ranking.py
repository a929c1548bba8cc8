"""Distributed ordinal codes for distinct values.

Codes in sorted order are a global rank.  Ranking with an unpartitioned window
would pull every distinct value into one task; here the distinct values are
range-partitioned, ranked inside each partition, and shifted by the counts of
the partitions before them.  Only one count per (partition, group) reaches a
small table that is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.session import checkpoint_root, materialize


def dense_codes(df: DataFrame, value: str, groups: list[str] | None = None,
                num_partitions: int | None = None, null_code: bool = True) -> DataFrame:
    """(groups..., value, code): 0-based rank of each distinct value in code-point order.

    Strings compare by their UTF-8 bytes, which is code-point order.  With
    ``null_code`` a null value present in a group gets the next code after the
    group's non-null values.
    """
    user_groups = list(groups or [])
    groups = user_groups or ["_all"]
    if not user_groups:
        df = df.withColumn("_all", F.lit(0))
    n_parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.select(*groups, value).distinct()
    ranged = (distinct.where(F.col(value).isNotNull())
              .repartitionByRange(n_parts, *groups, value)
              .withColumn("_pid", F.spark_partition_id()))
    # Ranks and counts must see the same ranges: written once, not computed twice.
    checkpoint_root(df.sparkSession)
    ranged = materialize(ranged, "value_ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy(value)) - 1)
    counts = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per (range partition, group): bounded by partitions x groups.
    coded = local.join(F.broadcast(offsets.select("_pid", *groups, "_offset")), ["_pid", *groups])
    coded = coded.select(*groups, value, (F.col("_offset") + F.col("_local")).cast("int").alias("code"))
    if null_code:
        totals = counts.groupBy(*groups).agg(F.sum("_cnt").cast("int").alias("_k"))
        null_rows = (distinct.where(F.col(value).isNull())
                     .join(F.broadcast(totals), groups, "left")
                     .select(*groups, value, F.coalesce(F.col("_k"), F.lit(0)).alias("code")))
        coded = coded.unionByName(null_rows)
    return coded.select(*user_groups, value, "code")
