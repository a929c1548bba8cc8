"""Meter logs: parsing text readings, quarantining bad rows, partitioned output.

The raw log keeps every measure as text, as delivered: '?' and 'NaN' mark
missing values.  Parsing is a single projection (no UDF): date and time are
combined into a zone-free timestamp, measures become doubles or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wattframe.functions.scalars import parse_date_time, to_measure
from wattframe.session import materialize, output_root

MEASURES = ["global_active_power", "global_reactive_power", "voltage", "global_intensity",
            "sub_metering_1", "sub_metering_2", "sub_metering_3"]
SUBMETERS = ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
POWER = "global_active_power"

# Declared schema of the delivered log; nothing is inferred.
RAW_SCHEMA = StructType(
    [StructField("meter_id", LongType(), False),
     StructField("read_date", StringType(), False),
     StructField("read_time", StringType(), False)]
    + [StructField(m, StringType(), True) for m in MEASURES]
    + [StructField("region", StringType(), True),
       StructField("file_seq", IntegerType(), False)])

DATE_FORMAT = "d/M/yyyy"


def with_timestamp(raw: DataFrame, date_fmt: str = DATE_FORMAT) -> DataFrame:
    return raw.withColumn("ts", parse_date_time("read_date", "read_time", date_fmt))


def parse_readings(raw: DataFrame, measures=MEASURES, date_fmt: str = DATE_FORMAT,
                   keep: tuple[str, ...] = ("region", "file_seq"), drop_unparsed: bool = True) -> DataFrame:
    """(meter_id, ts, measures as double, kept columns) for rows whose time parses.

    With ``drop_unparsed=False`` rows whose time does not parse stay, with a
    null ``ts``, for callers that group by time and drop the null group after
    aggregating: a filter on ``ts`` would be pushed below the projection and
    parse every timestamp twice.
    """
    parsed = with_timestamp(raw.select("meter_id", "read_date", "read_time", *measures,
                                       *[k for k in keep if k in raw.columns]), date_fmt)
    if drop_unparsed:
        parsed = parsed.where(F.col("ts").isNotNull())
    return parsed.select(
        "meter_id", "ts", *[to_measure(m).alias(m) for m in measures],
        *[k for k in keep if k in raw.columns])


def quarantined(raw: DataFrame, date_fmt: str = DATE_FORMAT) -> DataFrame:
    """Rows whose date or time does not parse, unchanged."""
    return with_timestamp(raw, date_fmt).where(F.col("ts").isNull()).drop("ts")


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered log (Parquet) with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_csv_log(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read semicolon-separated text logs as strings; measures are parsed later."""
    return spark.read.option("header", True).option("sep", sep).schema(RAW_SCHEMA).csv(path)


def apply_delivery(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Bring the table of current readings up to date with one delivery, in whatever order they come.

    Of several rows for a meter and instant the one of the highest ``file_seq`` stands, whole; within
    a file the greatest, by measures in column order and then region, missing lowest.  Only the months
    that the delivery touches are read and rewritten, from a written copy, so applying it again after
    a failure mends them.  Rows whose time does not parse go, unchanged, to ``<table>_quarantine``.
    """
    order = ["file_seq", *MEASURES, "region"]
    columns = ["meter_id", "ts", *order]
    rows = parse_readings(raw).select(*columns)
    if exists(spark, table):
        # Declared, as a first delivery that failed may have left an empty folder.
        schema = StructType([*rows.schema.fields, StructField("month", IntegerType())])
        # A delivery spans few months, however many rows it has.
        months = [r[0] for r in rows.select(_month()).distinct().collect()]
        rows = rows.unionByName(
            spark.read.schema(schema).parquet(table).where(F.col("month").isin(months)).select(*columns))
    newest = rows.groupBy("meter_id", "ts").agg(F.max(F.struct(*order)).alias("_r")).select("meter_id", "ts", "_r.*")
    newest = materialize(newest.withColumn("month", _month()), "current_readings")
    replace_parts(newest, table, "month")
    replace_parts(quarantined(raw).withColumn("delivery", F.col("file_seq")), f"{table}_quarantine", "delivery")


def current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by :func:`apply_delivery`."""
    return spark.read.parquet(table).select("meter_id", "ts", *MEASURES, "region", "file_seq")


def _month():
    return (F.year("ts") * 100 + F.month("ts")).alias("month")


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Replace the partitions that ``df`` has rows for; others stay."""
    (df.sortWithinPartitions(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
