"""A meter log kept over overlapping deliveries, with every file's rows stored once.

Each run writes the rows of its files into a batch of its own and then, as its last step, one line
for each file into a ledger.  A file's rows are those of the latest batch that the ledger names for
it.  So a file that comes again replaces what is stored of it and nothing else, deliveries may
overlap and come in any order, and a run that breaks off leaves no trace in the log.

Rows are parsed and written once, by reading date; rows whose date or time does not parse go to the
partition without a date, with all their delivered columns, and form the quarantine.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from wattframe.functions.scalars import to_measure
from wattframe.sources.meter_log import DATE_FORMAT, MEASURES, RAW_SCHEMA, with_timestamp

LEDGER = ("file_seq int, n_rows long, n_stored long, n_quarantined long, n_meters long, "
          "first_ts timestamp_ntz, last_ts timestamp_ntz")


def ingest(spark: SparkSession, raw: DataFrame, table: str, date_fmt: str = DATE_FORMAT, period: str = "day") -> None:
    """Store a delivery of raw log rows (whole files, told apart by ``file_seq``) in the log at ``table``.

    Partitions hold one ``period`` of reading dates: days, or months where a day has few rows.
    """
    dated = with_timestamp(raw.select(*RAW_SCHEMA.names), date_fmt)
    rows = dated.select(
        "meter_id", "ts", *[to_measure(m).alias(m) for m in MEASURES], "region", "file_seq",
        F.when(F.col("ts").isNull(), F.struct(*RAW_SCHEMA.names)).alias("delivered"), F.date_trunc(period, "ts").cast("date").alias("read_day"))
    batch = time.time_ns()
    path = f"{table}/rows/batch={batch}"
    # Parts of bounded size, however large the delivered files and their row groups are: writing sorts each by date.
    rows.hint("rebalance", "read_day").write.partitionBy("read_day").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    entries = written.groupBy("file_seq").agg(
        F.count("*").alias("n_rows"), F.count("ts").alias("n_stored"), F.count("delivered").alias("n_quarantined"),
        F.count_distinct(F.when(F.col("ts").isNotNull(), F.col("meter_id"))).alias("n_meters"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # One line a file.  A single output file appears as a whole or not at all.
    entries.coalesce(1).write.parquet(f"{table}/ledger/batch={batch}")


def _entries(spark: SparkSession, table: str) -> DataFrame:
    """The latest ledger line of every file, with its batch."""
    lines = spark.read.schema(f"{LEDGER}, batch long").parquet(f"{table}/ledger")
    return lines.groupBy("file_seq").agg(F.max_by(F.struct(*lines.columns[1:]), "batch").alias("line")).select("file_seq", "line.*")


def ledger(spark: SparkSession, table: str) -> DataFrame:
    """What each delivered file brought: rows, stored and quarantined ones, meters and time range."""
    return _entries(spark, table).drop("batch")


def _rows(spark: SparkSession, table: str) -> DataFrame:
    measures = ", ".join(f"{m} double" for m in MEASURES)
    schema = StructType.fromDDL(f"meter_id long, ts timestamp_ntz, {measures}, region string, file_seq int").add("delivered", RAW_SCHEMA)
    schema = StructType([*schema, StructField("batch", LongType()), StructField("read_day", DateType())])
    return spark.read.schema(schema).parquet(f"{table}/rows").join(
        _entries(spark, table).select("file_seq", "batch"), ["file_seq", "batch"])


def stored_log(spark: SparkSession, table: str) -> DataFrame:
    """The parsed rows of all files delivered so far, with ``read_day``, the first day of their partition."""
    return _rows(spark, table).where("read_day IS NOT NULL").select("meter_id", "ts", *MEASURES, "region", "file_seq", "read_day")


def quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The rows whose date or time does not parse, as delivered."""
    return _rows(spark, table).where("read_day IS NULL").select("delivered.*")


def replaced_batches(spark: SparkSession, table: str) -> DataFrame:
    """Batches of which every file has come again since: their folders can be deleted once no job reads them."""
    lines = spark.read.schema(f"{LEDGER}, batch long").parquet(f"{table}/ledger")
    return lines.select("batch").distinct().join(_entries(spark, table), "batch", "left_anti")
