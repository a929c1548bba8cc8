"""Continuously maintained hourly active-power sums per meter.

Delivered log files are read as a stream.  Each micro-batch parses its rows;
rows whose date or time does not parse go, unchanged, to a quarantine table.
Parsed rows with a power value feed a watermarked aggregation by meter and
clock hour held in the state store, so late rows still update their hour for
``lateness`` behind the newest reading; older state is dropped.

The aggregation runs in update mode: every micro-batch emits the hours whose
totals changed, and the sink puts them in the place of the earlier ones in a
table with one row per meter and hour.  These are whole totals, so a replay
after a failure never double counts, and the checkpoint makes a restarted job
resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattframe.functions.scalars import parse_date_time, to_measure
from wattframe.sources.meter_log import DATE_FORMAT, POWER, RAW_SCHEMA, exists, replace_parts

HOURLY = "meter_id long, hour timestamp_ntz, y double, n_rows int"

# Event times must be instants.  Wall-clock times are carried as if they were UTC, so that the session's
# time zone, with hours that repeat or do not exist, plays no part.
EPOCH = "1970-01-01 00:00:00"


def _instant(ts: Column) -> Column:
    return F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts))


def _wall_clock(instant: Column) -> Column:
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(EPOCH).cast("timestamp_ntz"))


def power_readings(raw: DataFrame, date_fmt: str = DATE_FORMAT) -> DataFrame:
    """(meter_id, event_time, p) of the rows with a time and a power value.

    ``inline`` keeps the filter above the parsing: pushed below it, it would parse every time and value again.
    """
    parsed = F.struct(_instant(parse_date_time("read_date", "read_time", date_fmt)).alias("event_time"), to_measure(POWER).alias("p"))
    rows = raw.select("meter_id", F.inline(F.array(parsed)))
    return rows.where(F.col("event_time").isNotNull() & F.col("p").isNotNull())


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          lateness: str = "100 days", files_per_batch: int = 100,
          available_now: bool = True, date_fmt: str = DATE_FORMAT) -> list[StreamingQuery]:
    """Start the quarantine and hourly-sum streams; returns both queries."""
    raw = (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    with_ts = raw.withColumn("ts", parse_date_time("read_date", "read_time", date_fmt))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    bad = with_ts.where(F.col("ts").isNull()).drop("ts")
    q_bad = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
             .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(**trigger).start())

    hourly = (power_readings(raw, date_fmt).withWatermark("event_time", lateness)
              .groupBy("meter_id", F.window("event_time", "1 hour").alias("w"))
              .agg(F.sum("p").alias("y"), F.count(F.lit(1)).cast("int").alias("n_rows")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        update_table(batch.select("meter_id", _wall_clock(F.col("w.start")).alias("hour"), "y", "n_rows"), batch_id, out_dir)

    q_sum = (hourly.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{checkpoint_dir}/hourly").trigger(**trigger).start())
    return [q_bad, q_sum]


def run_until_done(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def update_table(changed: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring the hourly table up to date with the totals that a batch changed.

    The months that the batch touches are first written whole to a staged copy.  If replacing them in
    the table fails, the replayed batch finds that copy and starts from there.
    """
    spark, table, staged = changed.sparkSession, f"{out_dir}/hourly", f"{out_dir}/staged"
    schema = f"{HOURLY}, month int, batch long"
    done = exists(spark, f"{staged}/_SUCCESS") and spark.read.schema(schema).parquet(staged).select("batch").first()
    if not done or done.batch != batch_id:
        changes = f"{out_dir}/changes"
        changed.withColumn("month", F.year("hour") * 100 + F.month("hour")).write.mode("overwrite").parquet(changes)
        rows = spark.read.schema(f"{HOURLY}, month int").parquet(changes)
        months = [r.month for r in rows.select("month").distinct().collect()]
        if not months:
            return
        if exists(spark, table):
            kept = spark.read.schema(f"{HOURLY}, month int").parquet(table).where(F.col("month").isin(months))
            rows = rows.unionByName(kept.join(rows, ["meter_id", "hour"], "left_anti"))
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(staged)
    replace_parts(spark.read.schema(schema).parquet(staged).drop("batch"), table, "month")


def read_hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """(meter_id, hour, y, n_rows): the current total of every meter and hour."""
    return spark.read.schema(HOURLY).parquet(f"{out_dir}/hourly").select("meter_id", "hour", "y", "n_rows")
