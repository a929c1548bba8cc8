"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe expressions are written with try_*
# functions, timestamps are zone-free, and adaptive execution re-plans joins
# and shuffle sizes from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Months of hourly totals per meter outgrow the memory of executors.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


_scratch: list[str] = []  # folders written by materialize in this process


def build_session(master: str = "local[*]", app: str = "wattframe",
                  shuffle_partitions: int = 200, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that lost executors
    never lose state kept on one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables.

    ``spark.wattframe.output.dir`` wins when set; otherwise a ``tables`` folder under
    the shared checkpoint folder.
    """
    root = spark.conf.get("spark.wattframe.output.dir", None)
    return (root or checkpoint_root(spark) + "/tables").rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's scratch table."""
    return f"{checkpoint_root(spark)}/wattframe-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back, cutting lineage.

    Used before work that reads a result several times (k-means passes, model
    epochs, reports over the same days): the plan runs once, and a lost
    executor re-reads the written files instead of recomputing from the raw
    scan.  Unlike ``Dataset.checkpoint``, the plan is not computed a second
    time to write the checkpoint.  The table stays until :func:`clear_scratch`.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    _scratch.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` wrote in this process, once no result reads them any more."""
    while _scratch:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
