"""Reading the named Parquet tables of a data folder and writing result tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wattframe.session import output_root, table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; selecting ``columns`` lets the scan prune."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, before any job runs, when expected columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")


def folder_tag(data_dir: str) -> str:
    """Short name for a data folder, to keep apart what jobs store for different ones."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def write_result(df: DataFrame, data_dir: str, name: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Write a job's result as a table under the output folder and read it back.

    Each data folder (or upload) has tables of its own.  Overwrite mode makes a
    rerun replace the earlier output instead of adding to it; reading back
    hands callers a plan that starts at the written files.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/{name}-{folder_tag(data_dir)}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    out = spark.read.format(fmt).load(path)
    return out.select(*df.columns)
