"""CSV uploads and CSV outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def check_csv_name(path: str) -> None:
    """Uploads must be CSV files (or folders of them) named ``*.csv``."""
    if not str(path).rstrip("/").endswith(".csv"):
        raise ValueError(f"upload {path!r} is not a .csv file")


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Read a CSV upload with a header.

    A declared schema avoids the extra inference pass over large inputs; without
    one the types are inferred.
    """
    check_csv_name(path)
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header row and no index column, one file per partition."""
    df.write.mode(mode).option("header", True).csv(path)
