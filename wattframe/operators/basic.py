"""Small table operators: key filters, distinct keys, previews and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def filter_key(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (a pushed-down equality / IN filter)."""
    values = [values] if isinstance(values, (str, int, float)) else list(values)
    return df.where(F.col(col).isin(values))


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep ``cols`` and drop rows with any of them missing."""
    return df.select(*cols).dropna(how="any")


def numeric_features(df: DataFrame, exclude=("user_id",)) -> list[str]:
    """Names of the numeric columns, derived ones included, other than the row keys."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows by an explicit order (a top-n, so only n rows per task move)."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*order_by).limit(n)
