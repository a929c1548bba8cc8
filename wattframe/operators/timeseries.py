"""Regular time series: period totals, dense calendars, splits and tails.

A series is a long table ``(keys..., ds, y)``.  Operators that need the order
of a series derive each point's position ``pos`` and the series length ``n``
from the first and last period instead of ranking every row, so they need one
small aggregate per key rather than a window over all points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.scalars import year_to_date


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def period_totals(df: DataFrame, keys, period: str, value: str) -> DataFrame:
    """Sum the rows that share a key and period; ``n_rows`` counts them.

    Rows with a null key or value are dropped first.  The aggregate is
    partial-then-final, so a key holding a large share of rows is combined on
    the map side before the shuffle.
    """
    keys = _keys(keys)
    clean = df.where(F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    return (clean.groupBy(*keys, period)
            .agg(F.sum(value).alias("y"), F.count(F.lit(1)).alias("n_rows")))


def annual_totals(panel: DataFrame, key: str, year: str, value: str) -> DataFrame:
    """(key, ds = 1 January of the year, y, n_rows) from an annual panel."""
    totals = period_totals(panel, [key], year, value)
    return totals.select(key, year_to_date(year).alias("ds"), "y", "n_rows")


def upsample_monthly_linear(totals: DataFrame, keys, ds: str = "ds", y: str = "y") -> DataFrame:
    """Dense month-start series from sparse observations by linear interpolation.

    Between consecutive observations a and b, g months apart, month i gets
    ``a + (b - a) * i / g`` (by month position, not elapsed days).  Gaps are
    bridged, nothing is extrapolated.  Output: keys, ds, y, is_observed, pos
    (0-based month from the first observation) and n (months in the series).
    The window runs over one row per observed period, never over months.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(ds)
    whole = Window.partitionBy(*keys)
    obs = totals.select(
        *keys, F.col(ds).alias("_a_ds"), F.col(y).alias("_a"),
        F.lead(ds).over(w).alias("_b_ds"), F.lead(y).over(w).alias("_b"),
        F.min(ds).over(whole).alias("_first"), F.max(ds).over(whole).alias("_last"),
    )
    gap = F.coalesce(F.months_between("_b_ds", "_a_ds").cast("int"), F.lit(1))
    steps = obs.withColumn("_g", gap).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_g") - 1)))
    value = F.when(F.col("_i") == 0, F.col("_a")).otherwise(
        F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_i") / F.col("_g"))
    return steps.select(
        *keys,
        F.add_months("_a_ds", F.col("_i")).alias("ds"),
        value.alias("y"),
        (F.col("_i") == 0).alias("is_observed"),
        (F.months_between("_a_ds", "_first").cast("int") + F.col("_i")).alias("pos"),
        (F.months_between("_last", "_first").cast("int") + 1).alias("n"),
    )


def history_gate(series: DataFrame, keys, min_history: int = 72) -> DataFrame:
    """Keep series with at least ``min_history`` points (needs column ``n``)."""
    return series.where(F.col("n") >= min_history)


def holdout_split(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Mark the last ``horizon`` points of each series 'test', the rest 'train'."""
    return series.withColumn(
        "split", F.when(F.col("pos") >= F.col("n") - horizon, F.lit("test")).otherwise(F.lit("train")))


def series_tail(series: DataFrame, n_last: int) -> DataFrame:
    """The ``n_last`` latest points of each series (all if shorter); back = 1 is the latest."""
    back = (F.col("n") - F.col("pos")).cast("int")
    return series.withColumn("back", back).where(F.col("back") <= n_last)


def with_positions(series: DataFrame, keys, ds: str = "ds") -> DataFrame:
    """Add ``pos`` and ``n`` to an arbitrary ordered series by ranking.

    For series whose calendar is not dense; prefer the calendar arithmetic of
    the dense operators when it applies.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(ds)
    return (series.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int")))


def dense_calendar(df: DataFrame, keys, ds: str, step: Column, unit_first=None, unit_last=None) -> DataFrame:
    """Every period from each key's first to last ``ds``: (keys, ds).

    ``step`` is an interval literal such as ``F.expr("INTERVAL 1 DAY")``.
    One bounded row per key is aggregated, then exploded.
    """
    keys = _keys(keys)
    bounds = df.groupBy(*keys).agg(F.min(ds).alias("_lo"), F.max(ds).alias("_hi"))
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(ds))
