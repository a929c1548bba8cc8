"""Scoring and reporting of forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.scalars import round_half_even


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def align_forecasts(test: DataFrame, forecasts: DataFrame, keys) -> DataFrame:
    """Pair step h of each forecast with the h-th held-out point (column ``h`` on both)."""
    keys = _keys(keys)
    return forecasts.join(test.select(*keys, "h", "y"), [*keys, "h"], "inner")


def forecast_errors(aligned: DataFrame, keys, group: str = "model") -> DataFrame:
    """Mean squared and mean absolute error over steps with a forecast."""
    keys = _keys(keys)
    e = F.col("yhat") - F.col("y")
    scored = F.col("yhat").isNotNull() & F.col("y").isNotNull()
    return aligned.groupBy(*keys, group).agg(
        F.avg(F.when(scored, e * e)).alias("mse"),
        F.avg(F.when(scored, F.abs(e))).alias("mae"),
        F.count(F.when(scored, F.lit(1))).cast("int").alias("n_steps"),
    )


def best_model(errors: DataFrame, keys, metric: str = "mae", group: str = "model") -> DataFrame:
    """Per key, the model with the lowest error (ties to the first name) and the runner-up error."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(metric).asc(), F.col(group).asc())
    ranked = errors.where(F.col(metric).isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_r") == 1, F.col(group))).alias(f"best_{group}"),
        F.max(F.when(F.col("_r") == 1, F.col(metric))).alias(f"best_{metric}"),
        F.max(F.when(F.col("_r") == 2, F.col(metric))).alias(f"runner_up_{metric}"),
    )


def round_significant(c: Column, digits: int) -> Column:
    """Round half to even to ``digits`` significant digits (0 stays 0)."""
    exp = F.floor(F.log10(F.abs(c)))
    scale = F.pow(F.lit(10.0), exp - (digits - 1))
    return F.when(c == 0, F.lit(0.0)).otherwise(F.rint(c / scale) * scale)


def scientific_text(c: Column, digits: int = 2) -> Column:
    """'1.23e+05' style text after half-even rounding to digits + 1 significant digits."""
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}e", round_significant(c, digits + 1)))


def fixed_text(c: Column, digits: int = 2) -> Column:
    """'1234.57' style text after half-even rounding."""
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", round_half_even(c, digits)))


def cost_difference(aligned: DataFrame, tariff: float = 0.1) -> DataFrame:
    """Price actual and forecast at a flat tariff; diff > 0 means the forecast costs more."""
    t = F.lit(tariff)
    return (aligned.withColumn("cost_actual", t * F.col("y"))
            .withColumn("cost_forecast", t * F.col("yhat"))
            .withColumn("diff", F.col("cost_forecast") - F.col("cost_actual")))


def band_from_std(forecast: DataFrame, sd: Column, factor: float) -> DataFrame:
    """lower/upper = yhat -/+ factor * sd (null yhat gives null bounds)."""
    return (forecast.withColumn("lower", F.col("yhat") - F.lit(factor) * sd)
            .withColumn("upper", F.col("yhat") + F.lit(factor) * sd))
