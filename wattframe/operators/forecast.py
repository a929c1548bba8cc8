"""Closed-form forecasters over many series at once.

Each series is a dense table ``(keys..., ds, y, pos, n)``; ``n_train`` rows
(``pos < n_train``) form the training part.  One grouped aggregate per key
collects everything the models need -- last value, least-squares slopes, the
last twelve values, yearly block totals -- and, when the series extends past
the training part, the held-out actuals.  Only bounded arrays (twelve values,
``horizon`` values) are collected, so a long or hot series never gathers in
one buffer.  Forecast rows are then produced by exploding the step index.

Formulas, with L the last training value, z1..z12 the last twelve training
values, s_j = z_j - mean(z) and j = ((h - 1) mod 12) + 1:

* trend_seasonal:     L + b*h + 0.5*s_j, b the least-squares slope over all training points
* quadratic_seasonal: q(n - 1 + h) + s_j, q the least-squares quadratic in t
* mean_reversion:     m + (L - m) * (1 - rate)^h, m = sum(z) / 12
* yearly_growth:      (S + growth) * z_h / S, S = sum(z), growth from 12-point blocks
* last_value:         L
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODELS = ("trend_seasonal", "quadratic_seasonal", "mean_reversion", "yearly_growth", "last_value")
# Display names used by the dashboard menus, accepted as aliases.
MODEL_ALIASES = {
    "LSTM": "trend_seasonal",
    "N-BEATS": "quadratic_seasonal",
    "Monthly Assumption": "mean_reversion",
    "Yearly Assumption": "yearly_growth",
}
PERIOD = 12


def resolve_model(name: str) -> str:
    """Canonical model name; unknown names are an error, never a silent fallback."""
    canon = MODEL_ALIASES.get(name, name)
    if canon not in MODELS:
        raise ValueError(f"unknown forecast model {name!r}; known: {list(MODELS) + list(MODEL_ALIASES)}")
    return canon


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_stats(series: DataFrame, keys, n_train: Column | None = None, horizon: int = 12,
                 growth_years: int = 5) -> DataFrame:
    """One row of model inputs per key.

    ``n_train`` defaults to the whole series (``n``).  Columns: keys, n_train,
    last_ds, L, b, mean_y, slope_u, slope_v, z (array of the last twelve
    training values), n_blocks, growth, last_total and actual (array of the
    held-out values at positions n_train .. n_train + horizon - 1).
    """
    keys = _keys(keys)
    nt = F.col("n") if n_train is None else n_train
    pos = F.col("pos")
    s = series.withColumn("_nt", nt.cast("int"))
    train = pos < F.col("_nt")
    # Centred and orthogonal polynomial basis on the dense grid t = 0..n_train-1.
    u = pos - (F.col("_nt") - 1) / 2.0
    v = u * u - (F.col("_nt") * F.col("_nt") - 1) / 12.0
    # Yearly blocks: the last min(n, 60) training points cut from their start.
    span = F.least(F.col("_nt"), F.lit(PERIOD * growth_years))
    n_blocks = F.floor(span / PERIOD).cast("int")
    block = F.floor((pos - (F.col("_nt") - span)) / PERIOD).cast("int")
    in_slice = train & (pos >= F.col("_nt") - span)
    s = s.select(
        *keys, "ds", "y", "pos", "_nt",
        F.when(train, u).alias("_u"), F.when(train, v).alias("_v"),
        F.when(in_slice, block).alias("_block"), n_blocks.alias("_nb"),
    )
    tail = F.when(train & (pos >= F.col("_nt") - PERIOD), F.struct("pos", "y"))
    held = F.when((pos >= F.col("_nt")) & (pos < F.col("_nt") + horizon), F.struct("pos", "y"))
    agg = s.groupBy(*keys).agg(
        F.first("_nt").alias("n_train"),
        F.first("_nb").alias("n_blocks"),
        F.max(F.when(train, F.col("ds"))).alias("last_ds"),
        F.max_by(F.when(train, F.col("y")), F.when(train, pos)).alias("L"),
        F.regr_slope(F.when(train, F.col("y")), F.when(train, pos.cast("double"))).alias("b"),
        F.avg(F.when(train, F.col("y"))).alias("mean_y"),
        F.regr_slope(F.when(train, F.col("y")), F.col("_u")).alias("slope_u"),
        F.regr_slope(F.when(train, F.col("y")), F.col("_v")).alias("slope_v"),
        F.array_sort(F.collect_list(tail)).alias("_z"),
        F.array_sort(F.collect_list(held)).alias("_a"),
        F.sum(F.when(F.col("_block") == 0, F.col("y"))).alias("_first_block"),
        F.sum(F.when(F.col("_block") == F.col("_nb") - 1, F.col("y"))).alias("_last_block"),
    )
    z = F.transform("_z", lambda e: e["y"])
    growth = F.when(F.col("n_blocks") < 2, F.lit(0.0)).otherwise(
        (F.col("_last_block") - F.col("_first_block")) / (F.col("n_blocks") - 1))
    return agg.select(
        *keys, "n_train", "last_ds", "L", "b", "mean_y", "slope_u", "slope_v",
        z.alias("z"), "n_blocks", growth.alias("growth"),
        F.aggregate(z, F.lit(0.0), lambda acc, x: acc + x).alias("last_total"),
        F.transform("_a", lambda e: e["y"]).alias("actual"),
    )


def _seasonal(j: Column) -> Column:
    """s_j from the stats row; 0 when fewer than twelve training points."""
    zmean = F.aggregate("z", F.lit(0.0), lambda acc, x: acc + x) / F.size("z")
    return F.when(F.size("z") == PERIOD, F.element_at("z", j) - zmean).otherwise(F.lit(0.0))


def model_expression(model: str, h: Column, rate: float = 0.1, trend_weight: float = 0.5) -> Column:
    """The forecast at step ``h`` of ``model`` from a :func:`series_stats` row."""
    model = resolve_model(model)
    j = ((h - 1) % PERIOD) + 1
    n = F.col("n_train")
    if model == "trend_seasonal":
        return F.col("L") + F.col("b") * h + F.lit(trend_weight) * _seasonal(j)
    if model == "quadratic_seasonal":
        t = n - 1 + h
        u = t - (n - 1) / 2.0
        v = u * u - (n * n - 1) / 12.0
        q = F.col("mean_y") + F.coalesce(F.col("slope_u"), F.lit(0.0)) * u + F.coalesce(F.col("slope_v"), F.lit(0.0)) * v
        return q + _seasonal(j)
    if model == "mean_reversion":
        m = F.col("last_total") / PERIOD
        return m + (F.col("L") - m) * F.pow(F.lit(1.0 - rate), h.cast("double"))
    if model == "yearly_growth":
        total = F.col("last_total")
        share = F.when(F.size("z") == PERIOD, F.try_element_at("z", h) / total).otherwise(F.lit(1.0 / PERIOD))
        return F.when(total != 0, (total + F.col("growth")) * share)
    return F.col("L")


def forecast_from_stats(stats: DataFrame, keys, models, horizon: int = 12, rate: float = 0.1,
                        with_actuals: bool = False) -> DataFrame:
    """(keys, model, h, ds, yhat[, y]) for every key, model and step.

    ``yearly_growth`` gives at most twelve steps (it spreads one year).
    """
    keys = _keys(keys)
    models = [resolve_model(m) for m in models]
    steps = stats.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    h = F.col("h")
    per_model = F.array(*[
        F.struct(F.lit(m).alias("model"), model_expression(m, h, rate).cast("double").alias("yhat"))
        for m in models
    ])
    out = steps.select(*keys, "h", "last_ds", "actual", F.explode(per_model).alias("_m"))
    if "yearly_growth" in models and horizon > PERIOD:
        out = out.where((F.col("_m.model") != "yearly_growth") | (F.col("h") <= PERIOD))
    cols = [*keys, F.col("_m.model").alias("model"), F.col("h").cast("int").alias("h"),
            F.add_months("last_ds", F.col("h")).alias("ds")]
    if with_actuals:
        cols.append(F.try_element_at("actual", F.col("h")).alias("y"))
    cols.append(F.col("_m.yhat").alias("yhat"))
    return out.select(*cols)


def seasonal_pattern(stats: DataFrame, keys) -> DataFrame:
    """(keys, slot 1..12, s): the last twelve training values minus their mean."""
    keys = _keys(keys)
    zmean = F.aggregate("z", F.lit(0.0), lambda acc, x: acc + x) / F.size("z")
    centred = F.transform("z", lambda x: x - zmean)
    return (stats.where(F.size("z") == PERIOD)
            .select(*keys, F.posexplode(centred).alias("_p", "s"))
            .select(*keys, (F.col("_p") + 1).cast("int").alias("slot"), "s"))


def yearly_growth(stats: DataFrame, keys) -> DataFrame:
    """(keys, last_total, growth, n_blocks) of the training part."""
    keys = _keys(keys)
    return stats.select(*keys, "last_total", "growth", F.col("n_blocks").cast("int"))


def future_calendar(last: DataFrame, keys, last_col: str, horizon: int, freq: str) -> DataFrame:
    """(keys, h, ds): the ``horizon`` periods after each key's last period."""
    keys = _keys(keys)
    steps = last.select(*keys, last_col, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    if freq == "month":
        ds = F.add_months(F.trunc(last_col, "month"), F.col("h"))
    elif freq == "day":
        ds = F.date_add(F.col(last_col).cast("date"), F.col("h"))
    else:
        raise ValueError(f"freq must be 'month' or 'day', not {freq!r}")
    return steps.select(*keys, F.col("h").cast("int").alias("h"), ds.alias("ds"))
