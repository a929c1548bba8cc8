"""Monthly backtests of annual consumption, for every country at once.

Pipeline: resolve columns -> drop incomplete rows -> sum rows per country and
year -> upsample to a dense month-start series by linear interpolation ->
gate on history length -> hold out the last twelve months -> closed-form
forecasts -> pair with actuals -> errors and reports.

Physical shape: the panel is reduced to one row per country and year with a
partial/final aggregate; from there on the data is tiny per key.  The monthly
series is one ``explode`` per observed year, positions come from calendar
arithmetic, and every model input is one grouped aggregate per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.scalars import round_half_even
from wattframe.operators import arima
from wattframe.operators import evaluate as ev
from wattframe.operators import forecast as fc
from wattframe.operators import timeseries as ts
from wattframe.operators.basic import filter_key
from wattframe.operators.ranking import dense_codes
from wattframe.session import materialize, output_root, table_path
from wattframe.sources import model_store
from wattframe.sources.annual import annual_panel
from wattframe.sources.tables import folder_tag, read_table, write_result

KEYS = ["country"]
HORIZON = 12
MIN_HISTORY = 72
# The four closed-form models of the backtest: the two trend models shown in the
# menu as "LSTM" and "N-BEATS", and the monthly and yearly assumption baselines.
BACKTEST_MODELS = ("trend_seasonal", "quadratic_seasonal", "mean_reversion", "yearly_growth")
STANDALONE_MIN_HISTORY = 24
ARIMA = (2, 1, 2)
FITTED_MODELS = {"ARIMA": (ARIMA, arima.NO_SEASON), "SARIMA": ((1, 1, 1), (1, 1, 1, 12))}
MENU = ("ARIMA", "SARIMA", "LSTM", "N-BEATS")
REPORT_COLUMNS = ("ai_forecast", "monthly_assumption", "yearly_assumption")


def annual_totals_frame(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """One row per country and year; with ``country``, of that one only (the scan filters by it)."""
    panel = annual_panel(read_table(spark, data_dir, "annual_consumption"))
    if country is not None:
        panel = filter_key(panel, "country", country)
    return ts.annual_totals(panel, "country", "year", "value")


def monthly_series(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """(country, ds, y, is_observed, pos, n): dense month-start series per country."""
    return ts.upsample_monthly_linear(annual_totals_frame(spark, data_dir, country), KEYS)


def gated_series(spark: SparkSession, data_dir: str, min_history: int = MIN_HISTORY,
                 country: str | None = None) -> DataFrame:
    return ts.history_gate(monthly_series(spark, data_dir, country), KEYS, min_history)


def backtest_stats(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                   min_history: int = MIN_HISTORY, country: str | None = None) -> DataFrame:
    """Model inputs of every gated country's training part, plus its held-out actuals."""
    series = gated_series(spark, data_dir, min_history, country)
    return fc.series_stats(series, KEYS, n_train=F.col("n") - horizon, horizon=horizon)


def backtest_rows(spark: SparkSession, data_dir: str, models=BACKTEST_MODELS,
                  horizon: int = HORIZON, min_history: int = MIN_HISTORY) -> DataFrame:
    """(country, model, h, ds, y, yhat), lazily."""
    stats = backtest_stats(spark, data_dir, horizon, min_history)
    return fc.forecast_from_stats(stats, KEYS, models, horizon, with_actuals=True)


# ---------------------------------------------------------------- queries


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual consumption per country and year: y summed over rows, n_rows counted."""
    return annual_totals_frame(spark, data_dir).select(
        "country", "ds", "y", F.col("n_rows").cast("long"))


def annual_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries with a usable value, with their 1-based sorted position."""
    raw = read_table(spark, data_dir, "annual_consumption")
    panel = annual_panel(raw).where(F.col("country").isNotNull() & F.col("value").isNotNull())
    codes = dense_codes(panel, "country", null_code=False)
    return codes.select("country", (F.col("code") + 1).cast("int").alias("ordinal"))


def monthly_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense month-start series by linear interpolation between observed years."""
    return monthly_series(spark, data_dir).select("country", "ds", "y", "is_observed")


def series_history_gate(spark: SparkSession, data_dir: str, min_history: int = MIN_HISTORY) -> DataFrame:
    """Months per country and whether the series is long enough to backtest."""
    totals = annual_totals_frame(spark, data_dir)
    per_key = totals.groupBy("country").agg(
        (F.months_between(F.max("ds"), F.min("ds")).cast("int") + 1).alias("n_months"))
    return per_key.withColumn("passes", F.col("n_months") >= min_history)


def holdout_split(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                  min_history: int = MIN_HISTORY) -> DataFrame:
    """Last ``horizon`` months of every gated series are 'test', earlier months 'train'."""
    split = ts.holdout_split(gated_series(spark, data_dir, min_history), horizon)
    return split.select("country", "ds", "y", F.col("pos").cast("int"), "split")


def series_tail(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Latest ``n`` months of every monthly series (all if shorter)."""
    return ts.series_tail(monthly_series(spark, data_dir), n).select("country", "ds", "y", "back")


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last twelve training values of each gated series minus their mean."""
    return fc.seasonal_pattern(backtest_stats(spark, data_dir), KEYS)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last twelve-month total and mean growth of 12-month blocks per training series."""
    return fc.yearly_growth(backtest_stats(spark, data_dir), KEYS)


def _standalone(spark: SparkSession, data_dir: str, model: str, horizon: int = HORIZON) -> DataFrame:
    series = ts.history_gate(monthly_series(spark, data_dir), KEYS, STANDALONE_MIN_HISTORY)
    stats = fc.series_stats(series, KEYS, horizon=horizon)
    return fc.forecast_from_stats(stats, KEYS, [model], horizon).select("country", "h", "ds", "yhat")


def forecast_trend_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value + slope * h + half the seasonal pattern, 12 months past each series."""
    return _standalone(spark, data_dir, "trend_seasonal")


def forecast_quadratic_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic trend plus the seasonal pattern, 12 months ahead."""
    return _standalone(spark, data_dir, "quadratic_seasonal")


def forecast_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step closes 10% of the gap between the last value and the 12-month mean."""
    return _standalone(spark, data_dir, "mean_reversion")


def forecast_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last year's total plus mean yearly growth, spread by last year's monthly shares."""
    return _standalone(spark, data_dir, "yearly_growth")


def forecast_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the last value for 12 months."""
    return _standalone(spark, data_dir, "last_value")


def annual_backtest(spark: SparkSession, data_dir: str, models=BACKTEST_MODELS) -> DataFrame:
    """Forecast every gated country's last 12 months with each model; pair with actuals.

    The aligned rows are written as a table partitioned by model.
    """
    rows = backtest_rows(spark, data_dir, models)
    return write_result(rows, data_dir, "annual_backtest", partition_by=["model"])


def backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and MAE per country and model over steps with a forecast."""
    return ev.forecast_errors(backtest_rows(spark, data_dir), KEYS)


def best_model_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-MAE model per country (ties to the first name) and the runner-up MAE."""
    return ev.best_model(backtest_errors(spark, data_dir), KEYS)


def report_rows(spark: SparkSession, data_dir: str, algorithm: str, country: str | None = None) -> DataFrame:
    """Held-out months with the forecasts of a chosen model and of both baselines, of every country or one.

    Columns: country, h, month, actual, ai_forecast, monthly_assumption, yearly_assumption, coefficients
    (of a fitted model) and used_fallback.  Closed-form models are column expressions over each
    country's model inputs, so the wide layout needs no pivot; ARIMA and SARIMA are joined by step.
    """
    order = FITTED_MODELS.get(algorithm.upper())
    closed = None if order else fc.resolve_model(algorithm)
    h = F.col("h")
    series = gated_series(spark, data_dir, country=country)
    if order:  # read by the fit, the forecast and the baselines
        series = materialize(series, "monthly_series")
    stats = fc.series_stats(series, KEYS, n_train=F.col("n") - HORIZON, horizon=HORIZON)
    steps = stats.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    rows = steps.select(
        "country", "h", F.date_format(F.add_months("last_ds", h), "yyyy-MM").alias("month"),
        F.try_element_at("actual", h).alias("actual"),
        *([fc.model_expression(closed, h).alias("ai_forecast")] if closed else []),
        fc.model_expression("mean_reversion", h).alias("monthly_assumption"),
        fc.model_expression("yearly_growth", h).alias("yearly_assumption"))
    if closed:
        return rows.withColumn("coefficients", F.lit(None).cast("array<double>")).withColumn("used_fallback", F.lit(False))
    train = training_months(series)
    fitted = fitted_models(spark, data_dir, *order, country=country, train=train)
    found = arima.forecast_grouped(train, fitted, KEYS, *order)
    found = found.select("country", "h", F.col("yhat").alias("ai_forecast"), "used_fallback")
    return rows.join(found, ["country", "h"]).join(fitted.select("country", F.col("params").alias("coefficients")), "country")


def backtest_detail(spark: SparkSession, data_dir: str, ai_model: str = "trend_seasonal",
                    country: str | None = None) -> DataFrame:
    """Wide monthly report per country: actual, chosen model and both baselines, 2 decimals."""
    rows = report_rows(spark, data_dir, ai_model, country)
    return rows.select("country", "month", *[round_half_even(c, 2).alias(c) for c in ("actual", *REPORT_COLUMNS)])


def report_errors(rows: DataFrame) -> DataFrame:
    """Per country, ``<column>_mse`` and ``<column>_mae`` of the three forecasts of :func:`report_rows`."""
    off = {c: F.col(c) - F.col("actual") for c in REPORT_COLUMNS}
    return rows.groupBy("country").agg(*[F.avg(e * e).alias(f"{c}_mse") for c, e in off.items()],
                                       *[F.avg(F.abs(e)).alias(f"{c}_mae") for c, e in off.items()])


def backtest_summary(spark: SparkSession, data_dir: str, ai_model: str = "trend_seasonal",
                     country: str | None = None) -> DataFrame:
    """MSE and MAE rows per country as report text, one column per model."""
    errors = report_errors(report_rows(spark, data_dir, ai_model, country))
    texts = [F.struct(F.lit(name).alias("metric"), *[text(F.col(f"{c}_{name.lower()}")).alias(c) for c in REPORT_COLUMNS])
             for name, text in (("MSE", ev.scientific_text), ("MAE", ev.fixed_text))]
    return errors.select("country", F.explode(F.array(*texts)).alias("r")).select("country", "r.*")


def country_backtest_report(spark: SparkSession, data_dir: str, country: str | None = None,
                            algorithm: str = "ARIMA") -> DataFrame:
    """Backtest report of one country, or all, with the model chosen from the menu; 2 decimals.

    The errors of the three forecasts are written as a table, ``country_backtest_errors``.  A country
    that is unknown or too short gives no rows.
    """
    if algorithm not in MENU:
        raise ValueError(f"unknown algorithm {algorithm!r}; known: {MENU}")
    rows = materialize(report_rows(spark, data_dir, algorithm, country), "backtest_report")
    write_result(report_errors(rows), data_dir, "country_backtest_errors")
    return rows.select("country", "month", *[round_half_even(c, 2).alias(c) for c in ("actual", *REPORT_COLUMNS)],
                       "coefficients", "used_fallback")


def forecast_cost_difference(spark: SparkSession, data_dir: str, tariff: float = 0.1) -> DataFrame:
    """Cost of actual and forecast at a flat tariff and their signed difference."""
    priced = ev.cost_difference(backtest_rows(spark, data_dir), tariff)
    return priced.select("country", "model", "ds", "cost_actual", "cost_forecast", "diff")


def backtest_comparison_series(spark: SparkSession, data_dir: str, history: int = 24) -> DataFrame:
    """Chart data: recent training history, held-out actuals and each model's forecasts."""
    split = ts.holdout_split(gated_series(spark, data_dir), HORIZON)
    recent = split.where((F.col("split") == "train") & (F.col("pos") >= F.col("n") - HORIZON - history))
    hist = recent.select("country", F.lit("history").alias("series"), "ds", F.col("y").alias("value"))
    actual = split.where(F.col("split") == "test").select(
        "country", F.lit("actual").alias("series"), "ds", F.col("y").alias("value"))
    fcst = backtest_rows(spark, data_dir).select(
        "country", F.col("model").alias("series"), "ds", F.col("yhat").alias("value"))
    return hist.unionByName(actual).unionByName(fcst)


# ---------------------------------------------------------------- fitted models


def training_months(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(country, ds, y) of monthly series before their held-out months."""
    return ts.holdout_split(series, horizon).where(F.col("split") == "train").select("country", "ds", "y")


def training_part(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                  min_history: int = MIN_HISTORY, country: str | None = None) -> DataFrame:
    return training_months(gated_series(spark, data_dir, min_history, country), horizon)


def fitted_models(spark: SparkSession, data_dir: str, order=ARIMA, seasonal=arima.NO_SEASON,
                  country: str | None = None, train: DataFrame | None = None) -> DataFrame:
    """Stored (or freshly fitted) ARIMA parameters, one row per gated country, or of one country.

    ``train`` is the :func:`training_part` of the same countries, if it is there already.
    """
    tag = "_".join(str(i) for i in (*order, *seasonal))
    data = model_store.data_fingerprint(spark, table_path(data_dir, "annual_consumption"))

    def fit():
        months = training_part(spark, data_dir, country=country) if train is None else train
        return {"parameters": arima.fit_grouped(months, KEYS, order, seasonal)}

    path = f"{output_root(spark)}/models/arima-{tag}-{data}"
    if country is not None:
        if model_store.exists(spark, path):
            return filter_key(model_store.load(spark, path, ["parameters"])["parameters"], "country", country)
        path += f"-{folder_tag(country)}"
    return model_store.load_or_fit(spark, path, ["parameters"], fit)["parameters"]


def arima_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood parameters of every gated country's ARIMA(2,1,2), kept for later forecasts.

    Parameters and likelihood are null where a series changes by the same amount every month, as
    then no maximum exists.
    """
    names = ["ar1", "ar2", "ma1", "ma2"]
    return fitted_models(spark, data_dir).select(
        "country", *[F.col("params")[i].alias(n) for i, n in enumerate(names)], "sigma2", "loglik", "n_obs")


def forecast_arima(spark: SparkSession, data_dir: str, order=ARIMA) -> DataFrame:
    """ARIMA(2,1,2) without drift of every gated training series; 12 months ahead."""
    return arima.forecast_grouped(training_part(spark, data_dir), fitted_models(spark, data_dir, order), KEYS,
                                  order, model="arima")


def forecast_sarima(spark: SparkSession, data_dir: str, order=(1, 1, 1), seasonal=(1, 1, 1, 12)) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,12) of every gated training series; 12 months ahead."""
    return arima.forecast_grouped(training_part(spark, data_dir), fitted_models(spark, data_dir, order, seasonal),
                                  KEYS, order, seasonal, model="sarima")


def annual_backtest_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with ARIMA (last value where a fit fails): errors per country and the fallback flag."""
    fcst = forecast_arima(spark, data_dir)
    test = ts.holdout_split(gated_series(spark, data_dir), HORIZON).where(F.col("split") == "test")
    test = test.select("country", (F.col("pos") - F.col("n") + HORIZON + 1).cast("int").alias("h"), "y")
    # The flag is the same in all steps of a country, so it can be a key of the one aggregate.
    errors = ev.forecast_errors(ev.align_forecasts(test, fcst, KEYS), [*KEYS, "used_fallback"])
    return errors.select(*[c for c in errors.columns if c != "used_fallback"], "used_fallback")


# ---------------------------------------------------------------- planning


def consumption_outlook(spark: SparkSession, data_dir: str, tariff: float = 0.1) -> DataFrame:
    """The next twelve months of every country by the model that won its backtest, priced at a flat tariff.

    The winner is trained again on the whole series, held-out months included.
    """
    best = best_model_per_country(spark, data_dir).select("country", F.col("best_model").alias("model"))
    stats = fc.series_stats(gated_series(spark, data_dir), KEYS, horizon=HORIZON)
    steps = stats.join(best, "country").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    yhat = F.coalesce(*[F.when(F.col("model") == m, fc.model_expression(m, F.col("h"))) for m in BACKTEST_MODELS])
    return steps.select("country", "model", "h", F.add_months("last_ds", F.col("h")).alias("ds"),
                        yhat.alias("yhat")).withColumn("cost", F.lit(tariff) * F.col("yhat"))
