"""Monthly backtest on hand-derived series."""

import pytest
from pyspark.sql import functions as F

from wattframe.plans import annual

SCHEMA = "country string, year int, electricity_consumption double, energy_consumption double"


def linear_rows(country="A", years=range(2000, 2007)):
    # y = 120 + 12 * (year - 2000) on 1 January, so the monthly series is 120 + t
    return [(country, y, 120.0 + 12 * (y - 2000), 1.0) for y in years]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by(rows, *keys):
    if len(keys) == 1:
        return {getattr(r, keys[0]): r for r in rows}
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_linear_backtest_matches_hand_values(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows()))
    rows = by(annual.backtest_rows(spark, d).collect(), "model", "h")
    assert len(rows) == 48
    expect = {  # model: (h=1, h=12)
        "trend_seasonal": (178.25, 194.75),
        "quadratic_seasonal": (175.5, 197.5),
        "mean_reversion": (179.45, 176.053362),
        "yearly_growth": (180.621777, 192.378223),
    }
    for m, (h1, h12) in expect.items():
        assert rows[(m, 1)].yhat == pytest.approx(h1, abs=1e-6)
        assert rows[(m, 12)].yhat == pytest.approx(h12, abs=1e-6)
    assert rows[("trend_seasonal", 1)].y == pytest.approx(181.0)
    assert str(rows[("trend_seasonal", 1)].ds) == "2005-02-01"
    assert str(rows[("trend_seasonal", 12)].ds) == "2006-01-01"


def test_linear_errors(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows()))
    errs = by(annual.backtest_errors(spark, d).collect(), "model")
    expect = {"trend_seasonal": (1.5, 2.979167), "quadratic_seasonal": (3.0, 11.916667),
              "mean_reversion": (9.040022, 102.007351), "yearly_growth": (0.206304, 0.056354)}
    for m, (mae, mse) in expect.items():
        assert errs[m].mae == pytest.approx(mae, abs=1e-6)
        assert errs[m].mse == pytest.approx(mse, abs=1e-6)
        assert errs[m].n_steps == 12
    best = annual.best_model_per_country(spark, d).collect()
    assert best[0].best_model == "yearly_growth"


def test_gap_year_and_split_rows_change_nothing(spark, table_dir):
    base = linear_rows()
    gap = [r for r in base if r[1] != 2003]
    split = [r for r in base if r[1] != 2004] + [("A", 2004, 100.0, 1.0), ("A", 2004, 68.0, 1.0)]
    ref = by(annual.backtest_rows(spark, table_dir(annual_consumption=frame(spark, base))).collect(), "model", "h")
    for variant in (gap, split):
        d = table_dir(annual_consumption=frame(spark, variant))
        got = by(annual.backtest_rows(spark, d).collect(), "model", "h")
        for k, r in ref.items():
            assert got[k].yhat == pytest.approx(r.yhat, abs=1e-9)


def test_short_series_gives_no_backtest(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows(years=range(2000, 2006))))
    assert annual.backtest_rows(spark, d).count() == 0
    gate = annual.series_history_gate(spark, d).collect()
    assert gate[0].n_months == 61 and gate[0].passes is False


def test_zero_series_gives_null_yearly_growth(spark, table_dir):
    rows = [("Z", y, 0.0, 0.0) for y in range(2000, 2007)]
    d = table_dir(annual_consumption=frame(spark, rows))
    got = [r for r in annual.backtest_rows(spark, d).collect() if r.model == "yearly_growth"]
    assert len(got) == 12 and all(r.yhat is None for r in got)


def test_upsample_and_patterns(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows()))
    up = annual.monthly_upsample(spark, d).collect()
    assert len(up) == 73
    assert all(r.y == pytest.approx(120.0 + i) for i, r in enumerate(sorted(up, key=lambda r: r.ds)))
    seas = sorted(annual.seasonal_pattern(spark, d).collect(), key=lambda r: r.slot)
    assert [r.s for r in seas] == pytest.approx([-5.5 + i for i in range(12)])
    yg = annual.yearly_growth(spark, d).collect()[0]
    assert yg.last_total == pytest.approx(2094.0) and yg.growth == pytest.approx(144.0)


def test_null_and_case_variant_countries(spark, table_dir):
    rows = linear_rows("A") + linear_rows("a ") + [(None, 2001, 5.0, 1.0), ("A", 2001, None, 1.0)]
    d = table_dir(annual_consumption=frame(spark, rows))
    lst = annual.annual_country_list(spark, d).collect()
    assert sorted((r.country, r.ordinal) for r in lst) == [("A", 1), ("a ", 2)]
    totals = by(annual.annual_totals(spark, d).collect(), "country", "ds")
    assert len(totals) == 14


def test_unknown_model_is_an_error(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows()))
    with pytest.raises(ValueError):
        annual.backtest_rows(spark, d, models=["arima_typo"])
    aliased = annual.backtest_rows(spark, d, models=["LSTM"]).collect()
    assert {r.model for r in aliased} == {"trend_seasonal"}


def test_summary_text(spark, table_dir):
    d = table_dir(annual_consumption=frame(spark, linear_rows()))
    s = by(annual.backtest_summary(spark, d).collect(), "metric")
    assert s["MAE"].ai_forecast == "1.50"
    assert s["MSE"].ai_forecast == "2.98e+00"


def test_reports_take_fitted_models_and_one_country(spark, data_root):
    d = f"{data_root}/sf0.001"
    alone = annual.country_backtest_report(spark, d, country := annual.backtest_stats(spark, d).first()["country"]).collect()
    whole = annual.country_backtest_report(spark, d)
    assert len(alone) == 12 and sorted(alone) == sorted(whole.where(F.col("country") == country).collect())
    steps = {(r.country, f"{r.ds:%Y-%m}"): r for r in annual.forecast_arima(spark, d).collect()}
    rows = whole.collect()
    assert len(rows) == len(steps)
    for r in rows:
        step = steps[r.country, r.month]
        assert abs(r.ai_forecast - step.yhat) < 0.01 and r.used_fallback == step.used_fallback == (r.coefficients is None)
    detail = annual.backtest_detail(spark, d, "ARIMA", country).collect()
    assert [(r.month, r.ai_forecast) for r in detail] == [(r.month, r.ai_forecast) for r in alone]
    assert [r.metric for r in annual.backtest_summary(spark, d, "SARIMA", country).collect()] == ["MSE", "MAE"]
    assert annual.country_backtest_report(spark, d, "Nowhere", "N-BEATS").count() == 0
    with pytest.raises(ValueError):
        annual.country_backtest_report(spark, d, algorithm="Monthly Assumption")


def test_report_derives_the_monthly_series_once(spark, table_dir, monkeypatch):
    d, derived, original = table_dir(annual_consumption=frame(spark, linear_rows())), [], annual.gated_series
    monkeypatch.setattr(annual, "gated_series", lambda *a, **k: derived.append(1) or original(*a, **k))
    assert annual.country_backtest_report(spark, d).count() == 12
    assert len(derived) == 1
