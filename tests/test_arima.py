"""Per-series ARIMA fits: the exact likelihood, its maximum, and forecasts from stored parameters."""

import time

import numpy as np
import pytest

from wattframe.operators import arima


def direct_log_likelihood(w, ar, ma, sigma2):
    """The multivariate normal density of w, with autocovariances from a long moving average."""
    n, long = len(w), 6000
    psi = np.convolve(arima.inverse_series(ar, long), ma)[:long]
    g = sigma2 * np.array([psi[:long - k] @ psi[k:] for k in range(n)])
    cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    return -0.5 * (n * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + w @ np.linalg.solve(cov, w))


@pytest.mark.parametrize("params,sizes", [
    ([0.5, 0.3, 0.4, -0.2], (2, 2, 0, 0, 0)), ([0.7], (1, 0, 0, 0, 0)), ([0.6], (0, 1, 0, 0, 0)),
    ([0.6, 0.3, 0.5, -0.4], (1, 1, 1, 1, 12))])
def test_likelihood_is_that_of_the_multivariate_normal(params, sizes):
    w = np.random.default_rng(0).normal(size=40)
    ar, ma = arima.lag_polynomials(np.array(params), *sizes)
    loglik, sigma2 = arima.log_likelihood(w, ar, ma)
    assert loglik == pytest.approx(direct_log_likelihood(w, ar, ma, sigma2), rel=1e-9)


def test_fit_is_a_maximum():
    y = np.interp(np.arange(300) / 12, np.arange(26), np.cumsum(np.random.default_rng(2).normal(5, 3, 26)))
    params, _, loglik, n = arima.fit(y)
    w = np.diff(y)
    rng = np.random.default_rng(0)
    for _ in range(200):
        ar, ma = arima.lag_polynomials(params * (1 + rng.uniform(-0.01, 0.01, 4)), 2, 2, 0, 0, 0)
        if all(np.abs(np.roots(p[::-1])).min() > 1 for p in (ar, ma)):
            assert arima.log_likelihood(w, ar, ma)[0] <= loglik + 0.01
    assert n == 299 and loglik >= arima.log_likelihood(w, np.ones(1), np.ones(1))[0]


def test_recovers_seasonal_coefficients():
    rng = np.random.default_rng(1)
    ar, ma = arima.lag_polynomials(np.array([0.6, 0.5]), 1, 0, 1, 0, 12)
    w = np.convolve(arima.inverse_series(ar, 900), rng.normal(size=900))[:900]
    params, sigma2, _, _ = arima.fit(np.cumsum(w), (1, 1, 0), (1, 0, 0, 12))
    assert params == pytest.approx([0.6, 0.5], abs=0.08) and sigma2 == pytest.approx(1, abs=0.15)


def test_order_010_is_last_value():
    y = np.cumsum(np.random.default_rng(0).normal(size=80)) + 100
    fut, fallback = arima.forecast(y, arima.fit(y, (0, 1, 0))[0], (0, 1, 0))
    assert not fallback and fut == pytest.approx(np.repeat(y[-1], 12))


def test_integration_inverts_differencing():
    y = np.arange(40, dtype=float) ** 1.5
    for d, D in [(1, 0), (1, 1), (0, 1)]:
        w = arima.difference(np.r_[y, y[-1] + 3.0, y[-1] + 7.0], d, D, 12)
        fut = arima.integrate(y, w[-2:], d, D, 12)
        assert fut == pytest.approx([y[-1] + 3.0, y[-1] + 7.0])


@pytest.mark.parametrize("y", [np.array([1.0, 2.0, 3.0]), np.arange(100) * 0.1, np.repeat(7.0, 90)])
def test_no_maximum_gives_the_last_value(y):
    params, sigma2, loglik, n = arima.fit(y)
    assert params is None and sigma2 is None and loglik is None and n == len(y) - 1
    fut, fallback = arima.forecast(y, params, horizon=4)
    assert fallback and list(fut) == [y[-1]] * 4


def test_many_series_equal_each_alone(spark):
    rng = np.random.default_rng(3)
    rows = [(c, f"{2000 + i // 12}-{i % 12 + 1:02d}-01", float(v))
            for c in "AB" for i, v in enumerate(np.cumsum(rng.normal(size=90)) + 50)]
    rows += [("flat", f"{2000 + i // 12}-{i % 12 + 1:02d}-01", 4.0) for i in range(90)]
    df = spark.createDataFrame(rows, "country string, ds string, y double").selectExpr("country", "to_date(ds) ds", "y")
    fitted = arima.fit_grouped(df, ["country"])
    got = {(r.country, r.h): r.yhat for r in arima.forecast_grouped(df, fitted, ["country"]).collect()}
    y = np.array([r[2] for r in rows if r[0] == "B"])
    assert [got["B", h] for h in range(1, 13)] == pytest.approx(list(arima.forecast(y, arima.fit(y)[0])[0]))
    assert {got["flat", h] for h in range(1, 13)} == {4.0}


def test_many_series_take_little_longer_than_one():
    y = np.cumsum(np.random.default_rng(6).normal(size=240)) + 20
    arima.fit_many([y])
    begin = time.process_time()
    arima.fit_many([y])
    one = time.process_time() - begin
    begin = time.process_time()
    arima.fit_many([y * (1 + i / 100) for i in range(100)])
    assert time.process_time() - begin < 30 * one


def test_series_forecast_together_equal_each_alone():
    rng = np.random.default_rng(7)
    series = [np.cumsum(rng.normal(size=n)) + 20 for n in (70, 61, 130)]
    params = [np.array([0.5, 0.2, 0.3, 0.1]), None, np.array([0.1, 0.6, -0.4, 0.2])]
    for y, x, (path, fallback) in zip(series, params, arima.forecast_many(series, params)):
        alone = arima.forecast(y, x)
        assert path == pytest.approx(alone[0]) and fallback == alone[1] == (x is None)


def test_series_fitted_together_equal_each_alone():
    rng = np.random.default_rng(5)
    series = [np.cumsum(rng.normal(size=n)) + 20 for n in (70, 130, 61, 200)] + [np.arange(90) * 0.5]
    for model in (((2, 1, 2), arima.NO_SEASON), ((1, 1, 1), (1, 1, 1, 12))):
        for y, (params, sigma2, loglik, n) in zip(series, arima.fit_many(series, *model)):
            alone = arima.fit(y, *model)
            assert n == alone[3] and (params is None) == (alone[0] is None)
            if params is not None:
                assert loglik == pytest.approx(alone[2], abs=1e-3) and sigma2 == pytest.approx(alone[1], rel=1e-3)


def test_takes_the_higher_of_two_maxima():
    """Straight lines between yearly values: slow and alternating coefficients each give a maximum."""
    years = np.cumsum(np.random.default_rng(8).normal(5, 3, 30))
    y = np.interp(np.arange(340) / 12, np.arange(30), years)
    w = np.diff(y)
    best = arima.fit(y)[2]
    for start in ([1.8, -0.85, -0.9, 0.04], [0.01, 0.8, 0.995, -0.003]):
        assert best >= arima.log_likelihood(w, *arima.lag_polynomials(np.array(start), 2, 2, 0, 0, 0))[0]


def test_division_undoes_multiplication():
    poly = np.array([[1.0, 1.0, 1.0], [0.5, -0.4, 0.9], [0.2, 0.1, 0.3]])
    x = np.random.default_rng(9).normal(size=(40, 2, 3))
    out = x.copy()
    arima._divide(out, poly)
    back = np.empty_like(x)
    for kind in range(2):
        arima._multiply(out[:, kind], poly, back[:, kind])
    assert back == pytest.approx(x)


@pytest.mark.parametrize("p,q", [(0, 2), (1, 3), (3, 1)])
def test_likelihood_with_unequal_orders(p, q):
    w = np.random.default_rng(4).normal(size=30)
    ar, ma = arima.lag_polynomials(np.array([0.4, -0.2, 0.1][:p] + [0.5, 0.2, 0.1][:q]), p, q, 0, 0, 0)
    loglik, sigma2 = arima.log_likelihood(w, ar, ma)
    assert loglik == pytest.approx(direct_log_likelihood(w, ar, ma, sigma2), rel=1e-9)
