"""(Seasonal) ARIMA by exact maximum likelihood, many series at once.

Each series is one row with an array of its months (a row is small however many raw rows fed it), and
a task fits hundreds of them in the same array operations.  Fitting and forecasting are separate jobs:
``fit_grouped`` returns one row of parameters per series, which can be stored, and ``forecast_grouped``
forecasts from such rows.

The likelihood is that of the whole differenced series w under a stationary model.  With pre-sample
values set to zero the innovations are e0; the true pre-sample values add H c to them, where c (one
value per lag) is normal with a covariance known from the coefficients.  Determinant and squares then
need only matrices as wide as the longest lag.  The search runs over partial autocorrelations, which
keeps every candidate stationary and invertible.

Arrays have time or lag first and series last.  Series end together: shorter ones have zeros before them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import wattframe.operators.arima as _self

NO_SEASON = (0, 0, 0, 0)
TOGETHER = 1024  # series fitted at once
COLUMNS = 1024  # candidates whose likelihoods are computed at once, so that their arrays stay in cache
STEP = 1e-6  # of finite differences
FARTHEST = 0.7  # longest move of a search value in one step


def lag_polynomials(params: np.ndarray, p: int, q: int, P: int, Q: int, s: int):
    """AR and MA lag polynomials (1 - sum phi B^i) and (1 + sum theta B^i), seasonal parts multiplied in."""
    phi, theta = params[:p], params[p:p + q]
    sphi, stheta = params[p + q:p + q + P], params[p + q + P:p + q + P + Q]

    def product(short: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
        out = np.zeros((len(short) + len(seasonal) * s + 1, *params.shape[1:]))
        out[0] = 1.0
        out[1:len(short) + 1] = short
        for k, c in enumerate(seasonal, 1):
            out[k * s] += c
            out[k * s + 1:k * s + len(short) + 1] += c * short
        return out

    return product(-phi, -sphi), product(theta, stheta)


class Room:
    """Arrays whose memory is used again: fresh pages for each candidate cost more than the arithmetic on them."""

    def __init__(self):
        self.kept: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """An array with any content, valid until the next call with this name."""
        size = math.prod(shape)
        if name not in self.kept or len(self.kept[name]) < size:
            self.kept[name] = np.empty(size)
        return self.kept[name][:size].reshape(shape)


def _multiply(x: np.ndarray, poly: np.ndarray, out: np.ndarray, part: np.ndarray | None = None) -> None:
    """``out`` = poly(B) x.  ``part``, if given, is overwritten."""
    out[:] = x
    part = np.empty_like(x) if part is None else part
    for j in range(1, min(len(poly), len(x))):
        if poly[j].any():
            out[j:] += np.multiply(poly[j], x[:-j], part[j:])


def _divide(x: np.ndarray, poly: np.ndarray) -> None:
    """x becomes x / poly(B), in place; only nonzero lags recurse.  ``x`` is contiguous."""
    # Flat rows and coefficients: most of the time of a step is what NumPy needs for odd shapes.
    rows = list(x.reshape(len(x), -1))
    lags = [(j, np.broadcast_to(poly[j], x.shape[1:]).ravel()) for j in range(1, len(poly)) if poly[j].any()]
    part = np.empty_like(rows[0])
    multiply, subtract = np.multiply, np.subtract
    for t in range(1, len(rows)):
        row = rows[t]
        for j, c in lags:
            if j <= t:
                multiply(c, rows[t - j], part)
                subtract(row, part, row)


def inverse_series(poly: np.ndarray, n: int) -> np.ndarray:
    """First ``n`` coefficients of 1 / poly(B)."""
    out = np.zeros((n, *poly.shape[1:]))
    out[0] = 1.0
    _divide(out, poly)
    return out


def presample_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Covariances (unit innovations) of what values before the sample add to the first m equations, series first."""
    p, q, many = len(ar) - 1, len(ma) - 1, ar.shape[1]
    m = max(p, q)
    psi = np.empty((m + 1, many))  # weights of w on past innovations
    _multiply(inverse_series(ar, m + 1), ma, psi)
    # Autocovariances g_0..g_p solve sum_i ar_i g_|k-i| = sum_j ma_j psi_(j-k).
    A, b = np.zeros((many, p + 1, p + 1)), np.zeros((many, p + 1, 1))
    k = np.arange(p + 1)
    for i in range(p + 1):
        if ar[i].any():
            A[:, k, abs(k - i)] += ar[i][:, None]
    for j in range(q + 1):
        if ma[j].any():
            b[:, :j + 1, 0] += (ma[j] * psi[j::-1])[:p + 1].T
    g = np.linalg.solve(A, b)[:, :, 0]
    # Pre-sample values are w_0, w_-1, .. (p of them), then e_0, e_-1, .. (q of them).
    i, j, after = np.arange(p), np.arange(q), np.arange(1, m + 1)[:, None]
    lags = np.zeros((2, many, 2 * m + 1))
    lags[0, :, :p + 1], lags[1, :, :q + 1] = -ar.T, ma.T
    on_w, on_e = lags[0][:, after + i], lags[1][:, after + j]
    back = j - i[:, None]
    between = np.where(back >= 0, psi.T[:, np.maximum(back, 0)], 0.0)
    mixed = on_w @ between @ on_e.transpose(0, 2, 1)
    return (on_w @ g[:, np.abs(i - i[:, None])] @ on_w.transpose(0, 2, 1) + mixed + mixed.transpose(0, 2, 1)
            + on_e @ on_e.transpose(0, 2, 1))


def innovations(w: np.ndarray, first: np.ndarray, ar: np.ndarray, ma: np.ndarray, room: Room | None = None):
    """(function for the expected innovations given all of w, their generalised sum of squares, log determinant) of many series.

    ``first`` is 1 at the first value of each series and 0 elsewhere.  With ``room``, the function is
    valid until the next call.
    """
    (n, many), m, room = w.shape, max(len(ar), len(ma)) - 1, room or Room()
    both = room("both", n, 2, many)
    _multiply(w, ar, both[:, 0], room("part", n, many))
    both[:, 1] = first
    _divide(both, ma)
    e0, inv = both[:, 0], both[:, 1]
    squares = np.einsum("tc,tc->c", e0, e0)
    if m == 0:
        return lambda: e0, squares, np.zeros(many)
    # Column j of H is inv, j steps later.
    HH, He = np.zeros((many, m, m)), np.zeros((many, m, 1))
    for j in range(min(m, n)):
        HH[:, 0, j] = HH[:, j, 0] = np.einsum("tc,tc->c", inv[j:], inv[:n - j])
        He[:, j, 0] = np.einsum("tc,tc->c", e0[j:], inv[:n - j])
    end = np.zeros((many, m))
    end[:, :min(m, n)] = inv[::-1][:m].T
    for i in range(m - 1):
        HH[:, i + 1, 1:] = HH[:, i, :-1] - end[:, i, None] * end[:, :-1]
    G = presample_covariance(ar, ma)
    K = np.eye(m) + G @ HH
    c = np.linalg.solve(K, G @ He)
    sign, logdet = np.linalg.slogdet(K)

    def expected() -> np.ndarray:
        e = e0.copy()
        for j in range(min(m, n)):
            e[j:] -= c[:, j, 0] * inv[:n - j]
        return e

    return expected, squares - np.einsum("cjk,cjk->c", He, c), np.where(sign > 0, logdet, np.inf)


def log_likelihoods(w: np.ndarray, first: np.ndarray, ar: np.ndarray, ma: np.ndarray,
                    room: Room | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Exact Gaussian log-likelihood of each series at its best innovation variance, and that variance."""
    n = len(w) - np.arange(len(w)) @ first
    _, squares, logdet = innovations(w, first, ar, ma, room)
    loglik = -0.5 * (n * (np.log(2 * np.pi * squares / n) + 1) + logdet)
    return np.where(np.isfinite(loglik), loglik, -np.inf), squares / n


def log_likelihood(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[float, float]:
    """:func:`log_likelihoods` of one series."""
    loglik, sigma2 = log_likelihoods(*_stacked([w]), ar[:, None], ma[:, None])
    return float(loglik[0]), float(sigma2[0])


def _stacked(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Series that end together, and 1 at the first value of each."""
    n = max(map(len, series))
    out, first = np.zeros((n, len(series))), np.zeros((n, len(series)))
    for b, x in enumerate(series):
        out[n - len(x):, b] = x
        first[n - len(x), b] = 1.0
    return out, first


def from_partial(r: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary autoregression from its partial autocorrelations (Durbin-Levinson)."""
    phi = r[:0]
    for x in r:
        phi = np.concatenate([phi - x * phi[::-1], x[None]])
    return phi


def _coefficients(x: np.ndarray, sizes: tuple[int, int, int, int]) -> np.ndarray:
    """Search values to (phi, theta, seasonal phi, seasonal theta).

    The sine gives all values about the same uncertainty, and a maximum on the bounds a finite place.
    """
    out, at = [], 0
    for size, sign in zip(sizes, (1, -1, 1, -1)):
        # Kept a hair inside the bounds, so that rounding leaves the roots on the allowed side.
        out.append(sign * from_partial((1 - 1e-7) * np.sin(x[at:at + size])))
        at += size
    return np.concatenate(out)


def _starts(sizes: tuple[int, int, int, int]) -> list[np.ndarray]:
    """Where searches begin: a slowly changing series, and one that alternates or is nearly white noise."""
    p, q = sizes[:2]
    slow, other = np.zeros(sum(sizes)), np.full(sum(sizes), 0.05)
    slow[:1] = 1.1
    if p > 1 and q:
        other[:2], other[p] = (0.3, 1.1), -1.2
    return [slow, other]


def minimise(cost: Callable[[np.ndarray, np.ndarray], np.ndarray], x: np.ndarray, scale: np.ndarray,
             steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Quasi-Newton (BFGS) search of many problems at once: places and values of their minima.

    ``cost`` takes places, one a column, and the problem of each; ``scale`` is about the curvature of
    each problem.  Problems leave the search as soon as they gain no more.
    """
    k, many = x.shape
    x, value = x.copy(), cost(x, np.arange(many))
    inverse = np.eye(k) / scale[:, None, None]
    slope, move, idle = np.zeros((many, k)), np.zeros((many, k)), np.zeros(many, int)
    live = np.flatnonzero(np.isfinite(value))
    for _ in range(steps):
        if not len(live):
            break
        near = x[:, live][:, None, :] + STEP * np.eye(k)[:, :, None]
        new = ((cost(near.reshape(k, -1), np.tile(live, k)).reshape(k, -1) - value[live]) / STEP).T
        new = np.where(np.isfinite(new), new, 0.0)
        s, y = move[live], new - slope[live]
        curved = np.einsum("bi,bi->b", s, y)
        known = curved > 1e-10
        r = (1 / np.where(known, curved, 1.0))[:, None, None]
        V = np.eye(k) - r * s[:, :, None] * y[:, None, :]
        better = V @ inverse[live] @ V.transpose(0, 2, 1) + r * s[:, :, None] * s[:, None, :]
        H = np.where(known[:, None, None], better, np.eye(k) / scale[live][:, None, None])
        inverse[live], slope[live] = H, new
        way = -(H @ new[:, :, None])[:, :, 0]
        way *= np.minimum(1.0, FARTHEST / np.maximum(np.abs(way).max(axis=1), 1e-300))[:, None]
        promise = -np.einsum("bi,bi->b", way, new)
        length, gain, todo = np.ones(len(live)), np.zeros(len(live)), np.arange(len(live))
        while len(todo):
            rows = live[todo]
            tried = x[:, rows] + (length[todo][:, None] * way[todo]).T
            found = cost(tried, rows)
            good = found < value[rows] - 1e-4 * length[todo] * promise[todo]
            gain[todo[good]] = (value[rows] - found)[good]
            x[:, rows[good]], value[rows[good]] = tried[:, good], found[good]
            todo = todo[~good & (length[todo] * promise[todo] > 1e-7)]
            length[todo] /= 4
        move[live] = np.where(gain[:, None] > 0, length[:, None] * way, 0.0)
        idle[live] = np.where(gain < 1e-6, idle[live] + 1, 0)
        live = live[idle[live] < 2]
    return x, value


def difference(y: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    w = y.copy()
    for _ in range(d):
        w = np.diff(w)
    for _ in range(D):
        w = w[s:] - w[:-s]
    return w


def integrate(y: np.ndarray, w_future: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    """Undo the differencing for forecasts of the differenced series."""
    levels = [y.copy()]
    for _ in range(d):
        levels.append(np.diff(levels[-1], axis=0))
    for _ in range(D):
        levels.append(levels[-1][s:] - levels[-1][:-s])
    fut = w_future
    ops = ["d"] * d + ["D"] * D
    for k in reversed(range(len(ops))):
        hist = levels[k]
        ext = list(hist)
        for x in fut:
            ext.append(x + (ext[-1] if ops[k] == "d" else ext[-s]))
        fut = np.array(ext[len(hist):])
    return fut


def fit_many(series: list[np.ndarray], order=(2, 1, 2), seasonal=NO_SEASON) -> list[tuple]:
    """(coefficients, sigma2, log-likelihood, number of differences) of every series.

    The first three are None where no maximum exists: fewer differences than coefficients, missing
    values, or differences that are all equal but for rounding.
    """
    (p, d, q), (P, D, Q, s) = order, seasonal
    sizes, k = (p, q, P, Q), p + q + P + Q
    changes = [difference(np.asarray(y, dtype=float), d, D, s) for y in series]
    out = [(None, None, None, len(w)) for w in changes]
    usable = [i for i, (y, w) in enumerate(zip(series, changes))
              if len(w) > k and np.all(np.isfinite(w)) and np.ptp(w) > 1e-10 * np.abs(y).max()]
    usable.sort(key=lambda i: len(changes[i]))  # series of about one length together
    for at in range(0, len(usable), TOGETHER):
        chosen = usable[at:at + TOGETHER]
        n = np.array([len(changes[i]) for i in chosen])
        scale = np.array([np.sqrt(np.mean(changes[i] ** 2)) for i in chosen])
        w, first = _stacked([changes[i] / c for i, c in zip(chosen, scale)])

        room = Room()

        def likelihoods(x: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begin = len(w) - n[rows].max()
            own = [np.take(a[begin:], rows, axis=1, out=room(name, len(w) - begin, len(rows)), mode="clip")
                   for name, a in (("w", w), ("first", first))]
            return log_likelihoods(*own, *lag_polynomials(_coefficients(x, sizes), p, q, P, Q, s), room)

        def cost(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return -np.concatenate([likelihoods(x[:, c:c + COLUMNS], rows[c:c + COLUMNS])[0] for c in range(0, len(rows), COLUMNS)])

        best = np.zeros((k, len(chosen)))
        with np.errstate(all="ignore"):
            if k:
                least = cost(best, np.arange(len(chosen)))  # white noise
                # Searches from all starts at once: what NumPy needs for a step hardly depends on their number.
                starts = _starts(sizes)
                x, value = minimise(lambda x, rows: cost(x, rows % len(chosen)), np.repeat(np.transpose(starts), len(chosen), axis=1),
                                    np.tile(n, len(starts)))
                for x, value in zip(np.split(x, len(starts), axis=1), np.split(value, len(starts))):
                    best, least = np.where(value < least, x, best), np.minimum(value, least)
                best, _ = minimise(cost, best, n)  # once more, with nothing assumed of the curvature
            loglik, sigma2 = likelihoods(best, np.arange(len(chosen)))
        params = _coefficients(best, sizes)
        for b, i in enumerate(chosen):
            if np.isfinite(loglik[b]):
                out[i] = params[:, b], float(sigma2[b] * scale[b] ** 2), float(loglik[b] - n[b] * np.log(scale[b])), int(n[b])
    return out


def fit(y: np.ndarray, order=(2, 1, 2), seasonal=NO_SEASON) -> tuple:
    """:func:`fit_many` of one series."""
    return fit_many([y], order, seasonal)[0]


def forecast_many(series: list[np.ndarray], params: list, order=(2, 1, 2), seasonal=NO_SEASON,
                  horizon: int = 12) -> list[tuple[np.ndarray, bool]]:
    """(forecast, used_fallback) of every series: expected values after it, or its last value without parameters."""
    (p, d, q), (P, D, Q, s) = order, seasonal
    series = [np.asarray(y, dtype=float) for y in series]
    out = [(np.repeat(y[-1], horizon), True) for y in series]
    fitted = sorted((i for i, x in enumerate(params) if x is not None), key=lambda i: len(series[i]))
    for at in range(0, len(fitted), COLUMNS):
        chosen = fitted[at:at + COLUMNS]
        w, first = _stacked([difference(series[i], d, D, s) for i in chosen])
        ar, ma = lag_polynomials(np.array([params[i] for i in chosen], dtype=float).T, p, q, P, Q, s)
        past_w, past_e = list(w), list(innovations(w, first, ar, ma)[0]())
        for t in range(len(w), len(w) + horizon):
            value = np.zeros(len(chosen))
            for i in range(1, min(len(ar) - 1, t) + 1):
                value -= ar[i] * past_w[t - i]
            for j in range(1, min(len(ma) - 1, t) + 1):
                value += ma[j] * past_e[t - j]
            past_w.append(value)
            past_e.append(np.zeros(len(chosen)))
        future = integrate(_stacked([series[i] for i in chosen])[0], np.array(past_w[len(w):]), d, D, s)
        for b, i in enumerate(chosen):
            if np.all(np.isfinite(future[:, b])):
                out[i] = future[:, b], False
    return out


def forecast(y: np.ndarray, params, order=(2, 1, 2), seasonal=NO_SEASON, horizon: int = 12) -> tuple[np.ndarray, bool]:
    """:func:`forecast_many` of one series."""
    return forecast_many([y], [params], order, seasonal, horizon)[0]


cloudpickle.register_pickle_by_value(_self)


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"{k} {dict(df.dtypes)[k]}" for k in keys)


def _rows(series: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, last, y): one row per series, with its values in time order.

    Fits are CPU-heavy while their input is small, so adaptive execution would merge all series into
    one task; an explicit count is kept as is, and the grouping reuses the partitioning.  It is a few
    tasks a core, as series that are fitted together cost less each.
    """
    n = 4 * series.sparkSession.sparkContext.defaultParallelism
    points = series.repartition(n, *keys).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("points"))
    return points.select(*keys, F.element_at("points.ds", -1).alias("last"), F.col("points.y").alias("y"))


def fit_grouped(train: DataFrame, keys: list[str], order=(2, 1, 2), seasonal=NO_SEASON) -> DataFrame:
    """(keys, params, sigma2, loglik, n_obs): one fit per series of training points (keys, ds, y)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = pd.DataFrame(fit_many(list(pdf["y"]), order, seasonal), columns=["params", "sigma2", "loglik", "n_obs"])
            yield pd.concat([pdf[keys].reset_index(drop=True), found], axis=1)

    return _rows(train.select(*keys, "ds", "y"), keys).select(*keys, "y").mapInPandas(
        run, f"{_key_schema(train, keys)}, params array<double>, sigma2 double, loglik double, n_obs int")


def forecast_grouped(train: DataFrame, fitted: DataFrame, keys: list[str], order=(2, 1, 2), seasonal=NO_SEASON,
                     horizon: int = 12, model: str = "arima") -> DataFrame:
    """(keys, model, h, ds, yhat, used_fallback) from training points and the rows of :func:`fit_grouped`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = forecast_many(list(pdf["y"]), list(pdf["params"]), order, seasonal, horizon)
            yield pdf[[*keys, "last"]].assign(path=[f for f, _ in found], used_fallback=[b for _, b in found])

    series = _rows(train.select(*keys, "ds", "y"), keys).join(fitted.select(*keys, "params"), keys)
    paths = series.mapInPandas(run, f"{_key_schema(train, keys)}, last date, path array<double>, used_fallback boolean")
    steps = paths.select(*keys, "last", "used_fallback", F.posexplode("path").alias("step", "yhat"))
    return steps.select(*keys, F.lit(model).alias("model"), (F.col("step") + 1).alias("h"),
                        F.add_months("last", F.col("step") + 1).alias("ds"), "yhat", "used_fallback")
