"""Additive trend + seasonality model for one daily series.

y(t) = piecewise-linear trend + weekly and yearly Fourier seasonality, fitted
as the posterior mode (Taylor and Letham, "Forecasting at Scale", 2018):

* y is scaled by max |y|; time is scaled to [0, 1] over the fitted dates;
* potential changepoints are spread evenly over the first 80% of the dates,
  slope changes have a Laplace(0, tau) prior;
* normal priors: scale 5 on base slope and offset, 10 on seasonal terms;
  half-normal(0.5) on the noise scale.

With the noise scale fixed the problem is a lasso (least squares + L2 + L1
on the slope changes); it is solved by accelerated proximal gradient, and the
noise scale is re-estimated in closed form between solves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DAY_NS = 86_400_000_000_000


@dataclass
class AdditiveFit:
    start: float
    span: float
    y_scale: float
    changepoints: np.ndarray  # scaled time of each changepoint
    theta: np.ndarray  # [k, m, deltas..., betas...]
    sigma: float  # noise scale, in scaled units
    weekly_order: int
    yearly_order: int


def _days(ds: np.ndarray) -> np.ndarray:
    return ds.astype("datetime64[ns]").astype("int64") / DAY_NS


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        x = 2.0 * np.pi * i * days / period
        cols.append(np.sin(x))
        cols.append(np.cos(x))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _design(t: np.ndarray, days: np.ndarray, cps: np.ndarray, weekly: int, yearly: int):
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    seas = np.hstack([fourier(days, 7.0, weekly), fourier(days, 365.25, yearly)])
    return np.hstack([t[:, None], np.ones((len(t), 1)), hinge, seas]), hinge.shape[1], seas.shape[1]


def fit_additive(
    ds: np.ndarray,
    y: np.ndarray,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior_scale: float = 0.05,
    seasonality_prior_scale: float = 10.0,
    trend_prior_scale: float = 5.0,
    weekly_order: int = 3,
    yearly_order: int = 10,
    iterations: int = 3000,
) -> AdditiveFit:
    order = np.argsort(ds)
    ds = np.asarray(ds)[order]
    y = np.asarray(y, dtype=float)[order]
    days = _days(ds)
    start, span = days[0], max(days[-1] - days[0], 1.0)
    t = (days - start) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale

    hist = int(np.floor(len(ds) * changepoint_range))
    n_cp = min(n_changepoints, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.zeros(0)

    X, n_delta, n_beta = _design(t, days, cps, weekly_order, yearly_order)
    p = X.shape[1]
    ridge = np.zeros(p)
    ridge[:2] = 1.0 / trend_prior_scale ** 2
    ridge[2 + n_delta:] = 1.0 / seasonality_prior_scale ** 2
    l1 = np.zeros(p)
    l1[2:2 + n_delta] = 1.0 / changepoint_prior_scale

    G0 = X.T @ X
    c = X.T @ ys
    n = len(ys)
    theta = np.zeros(p)
    # Start from the line through the first and last points.
    if n > 1 and t[-1] > t[0]:
        theta[0] = (ys[-1] - ys[0]) / (t[-1] - t[0])
        theta[1] = ys[0] - theta[0] * t[0]
    sigma2 = max(float(np.var(ys - X @ theta)), 1e-6)
    for _ in range(30):
        # Objective / sigma^2 scaled: 0.5||y - X th||^2 + 0.5 s2 th'D th + s2 * l1 |delta|
        G = G0 + sigma2 * np.diag(ridge)
        lip = float(np.linalg.eigvalsh(G)[-1])
        thr = sigma2 * l1 / lip
        z, prev, tk = theta.copy(), theta.copy(), 1.0
        for _ in range(iterations):
            grad = G @ z - c
            nxt = z - grad / lip
            nxt = np.sign(nxt) * np.maximum(np.abs(nxt) - thr, 0.0)
            tk1 = (1.0 + np.sqrt(1.0 + 4.0 * tk * tk)) / 2.0
            z = nxt + ((tk - 1.0) / tk1) * (nxt - prev)
            if np.max(np.abs(nxt - prev)) < 1e-10:
                prev = nxt
                break
            prev, tk = nxt, tk1
        theta = prev
        rss = float(np.sum((ys - X @ theta) ** 2))
        # d/d sigma of rss/(2 s^2) + n log s + s^2/(2 * 0.5^2) = 0, solved for s^2.
        new_sigma2 = max((-n + np.sqrt(n * n + 16.0 * rss)) / 8.0, 1e-12)
        if abs(new_sigma2 - sigma2) <= 1e-9 * max(sigma2, 1e-12):
            sigma2 = new_sigma2
            break
        sigma2 = new_sigma2
    return AdditiveFit(start, span, y_scale, cps, theta, float(np.sqrt(sigma2)), weekly_order, yearly_order)


def _trend_paths(fit: AdditiveFit, t: np.ndarray, trend: np.ndarray, n_cp: int, samples: int,
                 rng: np.random.Generator) -> np.ndarray:
    """Trend sample paths: beyond the fitted range, slope changes arrive at the
    historical rate with Laplace sizes of the fitted changes' mean magnitude."""
    paths = np.repeat(trend[None, :], samples, axis=0)
    horizon = t.max()
    if horizon <= 1.0 or n_cp == 0:
        return paths
    deltas = fit.theta[2:2 + n_cp]
    scale = float(np.mean(np.abs(deltas))) + 1e-8
    rate = n_cp  # changes per unit of scaled time over the history
    for i in range(samples):
        n_new = rng.poisson(rate * (horizon - 1.0))
        if n_new == 0:
            continue
        at = rng.uniform(1.0, horizon, n_new)
        size = rng.laplace(0.0, scale, n_new)
        paths[i] += (np.maximum(t[:, None] - at[None, :], 0.0) * size[None, :]).sum(axis=1)
    return paths


def predict_additive(fit: AdditiveFit, ds: np.ndarray, interval: float = 0.8, samples: int = 1000,
                     seed: int = 0) -> dict[str, np.ndarray]:
    """Mean, trend, weekly and yearly parts and a prediction interval, in the series' units.

    The interval takes quantiles of simulated outcomes: trend paths with new
    slope changes after the fitted range, plus Gaussian noise of the fitted
    scale.  The seed is fixed, so the bounds are reproducible.
    """
    days = _days(np.asarray(ds))
    t = (days - fit.start) / fit.span
    X, n_delta, _ = _design(t, days, fit.changepoints, fit.weekly_order, fit.yearly_order)
    th = fit.theta
    trend = X[:, :2 + n_delta] @ th[:2 + n_delta]
    w = 2 * fit.weekly_order
    seas = X[:, 2 + n_delta:]
    beta = th[2 + n_delta:]
    weekly = seas[:, :w] @ beta[:w]
    yearly = seas[:, w:] @ beta[w:]
    yhat = trend + weekly + yearly
    rng = np.random.default_rng(seed)
    paths = _trend_paths(fit, t, trend, n_delta, samples, rng)
    sims = paths + (weekly + yearly)[None, :] + rng.normal(0.0, fit.sigma, paths.shape)
    tail = (1.0 - interval) / 2.0
    lower, upper = np.quantile(sims, [tail, 1.0 - tail], axis=0)
    # The mean lies inside the interval even when few simulated paths are drawn.
    lower, upper = np.minimum(lower, yhat), np.maximum(upper, yhat)
    s = fit.y_scale
    return {
        "yhat": yhat * s,
        "trend": trend * s,
        "weekly": weekly * s,
        "yearly": yearly * s,
        "lower": lower * s,
        "upper": upper * s,
    }
