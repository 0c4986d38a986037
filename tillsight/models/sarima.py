"""Seasonal ARIMA(1,1,1)(1,1,0) with period s for one daily series.

With w = (1 - B)(1 - B^s) y the model is

    (1 - phi B)(1 - Phi B^s) w_t = (1 + theta B) e_t,   e_t ~ N(0, sigma^2),

without a constant (Box and Jenkins, "Time Series Analysis").  Parameters
maximise the exact Gaussian likelihood of w, computed by a Kalman filter on
the ARMA state-space form with sigma^2 concentrated out.  Stationarity and
invertibility are not enforced; a non-stationary start uses a large diffuse
initial variance.  The optimiser is Nelder-Mead with a cap on iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))


@dataclass
class SarimaFit:
    phi: float
    theta: float
    seasonal_phi: float
    sigma2: float
    loglik: float
    nobs: int
    iterations: int
    period: int

    @property
    def n_params(self) -> int:
        return 4

    @property
    def aic(self) -> float:
        return -2.0 * self.loglik + 2.0 * self.n_params

    @property
    def bic(self) -> float:
        return -2.0 * self.loglik + self.n_params * float(np.log(max(self.nobs, 1)))


def difference(y: np.ndarray, period: int) -> np.ndarray:
    d1 = y[1:] - y[:-1]
    return d1[period:] - d1[:-period]


def _ar_coefficients(phi: float, seasonal_phi: float, period: int) -> np.ndarray:
    a = np.zeros(period + 1)
    a[0] += phi
    a[period - 1] += seasonal_phi
    a[period] += -phi * seasonal_phi
    return a


def _system(params: np.ndarray, period: int):
    phi, theta, sphi = params
    a = _ar_coefficients(phi, sphi, period)
    r = len(a)
    T = np.zeros((r, r))
    T[:, 0] = a
    T[:-1, 1:] = np.eye(r - 1)
    R = np.zeros(r)
    R[0] = 1.0
    R[1] = theta
    return T, R


def _initial_cov(T: np.ndarray, R: np.ndarray) -> np.ndarray:
    r = T.shape[0]
    if np.max(np.abs(np.linalg.eigvals(T))) < 0.9999:
        try:
            vec = np.linalg.solve(np.eye(r * r) - np.kron(T, T), np.outer(R, R).ravel())
            P = vec.reshape(r, r)
            return (P + P.T) / 2.0
        except np.linalg.LinAlgError:
            pass
    return np.eye(r) * 1e6


def _filter(params: np.ndarray, w: np.ndarray, period: int):
    """Kalman filter with unit noise variance: innovations v, their variances F, last state."""
    T, R = _system(params, period)
    RR = np.outer(R, R)
    a = np.zeros(T.shape[0])
    P = _initial_cov(T, R)
    n = len(w)
    v = np.empty(n)
    F = np.empty(n)
    steady = False
    K = None
    f_prev = None
    for t in range(n):
        if not steady:
            f = P[0, 0]
            PZ = P[:, 0]
            K = T @ PZ / f
        else:
            f = f_prev
        e = w[t] - a[0]
        v[t] = e
        F[t] = f
        a = T @ a + K * e
        if not steady:
            after = T @ P @ T.T - np.outer(K, K) * f + RR
            # The gain is settled only when no part of the state's covariance changes any more.
            steady = bool(np.abs(after - P).max() < 1e-11 * max(np.abs(after).max(), 1.0))
            P, f_prev = after, f
    return v, F, a, T


def concentrated_loglik(params: np.ndarray, w: np.ndarray, period: int) -> tuple[float, float]:
    v, F, _, _ = _filter(params, w, period)
    if np.any(F <= 0) or not np.all(np.isfinite(v)):
        return -np.inf, np.nan
    n = len(w)
    sigma2 = float(np.mean(v * v / F))
    if sigma2 <= 0:
        return -np.inf, np.nan
    ll = -0.5 * n * (LOG_2PI + 1.0 + np.log(sigma2)) - 0.5 * float(np.sum(np.log(F)))
    return float(ll), sigma2


def nelder_mead(fn, x0: np.ndarray, max_iter: int = 200, step: float = 0.1, tol: float = 1e-8):
    """Minimise ``fn`` from ``x0``; returns (x, f, iterations)."""
    n = len(x0)
    pts = [np.array(x0, dtype=float)]
    for i in range(n):
        p = np.array(x0, dtype=float)
        p[i] = p[i] + step if p[i] == 0 else p[i] * 1.05 + step / 2
        pts.append(p)
    vals = [fn(p) for p in pts]
    it = 0
    for it in range(1, max_iter + 1):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol) and \
                max(np.max(np.abs(p - pts[0])) for p in pts[1:]) <= 1e-6:
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = fn(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = fn(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = fn(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, len(pts)):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = fn(pts[i])
    best = int(np.argmin(vals))
    return pts[best], vals[best], it


def fit_sarima(y: np.ndarray, period: int = 7, max_iter: int = 200) -> SarimaFit:
    y = np.asarray(y, dtype=float)
    w = difference(y, period)

    def objective(p):
        ll, _ = concentrated_loglik(p, w, period)
        return -ll if np.isfinite(ll) else 1e300

    # A coarse grid picks the starting point, then Nelder-Mead refines it.
    grid = [np.array([a, b, c]) for a in (-0.5, 0.0, 0.5) for b in (-0.5, 0.0, 0.5) for c in (-0.5, 0.0, 0.5)]
    start = min(grid, key=objective)
    x, f, iters = nelder_mead(objective, start, max_iter=max_iter)
    ll, sigma2 = concentrated_loglik(x, w, period)
    return SarimaFit(float(x[0]), float(x[1]), float(x[2]), float(sigma2), float(ll), len(w), iters, period)


def forecast_sarima(fit: SarimaFit, y: np.ndarray, steps: int) -> np.ndarray:
    """Point forecasts of y for the next ``steps`` days, differencing undone."""
    y = np.asarray(y, dtype=float)
    s = fit.period
    w = difference(y, s)
    params = np.array([fit.phi, fit.theta, fit.seasonal_phi])
    _, _, a, T = _filter(params, w, s)
    hist = list(y)
    out = []
    for _ in range(steps):
        w_next = a[0]
        y_next = w_next + hist[-1] + hist[-s] - hist[-s - 1]
        hist.append(y_next)
        out.append(y_next)
        a = T @ a
    return np.array(out)
