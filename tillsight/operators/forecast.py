"""Model forecasts for many daily series in one Spark job.

The series table ``(by..., ds, y)`` is grouped by its key and each group -
one series, one row per day - is fitted on an executor with
``applyInPandas``.  Only the fits leave the JVM; everything around them
(filling, splitting, scoring, ranking) is built-in DataFrame work.  A group
holds one row per day of one series, so its size is bounded by the length of
the history, not by the volume of sales; many series fit in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.models.additive import fit_additive, predict_additive
from tillsight.models.sarima import fit_sarima, forecast_sarima

SERIES_KEY = "_series"

# Numerical failures of one series' fit; the series gets null values and status "failed".
FIT_ERRORS = (np.linalg.LinAlgError, ValueError, FloatingPointError, OverflowError)


def _keyed(series: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return series, list(by)
    return series.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def _key_ddl(series: DataFrame, keys: list[str]) -> str:
    types = dict(series.dtypes)
    return ", ".join(f"`{k}` {types[k]}" for k in keys)


def _finish(out: DataFrame, by: Sequence[str]) -> DataFrame:
    return out if by else out.drop(SERIES_KEY)


def _split(pdf: pd.DataFrame, test_days: int):
    pdf = pdf.sort_values("ds")
    n_test = min(test_days, len(pdf))
    return pdf.iloc[: len(pdf) - n_test], pdf.iloc[len(pdf) - n_test:]


def _dates(s: pd.Series) -> np.ndarray:
    return pd.to_datetime(s).to_numpy().astype("datetime64[D]")


def sarima_forecast(series: DataFrame, by: Sequence[str] = (), test_days: int = 30,
                    min_train: int = 15, period: int = 7, max_iter: int = 200) -> DataFrame:
    """(by..., forecast_date, predicted_revenue, actual_revenue, status) over each series' test days."""
    keyed, keys = _keyed(series, by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = _split(pdf, test_days)
        pred = np.full(len(test), np.nan)
        status = "too_short"
        if len(train) >= max(min_train, period + 2):
            try:
                model = fit_sarima(train["y"].to_numpy(float), period, max_iter)
                pred = forecast_sarima(model, train["y"].to_numpy(float), len(test))
                status = "ok"
            except FIT_ERRORS:
                pred, status = np.full(len(test), np.nan), "failed"
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(test) for k in keys})
        out["forecast_date"] = test["ds"].to_numpy()
        out["predicted_revenue"] = pred
        out["actual_revenue"] = test["y"].to_numpy(float)
        out["status"] = status
        return out

    schema = (f"{_key_ddl(keyed, keys)}, forecast_date date, predicted_revenue double, "
              "actual_revenue double, status string")
    return _finish(keyed.groupBy(*keys).applyInPandas(fit, schema), by)


def sarima_diagnostics(series: DataFrame, by: Sequence[str] = (), test_days: int = 30,
                       min_train: int = 15, period: int = 7, max_iter: int = 200) -> DataFrame:
    """(by..., phi, theta, seasonal_phi, sigma2, loglik, aic, bic, nobs, iterations, status) of each fit."""
    keyed, keys = _keyed(series, by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, _ = _split(pdf, test_days)
        row = {k: pdf[k].iloc[0] for k in keys}
        vals = dict(phi=np.nan, theta=np.nan, seasonal_phi=np.nan, sigma2=np.nan, loglik=np.nan,
                    aic=np.nan, bic=np.nan, nobs=0, iterations=0, status="too_short")
        if len(train) >= max(min_train, period + 2):
            try:
                m = fit_sarima(train["y"].to_numpy(float), period, max_iter)
                vals = dict(phi=m.phi, theta=m.theta, seasonal_phi=m.seasonal_phi, sigma2=m.sigma2,
                            loglik=m.loglik, aic=m.aic, bic=m.bic, nobs=m.nobs, iterations=m.iterations,
                            status="ok")
            except FIT_ERRORS:
                vals["status"] = "failed"
        row.update(vals)
        return pd.DataFrame([row])

    schema = (f"{_key_ddl(keyed, keys)}, phi double, theta double, seasonal_phi double, sigma2 double, "
              "loglik double, aic double, bic double, nobs long, iterations long, status string")
    return _finish(keyed.groupBy(*keys).applyInPandas(fit, schema), by)


def additive_forecast(series: DataFrame, by: Sequence[str] = (), test_days: int = 30,
                      min_train: int = 14) -> DataFrame:
    """(by..., forecast_date, predicted_revenue, actual_revenue): fitted on train, clipped at 0."""
    keyed, keys = _keyed(series, by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = _split(pdf, test_days)
        pred = np.full(len(test), np.nan)
        if len(train) >= min_train and len(test):
            try:
                model = fit_additive(_dates(train["ds"]), train["y"].to_numpy(float))
                pred = np.maximum(predict_additive(model, _dates(test["ds"]))["yhat"], 0.0)
            except FIT_ERRORS:
                pred = np.full(len(test), np.nan)
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(test) for k in keys})
        out["forecast_date"] = test["ds"].to_numpy()
        out["predicted_revenue"] = pred
        out["actual_revenue"] = test["y"].to_numpy(float)
        return out

    schema = f"{_key_ddl(keyed, keys)}, forecast_date date, predicted_revenue double, actual_revenue double"
    return _finish(keyed.groupBy(*keys).applyInPandas(fit, schema), by)


def forecast_components(series: DataFrame, by: Sequence[str] = (), test_days: int = 30,
                        min_train: int = 14) -> DataFrame:
    """(by..., ds, is_forecast, trend, weekly, yearly, yhat) for every fitted and forecast date."""
    keyed, keys = _keyed(series, by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = _split(pdf, test_days)
        pdf = pdf.sort_values("ds")
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * len(pdf) for k in keys})
        out["ds"] = pdf["ds"].to_numpy()
        out["is_forecast"] = np.arange(len(pdf)) >= len(train)
        p = None
        if len(train) >= min_train:
            try:
                model = fit_additive(_dates(train["ds"]), train["y"].to_numpy(float))
                p = predict_additive(model, _dates(pdf["ds"]))
            except FIT_ERRORS:
                p = None
        if p is not None:
            for c in ("trend", "weekly", "yearly", "yhat"):
                out[c] = p[c]
        else:
            for c in ("trend", "weekly", "yearly", "yhat"):
                out[c] = np.nan
        return out

    schema = (f"{_key_ddl(keyed, keys)}, ds date, is_forecast boolean, trend double, weekly double, "
              "yearly double, yhat double")
    return _finish(keyed.groupBy(*keys).applyInPandas(fit, schema), by)


def next_days_forecast(series: DataFrame, by: Sequence[str] = (), horizon: int = 7,
                       min_days: int = 14) -> DataFrame:
    """Refit on every day of each series and forecast the next ``horizon`` days.

    (by..., forecast_date, predicted_revenue, lower_bound, upper_bound, status, weekly_total):
    values rounded half to even to whole units; point and lower bound raised to
    0, the upper bound not; weekly_total sums the rounded points of the series.
    """
    keyed, keys = _keyed(series, by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        last = _dates(pdf["ds"])[-1]
        future = np.arange(last + 1, last + 1 + horizon).astype("datetime64[D]")
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * horizon for k in keys})
        out["forecast_date"] = future
        p, status = None, "too_short"
        if len(pdf) >= min_days:
            try:
                model = fit_additive(_dates(pdf["ds"]), pdf["y"].to_numpy(float))
                p, status = predict_additive(model, future), "ok"
            except FIT_ERRORS:
                status = "failed"
        if p is not None:
            out["predicted_revenue"] = np.rint(np.maximum(p["yhat"], 0.0))
            out["lower_bound"] = np.rint(np.maximum(p["lower"], 0.0))
            out["upper_bound"] = np.rint(p["upper"])
        else:
            out["predicted_revenue"] = np.nan
            out["lower_bound"] = np.nan
            out["upper_bound"] = np.nan
        out["status"] = status
        return out

    schema = (f"{_key_ddl(keyed, keys)}, forecast_date date, predicted_revenue double, lower_bound double, "
              "upper_bound double, status string")
    fc = keyed.groupBy(*keys).applyInPandas(fit, schema)
    fc = fc.withColumn("weekly_total", F.sum("predicted_revenue").over(Window.partitionBy(*keys)))
    return _finish(fc, by)


def expected_total(series: DataFrame, by: Sequence[str], horizon: int = 7, min_days: int = 14) -> DataFrame:
    """(by..., expected): each series' forecast over the ``horizon`` days after its last, days below 0 raised to 0.

    Null where a series has fewer than ``min_days`` days or can't be fitted.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days, expected = _dates(pdf["ds"]), None
        if len(pdf) >= min_days:
            try:
                model = fit_additive(days, pdf["y"].to_numpy(float))
                future = np.arange(days[-1] + 1, days[-1] + 1 + horizon).astype("datetime64[D]")
                expected = float(np.maximum(predict_additive(model, future)["yhat"], 0.0).sum())
            except FIT_ERRORS:
                expected = None
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in by}, "expected": expected}])

    return series.groupBy(*by).applyInPandas(fit, f"{_key_ddl(series, list(by))}, expected double")
