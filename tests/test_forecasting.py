"""Time-series jobs: oracles for the exact parts, laws and known-parameter recovery for the fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillsight.models.additive import fit_additive, predict_additive
from tillsight.models.sarima import _ar_coefficients, fit_sarima, forecast_sarima
from tillsight.operators import timeseries
from tillsight.plans import forecasting

EXACT = {
    "fill_daily_gaps": (forecasting.fill_daily_gaps, forecasting.FILL_DAILY_GAPS_SQL),
    "holdout_split": (forecasting.holdout_split, forecasting.HOLDOUT_SPLIT_SQL),
    "future_dates": (forecasting.future_dates, forecasting.FUTURE_DATES_SQL),
    "baseline_forecast": (forecasting.baseline_forecast, forecasting.BASELINE_FORECAST_SQL),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_exact_series_jobs(spark, name):
    job, sql = EXACT[name]
    base = data_dir("sf0.01")
    cols, rows = duck(sql, base)
    assert_same_rows(job(spark, base), cols, rows)


def _series(spark, rows, by=True):
    schema = "location string, ds date, y double" if by else "ds date, y double"
    return spark.createDataFrame(rows, schema)


def test_short_series_are_all_test_and_baseline_null(spark):
    start = dt.date(2024, 1, 1)
    rows = [("a", start + dt.timedelta(days=i), float(i)) for i in range(10)]
    rows += [(None, start + dt.timedelta(days=i), 1.0) for i in range(40)]
    s = _series(spark, rows)
    split = {(r.location, r.split): r for r in timeseries.holdout_split(s, ["location"]).collect()}
    assert split[("a", "train")].days == 0 and split[("a", "train")].first_date is None
    assert split[("a", "test")].days == 10
    assert split[(None, "train")].days == 10
    base = timeseries.baseline_forecast(s, ["location"]).collect()
    assert all(r.predicted_revenue is None for r in base if r.location == "a")
    assert {r.predicted_revenue for r in base if r.location is None} == {1.0}


def test_fill_daily_gaps_per_series_keeps_null_key(spark):
    d = spark.createDataFrame(
        [("x", dt.date(2024, 1, 1), 5), ("x", dt.date(2024, 1, 4), 7), (None, dt.date(2024, 1, 2), 1)],
        "location string, order_date date, total_revenue int")
    out = sorted(timeseries.fill_daily_gaps(d, ["location"]).collect(), key=lambda r: (str(r[0]), r[1]))
    assert [(r.location, r.order_date.day, r.total_revenue) for r in out] == [
        (None, 2, 1), ("x", 1, 5), ("x", 2, 0), ("x", 3, 0), ("x", 4, 7)]


def test_metrics_and_ranking_by_brute_force(spark):
    rows = [("m1", 10.0, 12.0), ("m1", 0.0, 1.0), ("m2", 10.0, 10.5), ("m2", 4.0, 4.0)]
    preds = spark.createDataFrame(rows, "model string, actual_revenue double, predicted_revenue double")
    got = {r.model: r for r in timeseries.forecast_metrics(preds).collect()}
    for m in ("m1", "m2"):
        a = np.array([r[1] for r in rows if r[0] == m])
        p = np.array([r[2] for r in rows if r[0] == m])
        e = a - p
        assert got[m].mae == round(float(np.mean(np.abs(e))), 2)
        assert got[m].rmse == round(float(np.sqrt(np.mean(e * e))), 2)
        assert got[m].mape == round(float(100 * np.mean(np.abs(e / np.where(a == 0, 1, a)))), 2)
    ranks = {r.model: (r.rank, r.best) for r in timeseries.model_comparison(
        timeseries.forecast_metrics(preds)).collect()}
    assert ranks == {"m2": (1, True), "m1": (2, False)}


def test_additive_recovers_trend_and_weekly_shape():
    rng = np.random.default_rng(3)
    ds = np.arange(np.datetime64("2022-01-01"), np.datetime64("2022-01-01") + 400)
    days = np.arange(400)
    truth = 500 + 1.5 * days + 80 * np.sin(2 * np.pi * days / 7)
    fit = fit_additive(ds, truth + rng.normal(0, 10, 400))
    fut = np.arange(ds[-1] + 1, ds[-1] + 8)
    p = predict_additive(fit, fut)
    want = 500 + 1.5 * np.arange(400, 407) + 80 * np.sin(2 * np.pi * np.arange(400, 407) / 7)
    assert np.max(np.abs(p["yhat"] - want)) < 30
    assert np.all(p["lower"] <= p["yhat"]) and np.all(p["yhat"] <= p["upper"])
    assert abs(fit.sigma * fit.y_scale - 10) < 2


def test_sarima_recovers_known_parameters():
    rng = np.random.default_rng(7)
    n = 800
    e = rng.normal(0, 1, n + 50)
    w = np.zeros(n + 50)
    a = _ar_coefficients(0.6, -0.4, 7)
    for t in range(9, n + 50):
        w[t] = sum(a[k] * w[t - 1 - k] for k in range(8)) + e[t] + 0.4 * e[t - 1]
    w = w[50:]
    y = np.zeros(n + 8)
    y[:8] = 100
    for t in range(8, n + 8):
        y[t] = w[t - 8] + y[t - 1] + y[t - 7] - y[t - 8]
    fit = fit_sarima(y)
    assert abs(fit.phi - 0.6) < 0.1 and abs(fit.theta - 0.4) < 0.1 and abs(fit.seasonal_phi + 0.4) < 0.1
    assert abs(fit.sigma2 - 1.0) < 0.15
    assert fit.iterations <= 200
    assert len(forecast_sarima(fit, y, 30)) == 30


def test_model_jobs_run_on_sample(spark):
    base = data_dir("sf0.01")
    sar = forecasting.sarima_forecast(spark, base).collect()
    add = forecasting.additive_forecast(spark, base).collect()
    assert len(sar) == 30 and len(add) == 30
    assert all(r.status == "ok" and r.predicted_revenue is not None for r in sar)
    assert all(r.predicted_revenue >= 0 for r in add)
    nw = forecasting.next_week_forecast(spark, base).orderBy("forecast_date").collect()
    assert len(nw) == 7
    assert all(r.lower_bound <= r.predicted_revenue <= r.upper_bound for r in nw)
    assert {r.weekly_total for r in nw} == {sum(r.predicted_revenue for r in nw)}
    metrics = {r.model: r for r in forecasting.forecast_metrics(spark, base).collect()}
    assert set(metrics) == {"baseline", "sarima", "additive"}
    bt = forecasting.backtest(spark, base).collect()
    assert len(bt) == 90 and sum(r.is_test for r in bt) == 30


def test_location_metrics_cover_every_site_and_model(spark):
    base = data_dir("sf0.01")
    metrics = forecasting.location_forecast_metrics(spark, base).collect()
    sites = {r.location for r in forecasting.location_series(spark, base).select("location").distinct().collect()}
    assert {(r.location, r.model) for r in metrics} == {(s, m) for s in sites for m in ("baseline", "sarima", "additive")}
    ranks = forecasting.location_model_comparison(spark, base).collect()
    for s in sites:
        assert sorted(r.rank for r in ranks if r.location == s) == [1, 2, 3]
        assert sum(r.best for r in ranks if r.location == s) == 1


def test_location_baseline_equals_single_series_baseline(spark):
    base = data_dir("sf0.01")
    per_site = forecasting.location_series(spark, base)
    site = per_site.where("location IS NOT NULL").select("location").first().location
    one = per_site.where(per_site.location == site).drop("location")
    want = sorted(tuple(r) for r in timeseries.baseline_forecast(one).collect())
    got = sorted(tuple(r)[1:] for r in forecasting.location_baseline_forecast(spark, base).collect()
                 if r.location == site)
    assert got == want


def test_location_sarima_diagnostics_one_row_per_site(spark):
    base = data_dir("sf0.01")
    diag = forecasting.location_sarima_diagnostics(spark, base).collect()
    sites = {r.location for r in forecasting.location_series(spark, base).select("location").distinct().collect()}
    assert {r.location for r in diag} == sites
    for r in diag:
        if r.status == "ok":
            assert r.aic < r.bic and r.iterations <= 200


def test_additive_interval_covers_held_out_days():
    # Held-out accuracy of the 80% interval on simulated series with known noise.
    inside, total = 0, 0
    for seed in range(8):
        rng = np.random.default_rng(100 + seed)
        n = 430
        ds = np.arange(np.datetime64("2021-01-01"), np.datetime64("2021-01-01") + n)
        days = np.arange(n)
        y = 800 + 0.8 * days + 60 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 25, n)
        fit = fit_additive(ds[:400], y[:400])
        p = predict_additive(fit, ds[400:])
        inside += int(np.sum((y[400:] >= p["lower"]) & (y[400:] <= p["upper"])))
        total += 30
    assert 0.68 <= inside / total <= 0.92


def test_degenerate_series_do_not_fail_the_job(spark):
    start = dt.date(2024, 1, 1)
    # A flat zero series and a normal one side by side: both get rows, none fails the job.
    rows = [("flat", start + dt.timedelta(days=i), 0.0) for i in range(80)]
    rows += [("busy", start + dt.timedelta(days=i), 100.0 + (i % 7) * 10) for i in range(80)]
    s = _series(spark, rows)
    from tillsight.operators import forecast
    sar = forecast.sarima_forecast(s, ["location"]).collect()
    add = forecast.next_days_forecast(s, ["location"]).collect()
    assert {r.location for r in sar} == {"flat", "busy"} and len(sar) == 60
    assert {r.status for r in add} <= {"ok", "failed"} and len(add) == 14


def test_components_add_up_to_the_forecast(spark):
    comp = forecasting.forecast_components(spark, data_dir("sf0.01")).collect()
    assert sum(r.is_forecast for r in comp) == 30
    for r in comp:
        assert abs(r.trend + r.weekly + r.yearly - r.yhat) < 1e-6 * max(1.0, abs(r.yhat))


def test_per_site_forecast_equals_fitting_each_site_alone(spark):
    from tillsight.operators import forecast
    base = data_dir("sf0.01")
    per_site = forecasting.location_series(spark, base)
    site = per_site.where("location IS NOT NULL").select("location").first().location
    alone = forecast.next_days_forecast(per_site.where(per_site.location == site).drop("location")).collect()
    together = [r for r in forecasting.location_next_week_forecast(spark, base).collect() if r.location == site]
    def rows(found):
        return sorted((r.forecast_date, r.predicted_revenue, r.lower_bound, r.upper_bound) for r in found)

    assert rows(alone) == rows(together)


def test_study_agrees_with_metrics(spark):
    base = data_dir("sf0.01")
    study = forecasting.revenue_forecast_study(spark, base).collect()
    metrics = {r.model: r for r in forecasting.forecast_metrics(spark, base).collect()}
    assert [r.rank for r in study] == [1, 2, 3]
    best = study[0]
    assert best.best and best.rmse == min(m.rmse for m in metrics.values() if m.rmse is not None)
