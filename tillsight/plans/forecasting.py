"""Backtests and forecasts of daily revenue, for the whole business or per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import forecast, kpis, timeseries
from tillsight.plans.inputs import orders_with_lines, output_root
from tillsight.plans.kpis import DAILY_REVENUE_SQL
from tillsight.session import materialize
from tillsight.sources.files import write_table

TEST_DAYS = 30
LOCATION = ["location"]


def _dense(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.fill_daily_gaps(kpis.daily_revenue(orders_with_lines(spark, base)))


def daily_series(spark: SparkSession, base: str) -> DataFrame:
    """The dense daily revenue series as (ds, y double)."""
    return timeseries.as_series(_dense(spark, base))


def location_series(spark: SparkSession, base: str) -> DataFrame:
    """One dense daily series per site: (location, ds, y)."""
    per_site = kpis.daily_revenue_by_location(orders_with_lines(spark, base))
    dense = timeseries.fill_daily_gaps(per_site.select("location", "order_date", "total_revenue"), LOCATION)
    return timeseries.as_series(dense, LOCATION)


def fill_daily_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Every date from first to last sales day, 0 on closed days."""
    return _dense(spark, base)


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Spans of the training part and the 30-day test part."""
    return timeseries.holdout_split(daily_series(spark, base), test_days=TEST_DAYS)


def future_dates(spark: SparkSession, base: str, horizon: int = 30) -> DataFrame:
    """History dates plus the next ``horizon`` days."""
    return timeseries.future_dates(daily_series(spark, base), horizon=horizon)


def baseline_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the last seven training days over the 30 test days."""
    return timeseries.baseline_forecast(daily_series(spark, base), test_days=TEST_DAYS)


def location_baseline_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The baseline forecast of every site's own series."""
    return timeseries.baseline_forecast(location_series(spark, base), LOCATION, test_days=TEST_DAYS)


def sarima_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal ARIMA forecast of the 30 test days."""
    return forecast.sarima_forecast(daily_series(spark, base), test_days=TEST_DAYS)


def sarima_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """AIC, BIC and parameters of the seasonal ARIMA fit on the training days."""
    return forecast.sarima_diagnostics(daily_series(spark, base), test_days=TEST_DAYS)


def location_sarima_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """AIC, BIC and parameters of the seasonal ARIMA fit on every site's training days, in one job."""
    return forecast.sarima_diagnostics(location_series(spark, base), LOCATION, test_days=TEST_DAYS)


def additive_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Additive model forecast of the 30 test days, clipped at zero."""
    return forecast.additive_forecast(daily_series(spark, base), test_days=TEST_DAYS)


def forecast_components(spark: SparkSession, base: str) -> DataFrame:
    """Trend, weekly and yearly parts of the additive fit for every date."""
    return forecast.forecast_components(daily_series(spark, base), test_days=TEST_DAYS)


def _predictions(series: DataFrame, by=()) -> dict[str, DataFrame]:
    return {
        "baseline": timeseries.baseline_forecast(series, by, test_days=TEST_DAYS),
        "sarima": forecast.sarima_forecast(series, by, test_days=TEST_DAYS).drop("status"),
        "additive": forecast.additive_forecast(series, by, test_days=TEST_DAYS),
    }


def _stack(preds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in preds.items():
        part = df.withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """Actuals beside each model's holdout predictions, with 60 training days of context."""
    series = materialize(daily_series(spark, base))
    return timeseries.backtest(series, _predictions(series), test_days=TEST_DAYS)


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and MAPE of each model on the holdout."""
    series = materialize(daily_series(spark, base))
    return timeseries.forecast_metrics(_stack(_predictions(series))).select("model", "mae", "rmse", "mape")


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Models ranked by holdout RMSE."""
    return timeseries.model_comparison(forecast_metrics(spark, base))


def revenue_forecast_study(spark: SparkSession, base: str) -> DataFrame:
    """Backtest the three models and report their errors, rank and the winner."""
    metrics = forecast_metrics(spark, base)
    ranked = timeseries.model_comparison(metrics).select("model", "rank", "best")
    return metrics.join(ranked, "model").orderBy("rank")


def location_forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and MAPE of the three models on every site's own 30-day holdout, in one job."""
    series = materialize(location_series(spark, base))
    return timeseries.forecast_metrics(_stack(_predictions(series, LOCATION)), LOCATION).select(
        "location", "model", "mae", "rmse", "mape")


def location_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The three models ranked by holdout RMSE within each site."""
    return timeseries.model_comparison(location_forecast_metrics(spark, base), LOCATION)


def next_week_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Refit on the whole series, forecast seven days with an 80% interval, and write the table."""
    fc = forecast.next_days_forecast(daily_series(spark, base), horizon=7).select(
        "forecast_date", "predicted_revenue", "lower_bound", "upper_bound", "weekly_total")
    path = out or f"{output_root(spark, base)}/forecasts/next_week"
    write_table(fc, path)
    return spark.read.parquet(path)


def location_next_week_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day forecast with interval for every site at once."""
    return forecast.next_days_forecast(location_series(spark, base), LOCATION, horizon=7).select(
        "location", "forecast_date", "predicted_revenue", "lower_bound", "upper_bound", "status")


# DuckDB statements of the same results, used by the tests.

_DENSE = f"""
WITH daily AS ({DAILY_REVENUE_SQL}),
dense AS (
  SELECT CAST(d AS DATE) AS order_date, CAST(coalesce(daily.total_revenue, 0) AS DECIMAL(31,2)) AS total_revenue
  FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM daily) cal
  LEFT JOIN daily ON daily.order_date = CAST(cal.d AS DATE)
),
pos AS (SELECT order_date AS ds, CAST(total_revenue AS DOUBLE) AS y,
               row_number() OVER (ORDER BY order_date DESC) AS from_end FROM dense)
"""

FILL_DAILY_GAPS_SQL = _DENSE + "SELECT order_date, total_revenue FROM dense"

HOLDOUT_SPLIT_SQL = _DENSE + f"""
SELECT 'train' AS split, min(ds) FILTER (WHERE from_end > {TEST_DAYS}) AS first_date,
       max(ds) FILTER (WHERE from_end > {TEST_DAYS}) AS last_date,
       count(*) FILTER (WHERE from_end > {TEST_DAYS}) AS days FROM pos
UNION ALL
SELECT 'test', min(ds) FILTER (WHERE from_end <= {TEST_DAYS}), max(ds) FILTER (WHERE from_end <= {TEST_DAYS}),
       count(*) FILTER (WHERE from_end <= {TEST_DAYS}) FROM pos"""

FUTURE_DATES_SQL = _DENSE + """
SELECT ds, false AS is_future FROM pos
UNION ALL
SELECT CAST(unnest(generate_series(max(ds) + 1, max(ds) + 30, INTERVAL 1 DAY)) AS DATE), true FROM pos"""

BASELINE_FORECAST_SQL = _DENSE + f"""
SELECT ds AS forecast_date,
       (SELECT avg(y) FROM pos WHERE from_end > {TEST_DAYS} AND from_end <= {TEST_DAYS + 7}) AS predicted_revenue,
       y AS actual_revenue
FROM pos WHERE from_end <= {TEST_DAYS}"""
