"""Daily series operators for many series at once.

A series is a long table ``(by..., ds, y)``; ``by=()`` is a single series.
Null keys form their own series.  Per-series windows hold one row per day of
one series, which stays small however many series there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_daily_gaps(daily: DataFrame, by: Sequence[str] = (), date: str = "order_date",
                    value: str = "total_revenue") -> DataFrame:
    """Every date from each series' first to last date; 0 where the date is absent.

    ``daily`` has one row per series and date.  Every row is spread over the
    days up to the series' next one, so the daily table is read once.
    """
    dtype = dict(daily.dtypes)[value]
    following = F.lead(date).over(Window.partitionBy(*by).orderBy(date))
    days = F.sequence(date, F.coalesce(F.date_sub(following, 1), F.col(date)))
    spread = daily.select(*by, F.col(value).alias("_value"), days.alias("_days"))
    return (spread.select(*by, "_value", F.posexplode("_days").alias("_after", date))
            .select(*by, date, F.when(F.col("_after") == 0, F.coalesce("_value", F.lit(0))).otherwise(0)
                    .cast(dtype).alias(value)))


def fill_to_last_day(daily: DataFrame, by: Sequence[str], date: str = "order_date",
                     value: str = "total_revenue") -> DataFrame:
    """As :func:`fill_daily_gaps`, but every series runs to the last date of any series."""
    dtype = dict(daily.dtypes)[value]
    last = daily.agg(F.max(date).alias(date))
    ends = daily.select(*by).distinct().join(F.broadcast(last)).withColumn(value, F.lit(0).cast(dtype))  # one date
    totals = (daily.select(*by, date, value).unionByName(ends.select(*by, date, value)).groupBy(*by, date)
              .agg(F.sum(value).cast(dtype).alias(value)))
    return fill_daily_gaps(totals, by, date, value)


def unusual_days(daily: DataFrame, by: Sequence[str], weeks: int = 8, min_weeks: int = 4) -> DataFrame:
    """(by..., order_date, total_revenue, usual_revenue, deviation) where revenue is under half or over twice the usual.

    Usual is the median of the same weekday in the ``weeks`` weeks before.
    Days with fewer than ``min_weeks`` of them, or a negative median, are not
    judged.  ``daily`` has every date of each series (:func:`fill_to_last_day`).
    """
    in_time = Window.partitionBy(*by).orderBy("order_date")
    earlier = F.array(*[F.lag("total_revenue", 7 * k).over(in_time) for k in range(1, weeks + 1)])
    known = daily.withColumn("_earlier", F.array_sort(F.filter(earlier, lambda x: x.isNotNull())))
    n = F.size("_earlier")
    middle = (F.get("_earlier", F.floor((n - 1) / 2).cast("int")) + F.get("_earlier", F.floor(n / 2).cast("int")))
    usual = (middle.cast("decimal(32,2)") * F.lit(Decimal("0.5"))).cast("decimal(32,3)")
    deviation = (F.when(F.col("total_revenue") * 2 < F.col("usual_revenue"), "low")
                 .when(F.col("total_revenue") > F.col("usual_revenue") * 2, "high"))
    return (known.where(n >= min_weeks).withColumn("usual_revenue", usual).where("usual_revenue >= 0")
            .withColumn("deviation", deviation).where("deviation is not null").drop("_earlier"))


def as_series(dense: DataFrame, by: Sequence[str] = (), date: str = "order_date",
              value: str = "total_revenue") -> DataFrame:
    """(by..., ds, y) with y as double."""
    return dense.select(*by, F.col(date).alias("ds"), F.col(value).cast("double").alias("y"))


def _position_from_end(series: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.desc("ds"))
    return series.withColumn("_from_end", F.row_number().over(w))


def holdout_split(series: DataFrame, by: Sequence[str] = (), test_days: int = 30) -> DataFrame:
    """(by..., split, first_date, last_date, days) for the train and test parts."""
    s = _position_from_end(series, by)
    test = F.col("_from_end") <= test_days
    spans = s.groupBy(*by).agg(
        F.min(F.when(~test, F.col("ds"))).alias("train_first"),
        F.max(F.when(~test, F.col("ds"))).alias("train_last"),
        F.count_if(~test).alias("train_days"),
        F.min(F.when(test, F.col("ds"))).alias("test_first"),
        F.max(F.when(test, F.col("ds"))).alias("test_last"),
        F.count_if(test).alias("test_days"))
    entries = [F.struct(F.lit(name).alias("split"), F.col(f"{name}_first").alias("first_date"),
                        F.col(f"{name}_last").alias("last_date"),
                        F.col(f"{name}_days").cast("bigint").alias("days"))
               for name in ("train", "test")]
    return (spans.select(*by, F.explode(F.array(*entries)).alias("_e"))
            .select(*by, "_e.split", "_e.first_date", "_e.last_date", "_e.days"))


def future_dates(series: DataFrame, by: Sequence[str] = (), horizon: int = 30) -> DataFrame:
    """(by..., ds, is_future): the series' dates plus the next ``horizon`` days."""
    history = series.select(*by, "ds", F.lit(False).alias("is_future"))
    last = series.groupBy(*by).agg(F.max("ds").alias("_last"))
    future = last.select(*by, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                         .alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def baseline_forecast(series: DataFrame, by: Sequence[str] = (), test_days: int = 30,
                      window: int = 7) -> DataFrame:
    """Mean of the last ``window`` training days, held constant over the test days.

    Output (by..., forecast_date, predicted_revenue, actual_revenue).
    """
    s = _position_from_end(series, by)
    in_window = (F.col("_from_end") > test_days) & (F.col("_from_end") <= test_days + window)
    level = F.avg(F.when(in_window, F.col("y"))).over(Window.partitionBy(*by))
    return (s.withColumn("_level", level)
            .where(F.col("_from_end") <= test_days)
            .select(*by, F.col("ds").alias("forecast_date"),
                    F.col("_level").alias("predicted_revenue"),
                    F.col("y").alias("actual_revenue")))


def _round2(c):
    return F.rint(c * 100.0) / 100.0


def forecast_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., model, mae, rmse, mape) over the holdout rows, half-to-even to 2 decimals.

    MAPE divides by 1 where the actual is 0.
    """
    e = F.col("actual_revenue") - F.col("predicted_revenue")
    denom = F.when(F.col("actual_revenue") == 0, F.lit(1.0)).otherwise(F.col("actual_revenue"))
    return predictions.groupBy(*by, "model").agg(
        _round2(F.avg(F.abs(e))).alias("mae"),
        _round2(F.sqrt(F.avg(e * e))).alias("rmse"),
        _round2(100.0 * F.avg(F.abs(e / denom))).alias("mape"))


def model_comparison(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., model, rmse, rank, best): rank 1 has the lowest rounded RMSE, ties by name."""
    w = Window.partitionBy(*by).orderBy(F.asc_nulls_last("rmse"), F.asc("model"))
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(*by, "model", "rmse", "rank", (F.col("rank") == 1).alias("best"))


def backtest(series: DataFrame, predictions: Mapping[str, DataFrame], by: Sequence[str] = (),
             test_days: int = 30, context_days: int = 60) -> DataFrame:
    """Actuals of the last ``context_days`` train days and all test days, beside each model's
    test predictions (null on train days).  Models are stacked and folded, not joined."""
    s = _position_from_end(series, by).where(F.col("_from_end") <= test_days + context_days)
    base = s.select(*by, "ds", F.col("y").alias("actual_revenue"),
                    (F.col("_from_end") <= test_days).alias("is_test"),
                    F.lit(None).cast("string").alias("_model"), F.lit(None).cast("double").alias("_pred"))
    stacked = base
    for name, df in predictions.items():
        stacked = stacked.unionByName(df.select(
            *by, F.col("forecast_date").alias("ds"), F.lit(None).cast("double").alias("actual_revenue"),
            F.lit(None).cast("boolean").alias("is_test"), F.lit(name).alias("_model"),
            F.col("predicted_revenue").cast("double").alias("_pred")))
    folded = stacked.groupBy(*by, "ds").agg(
        F.max("actual_revenue").alias("actual_revenue"),
        F.max("is_test").alias("is_test"),
        *[F.max(F.when(F.col("_model") == name, F.col("_pred"))).alias(name) for name in predictions])
    return folded.where(F.col("is_test").isNotNull()).select(
        *by, "ds", "actual_revenue", "is_test",
        *[F.when(F.col("is_test"), F.col(name)).alias(name) for name in predictions])
