"""KPIs over the order-line detail fact.

Every KPI takes the detail DataFrame (see :func:`tillsight.operators.detail.order_detail`)
and returns a small aggregate.  Revenue sums stay decimal; a group whose
line totals are all null sums to 0.  Optional ``by`` columns (for example
``["location"]``) compute the same KPI for many series in one job.

All of them are hash aggregations with map-side partial aggregation, so a
hot key (one site, one popular item) is pre-reduced in every task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import (
    day_type,
    iso_week_year,
    round_half_even_ratio,
    year_month,
    zero_if_null_sum,
)
from tillsight.operators.validate import require_columns

TS = "order_timestamp"


def _timed(detail: DataFrame, needed: Sequence[str]) -> DataFrame:
    require_columns(detail, needed)
    return detail.where(F.col(TS).isNotNull())


def _revenue():
    return zero_if_null_sum("line_total").alias("total_revenue")


def _orders():
    return F.count_distinct("order_id").alias("orders_count")


def daily_revenue(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_date, total_revenue) for every calendar date with timed rows."""
    d = _timed(detail, [TS, "line_total", *by])
    return d.groupBy(*by, F.to_date(TS).alias("order_date")).agg(_revenue())


def weekly_revenue(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(year, week, total_revenue): calendar year paired with the ISO week number.

    The pair is not an ISO week-year: 2023-01-01 lands in (2023, 52).  Use
    :func:`weekly_revenue_iso` to keep Monday-to-Sunday weeks whole.
    """
    d = _timed(detail, [TS, "line_total", *by])
    return d.groupBy(*by, F.year(TS).alias("year"), F.weekofyear(TS).alias("week")).agg(_revenue())


def weekly_revenue_iso(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(iso_year, week, total_revenue) under ISO-8601 week numbering."""
    d = _timed(detail, [TS, "line_total", *by])
    return d.groupBy(*by, iso_week_year(TS).alias("iso_year"),
                     F.weekofyear(TS).alias("week")).agg(_revenue())


def monthly_revenue(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(year_month 'yyyy-MM', total_revenue)."""
    d = _timed(detail, [TS, "line_total", *by])
    return d.groupBy(*by, year_month(TS).alias("year_month")).agg(_revenue())


def average_order_value(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean order total, rounded half to even to 2 decimals (null without orders).

    Rows with a null timestamp count.  Order totals are summed per order_id
    (partial aggregation before the shuffle), then averaged with exact
    integer arithmetic on cents so that ties round correctly.
    """
    require_columns(detail, ["order_id", "line_total", *by])
    per_order = (detail.where(F.col("order_id").isNotNull())
                 .groupBy(*by, "order_id")
                 .agg(zero_if_null_sum("line_total").alias("_total")))
    agg = per_order.groupBy(*by).agg(
        (F.sum("_total") * 100).cast("decimal(38,0)").alias("_cents"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select(*by, round_half_even_ratio("_cents", "_n", 100).alias("average_order_value"))


def orders_per_day(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_date, orders_count): exact distinct orders per calendar date."""
    d = _timed(detail, [TS, "order_id", *by])
    return d.groupBy(*by, F.to_date(TS).alias("order_date")).agg(_orders())


def approx_orders_per_day(detail: DataFrame, by: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """(order_date, orders_count) with a HyperLogLog++ estimate of distinct orders.

    With the default relative standard deviation of 1%, a 5% error is five
    standard deviations; sketches merge map-side, so a shuffle carries one sketch a day and task.
    """
    d = _timed(detail, [TS, "order_id", *by])
    return d.groupBy(*by, F.to_date(TS).alias("order_date")).agg(
        F.approx_count_distinct("order_id", rsd).alias("orders_count"))


def revenue_per_hour(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(hour, total_revenue) for each hour of day that occurs, over all dates."""
    d = _timed(detail, [TS, "line_total", *by])
    return d.groupBy(*by, F.hour(TS).alias("hour")).agg(_revenue())


def peak_hours(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(hour, orders_count), busiest hour first, ties by hour; no limit."""
    d = _timed(detail, [TS, "order_id", *by])
    return (d.groupBy(*by, F.hour(TS).alias("hour")).agg(_orders())
            .orderBy(*by, F.desc("orders_count"), F.asc("hour")))


def weekday_vs_weekend(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(day_type, orders_count, total_revenue); null timestamps count as weekday."""
    require_columns(detail, [TS, "order_id", "line_total", *by])
    return detail.groupBy(*by, day_type(TS).alias("day_type")).agg(_orders(), _revenue())


def _by_name(detail: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    require_columns(detail, [name, "quantity", "line_total", *by])
    return (detail.where(F.col(name).isNotNull())
            .groupBy(*by, name)
            .agg(F.coalesce(F.sum("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("total_quantity"),
                 _revenue())
            .orderBy(*by, F.desc("total_revenue"), F.asc(name)))


def top_menu_items(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(item_name, total_quantity, total_revenue) by exact item name, revenue first."""
    return _by_name(detail, "item_name", by)


def revenue_by_category(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(category_name, total_quantity, total_revenue) by exact category name, revenue first."""
    return _by_name(detail, "category_name", by)


def hourly_profile(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(hour, total_revenue, orders_count) in hour order: revenue and peak hours side by side."""
    d = _timed(detail, [TS, "order_id", "line_total", *by])
    return (d.groupBy(*by, F.hour(TS).alias("hour"))
            .agg(_revenue(), _orders())
            .orderBy(*by, "hour"))


def daily_revenue_by_location(detail: DataFrame) -> DataFrame:
    """(location, order_date, orders_count, total_revenue); null location is its own group."""
    d = _timed(detail, [TS, "order_id", "line_total", "location"])
    return d.groupBy("location", F.to_date(TS).alias("order_date")).agg(_orders(), _revenue())


def location_peak_hours(detail: DataFrame) -> DataFrame:
    """(location, hour, orders_count, total_revenue, rank), rank 1 = busiest hour of the site."""
    d = _timed(detail, [TS, "order_id", "line_total", "location"])
    agg = d.groupBy("location", F.hour(TS).alias("hour")).agg(_orders(), _revenue())
    w = Window.partitionBy("location").orderBy(F.desc("orders_count"), F.asc("hour"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


# The ten KPIs the nightly job publishes, by name.
KPIS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_revenue": daily_revenue,
    "weekly_revenue": weekly_revenue,
    "monthly_revenue": monthly_revenue,
    "average_order_value": average_order_value,
    "orders_per_day": orders_per_day,
    "revenue_per_hour": revenue_per_hour,
    "peak_hours": peak_hours,
    "weekday_vs_weekend": weekday_vs_weekend,
    "top_menu_items": top_menu_items,
    "revenue_by_category": revenue_by_category,
}


# Those of them that read items or categories; the others read orders and their times.
ITEM_KPIS = ("top_menu_items", "revenue_by_category")


def summed_by_order(detail: DataFrame) -> DataFrame:
    """The detail with one row for each order and time; KPIs of orders and times are the same on it."""
    return detail.groupBy("order_id", TS).agg(F.sum("line_total").alias("line_total"))


def summed_by_item(detail: DataFrame) -> DataFrame:
    """The detail with one row for each item and category name; KPIs of items and categories are the same on it."""
    return detail.groupBy("item_name", "category_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total"))


def run_kpi(kpi: str | Callable[[DataFrame], DataFrame], detail: DataFrame) -> DataFrame:
    """Run a KPI given by name (one of :data:`KPIS`) or as any DataFrame -> DataFrame callable."""
    fn = KPIS[kpi] if isinstance(kpi, str) else kpi
    return detail.transform(fn)
