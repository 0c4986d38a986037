"""KPI jobs over the order-line detail of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import dashboard, kpis
from tillsight.plans.inputs import clean_lines, clean_orders, detail, orders_with_lines
from tillsight.plans.sql_common import WITH_DETAIL, half_even_ratio, revenue
from tillsight.session import Workspace, small_result


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar day."""
    return kpis.daily_revenue(orders_with_lines(spark, base))


def weekly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar year and ISO week number."""
    return kpis.weekly_revenue(orders_with_lines(spark, base))


def weekly_revenue_iso(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per ISO week-year and week, weeks kept whole."""
    return kpis.weekly_revenue_iso(orders_with_lines(spark, base))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar month."""
    return kpis.monthly_revenue(orders_with_lines(spark, base))


def average_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Mean order total to two decimals."""
    return kpis.average_order_value(orders_with_lines(spark, base))


def orders_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct orders per day."""
    return kpis.orders_per_day(orders_with_lines(spark, base))


def approx_orders_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct orders per day (HyperLogLog++)."""
    with_lines = clean_lines(spark, base).select("order_id")
    return kpis.approx_orders_per_day(clean_orders(spark, base).join(with_lines, "order_id", "left_semi"))


def revenue_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per hour of day."""
    return kpis.revenue_per_hour(orders_with_lines(spark, base))


def peak_hours(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders per hour, busiest first."""
    return kpis.peak_hours(orders_with_lines(spark, base))


def weekday_vs_weekend(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue on weekdays against weekends."""
    return kpis.weekday_vs_weekend(orders_with_lines(spark, base))


def top_menu_items(spark: SparkSession, base: str) -> DataFrame:
    """Quantity and revenue per item name, highest revenue first."""
    return kpis.top_menu_items(detail(spark, base))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Quantity and revenue per category name, highest revenue first."""
    return kpis.revenue_by_category(detail(spark, base))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct orders per hour, in hour order."""
    return kpis.hourly_profile(orders_with_lines(spark, base))


def daily_revenue_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue and orders per site."""
    return kpis.daily_revenue_by_location(orders_with_lines(spark, base))


def location_peak_hours(spark: SparkSession, base: str) -> DataFrame:
    """Busiest hours per site."""
    return kpis.location_peak_hours(orders_with_lines(spark, base))


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Category revenue with percent share."""
    return dashboard.category_share(kpis.revenue_by_category(detail(spark, base)))


def top_n_items(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n best-selling item names by revenue."""
    return dashboard.top_n(kpis.top_menu_items(detail(spark, base)), n)


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row dashboard summary of the KPIs.

    The lines are read once, for the detail; orders and items are summed from it
    (see :func:`tillsight.operators.kpis.summed_by_order`).
    """
    with Workspace(spark) as space:
        lines = space.keep(detail(spark, base))
        orders, items = space.keep(kpis.summed_by_order(lines)), space.keep(kpis.summed_by_item(lines))
        return small_result(dashboard.executive_summary(
            kpis.daily_revenue(orders), kpis.orders_per_day(orders), kpis.average_order_value(orders),
            kpis.peak_hours(orders), kpis.top_menu_items(items), kpis.revenue_by_category(items)))


# DuckDB statements of the same results, used by the tests.

_TIMED = "FROM detail WHERE order_timestamp IS NOT NULL"

DAILY_REVENUE_SQL = WITH_DETAIL + f"""
SELECT CAST(order_timestamp AS DATE) AS order_date, {revenue()} AS total_revenue
{_TIMED} GROUP BY 1"""

WEEKLY_REVENUE_SQL = WITH_DETAIL + f"""
SELECT CAST(year(order_timestamp) AS INT) AS year, CAST(weekofyear(order_timestamp) AS INT) AS week,
       {revenue()} AS total_revenue
{_TIMED} GROUP BY 1, 2"""

WEEKLY_REVENUE_ISO_SQL = WITH_DETAIL + f"""
SELECT CAST(isoyear(order_timestamp) AS INT) AS iso_year, CAST(weekofyear(order_timestamp) AS INT) AS week,
       {revenue()} AS total_revenue
{_TIMED} GROUP BY 1, 2"""

MONTHLY_REVENUE_SQL = WITH_DETAIL + f"""
SELECT strftime(order_timestamp, '%Y-%m') AS year_month, {revenue()} AS total_revenue
{_TIMED} GROUP BY 1"""

AVERAGE_ORDER_VALUE_SQL = WITH_DETAIL + f"""
SELECT {half_even_ratio("CAST(sum(total) * 100 AS HUGEINT)", "count(*)", 100)} AS average_order_value
FROM (SELECT order_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS total
      FROM detail WHERE order_id IS NOT NULL GROUP BY order_id)"""

ORDERS_PER_DAY_SQL = WITH_DETAIL + f"""
SELECT CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS orders_count
{_TIMED} GROUP BY 1"""

REVENUE_PER_HOUR_SQL = WITH_DETAIL + f"""
SELECT CAST(hour(order_timestamp) AS INT) AS hour, {revenue()} AS total_revenue
{_TIMED} GROUP BY 1"""

PEAK_HOURS_SQL = WITH_DETAIL + f"""
SELECT CAST(hour(order_timestamp) AS INT) AS hour, count(DISTINCT order_id) AS orders_count
{_TIMED} GROUP BY 1 ORDER BY orders_count DESC, hour ASC"""

WEEKDAY_VS_WEEKEND_SQL = WITH_DETAIL + f"""
SELECT CASE WHEN isodow(order_timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(DISTINCT order_id) AS orders_count, {revenue()} AS total_revenue
FROM detail GROUP BY 1"""

TOP_MENU_ITEMS_SQL = WITH_DETAIL + f"""
SELECT item_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {revenue()} AS total_revenue
FROM detail WHERE item_name IS NOT NULL GROUP BY 1 ORDER BY total_revenue DESC, item_name ASC"""

REVENUE_BY_CATEGORY_SQL = WITH_DETAIL + f"""
SELECT category_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {revenue()} AS total_revenue
FROM detail WHERE category_name IS NOT NULL GROUP BY 1 ORDER BY total_revenue DESC, category_name ASC"""

HOURLY_PROFILE_SQL = WITH_DETAIL + f"""
SELECT CAST(hour(order_timestamp) AS INT) AS hour, {revenue()} AS total_revenue,
       count(DISTINCT order_id) AS orders_count
{_TIMED} GROUP BY 1 ORDER BY hour"""

DAILY_REVENUE_BY_LOCATION_SQL = WITH_DETAIL + f"""
SELECT location, CAST(order_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS orders_count,
       {revenue()} AS total_revenue
{_TIMED} GROUP BY 1, 2"""

LOCATION_PEAK_HOURS_SQL = WITH_DETAIL + f"""
SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY orders_count DESC, hour ASC) AS INT) AS rank
FROM (SELECT location, CAST(hour(order_timestamp) AS INT) AS hour, count(DISTINCT order_id) AS orders_count,
             {revenue()} AS total_revenue
      {_TIMED} GROUP BY 1, 2)"""

CATEGORY_SHARE_SQL = WITH_DETAIL + f"""
SELECT category_name, total_quantity, total_revenue,
       {half_even_ratio("CAST(total_revenue * 100000 AS HUGEINT)",
                        "CAST(sum(total_revenue) OVER () * 100 AS HUGEINT)", 10)} AS revenue_pct
FROM (SELECT category_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {revenue()} AS total_revenue
      FROM detail WHERE category_name IS NOT NULL GROUP BY 1)
ORDER BY total_revenue DESC, category_name ASC"""

TOP_N_ITEMS_SQL = TOP_MENU_ITEMS_SQL + "\nLIMIT 10"

EXECUTIVE_SUMMARY_SQL = WITH_DETAIL + f""",
timed AS (SELECT * FROM detail WHERE order_timestamp IS NOT NULL),
per_day AS (SELECT CAST(order_timestamp AS DATE) AS d, count(DISTINCT order_id) AS n FROM timed GROUP BY 1),
per_hour AS (SELECT hour(order_timestamp) AS h, count(DISTINCT order_id) AS n FROM timed GROUP BY 1),
items AS (SELECT item_name, coalesce(sum(line_total), 0) AS r FROM detail WHERE item_name IS NOT NULL GROUP BY 1),
cats AS (SELECT category_name, coalesce(sum(line_total), 0) AS r FROM detail
         WHERE category_name IS NOT NULL GROUP BY 1),
orders AS (SELECT order_id, coalesce(sum(line_total), 0) AS total FROM detail
           WHERE order_id IS NOT NULL GROUP BY 1)
SELECT (SELECT CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(line_total), 0) AS DECIMAL(31,2)) END
        FROM timed) AS total_revenue,
       (SELECT CAST(sum(n) AS BIGINT) FROM per_day) AS total_orders,
       (SELECT {half_even_ratio("CAST(sum(total) * 100 AS HUGEINT)", "count(*)", 100)} FROM orders)
         AS avg_order_value,
       (SELECT {half_even_ratio("CAST(sum(n) * 100 AS HUGEINT)", "count(*)", 100)} FROM per_day)
         AS avg_daily_orders,
       (SELECT CAST(h AS INT) FROM per_hour ORDER BY n DESC, h ASC LIMIT 1) AS peak_hour,
       (SELECT item_name FROM items ORDER BY r DESC, item_name ASC LIMIT 1) AS top_item,
       (SELECT category_name FROM cats ORDER BY r DESC, category_name ASC LIMIT 1) AS top_category"""
