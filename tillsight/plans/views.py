"""The inner-join bases and the eight SQL views, registered over cleaned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import detail as detail_ops
from tillsight.operators import payments as payment_ops
from tillsight.operators import views as view_ops
from tillsight.plans.inputs import clean_lines, clean_orders, optional_raw, raw
from tillsight.plans.sql_common import WITH_CLEAN, WITH_SALES
from tillsight.session import Workspace, small_result
from tillsight.sources.tables import FILE_POSITION, read_table


def register_warehouse_views(spark: SparkSession, base: str,
                             keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> dict[str, DataFrame]:
    """Create the eight views over the cleaned tables.

    Callers that query several views pass ``keep``, which stores the cleaned orders and lines.
    """
    return view_ops.register_views(spark, {
        "orders": keep(clean_orders(spark, base)),
        "order_items": keep(clean_lines(spark, base)),
        "menu_items": optional_raw(spark, base, "menu_items"),
        "categories": optional_raw(spark, base, "menu_categories"),
    })


def _view(spark: SparkSession, base: str, name: str) -> DataFrame:
    return register_warehouse_views(spark, base)[name]


def sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned orders joined to their deduplicated lines."""
    return detail_ops.sales_lines(clean_orders(spark, base), clean_lines(spark, base))


def catalog_lines(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated lines with a known menu item and category."""
    return detail_ops.catalog_lines(clean_lines(spark, base), raw(spark, base, "menu_items"),
                                    raw(spark, base, "menu_categories"))


def kpi_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """(sales_date, orders_count, total_revenue) over orders joined to their lines; null dates group."""
    return _view(spark, base, "kpi_daily_revenue")


def kpi_average_order_value(spark: SparkSession, base: str) -> DataFrame:
    """(sales_date, average_order_value): the day's revenue over its distinct orders, unrounded."""
    return _view(spark, base, "kpi_average_order_value")


def kpi_revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """(category_name, total_revenue) over lines with a known menu item and category."""
    return _view(spark, base, "kpi_revenue_by_category")


def kpi_revenue_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """(sales_hour, orders_count, total_revenue) per hour of day."""
    return _view(spark, base, "kpi_revenue_per_hour")


def kpi_top_menu_items(spark: SparkSession, base: str) -> DataFrame:
    """(item_name, total_quantity, total_revenue) over lines with a known item, revenue first."""
    return _view(spark, base, "kpi_top_menu_items")


def kpi_weekday_vs_weekend(spark: SparkSession, base: str) -> DataFrame:
    """(day_type, orders_count, total_revenue): Saturday and Sunday against the other days."""
    return _view(spark, base, "kpi_weekday_vs_weekend")


def sales_trends_hourly(spark: SparkSession, base: str) -> DataFrame:
    """(sales_date, sales_hour, orders_count, total_revenue) in time order."""
    return _view(spark, base, "sales_trends_hourly")


def sales_weekday_vs_weekend(spark: SparkSession, base: str) -> DataFrame:
    """The weekday/weekend view under its second name (same rows)."""
    return _view(spark, base, "sales_weekday_vs_weekend")


def view_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Register the eight views and count the rows each returns."""
    with Workspace(spark) as space:
        counts = small_result(view_ops.view_row_counts(register_warehouse_views(spark, base, keep=space.keep)))
    register_warehouse_views(spark, base)  # the views stay and no longer read the stored tables
    return counts


def derive_payments(spark: SparkSession, base: str) -> DataFrame:
    """One expected payment per order with lines: the charged total at the order's earliest time."""
    return payment_ops.expected_payments(clean_orders(spark, base), clean_lines(spark, base))


def payment_method_mix(spark: SparkSession, base: str) -> DataFrame:
    """Payments per method and site, refunds apart; an order's site is that of its first row in file order."""
    orders = read_table(spark, base, "pos_orders", with_position=True)
    sites = orders.groupBy("order_id").agg(F.min_by("location", FILE_POSITION).alias("location"))
    return payment_ops.payment_method_mix(raw(spark, base, "payments"), sites)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Payments against expected totals, with a status per order."""
    return payment_ops.reconcile_payments(derive_payments(spark, base), raw(spark, base, "payments"))


# DuckDB statements of the same results, used by the tests.

SALES_LINES_SQL = WITH_SALES + "SELECT * FROM sales"

CATALOG_LINES_SQL = WITH_CLEAN + """
SELECT l.order_item_id, l.order_id, l.quantity, l.item_price, m.item_name, c.category_name
FROM lines_clean l JOIN menu_items m ON l.menu_item_id = m.menu_item_id
JOIN menu_categories c ON m.category_id = c.category_id"""

_SALES_REVENUE = "CAST(sum(quantity * item_price) AS DECIMAL(31,2))"

KPI_DAILY_REVENUE_SQL = WITH_SALES + f"""
SELECT CAST(order_timestamp AS DATE) AS sales_date, count(DISTINCT order_id) AS orders_count,
       {_SALES_REVENUE} AS total_revenue
FROM sales GROUP BY 1"""

KPI_AVERAGE_ORDER_VALUE_SQL = WITH_SALES + """
SELECT CAST(order_timestamp AS DATE) AS sales_date,
       CAST(sum(quantity * item_price) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM sales GROUP BY 1"""

KPI_REVENUE_BY_CATEGORY_SQL = WITH_CLEAN + """
SELECT c.category_name, CAST(sum(l.quantity * l.item_price) AS DECIMAL(31,2)) AS total_revenue
FROM lines_clean l JOIN menu_items m ON l.menu_item_id = m.menu_item_id
JOIN menu_categories c ON m.category_id = c.category_id GROUP BY 1"""

KPI_REVENUE_PER_HOUR_SQL = WITH_SALES + f"""
SELECT CAST(hour(order_timestamp) AS INT) AS sales_hour, count(DISTINCT order_id) AS orders_count,
       {_SALES_REVENUE} AS total_revenue
FROM sales GROUP BY 1"""

KPI_TOP_MENU_ITEMS_SQL = WITH_CLEAN + """
SELECT m.item_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.item_price) AS DECIMAL(31,2)) AS total_revenue
FROM lines_clean l JOIN menu_items m ON l.menu_item_id = m.menu_item_id
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS FIRST"""

KPI_WEEKDAY_VS_WEEKEND_SQL = WITH_SALES + f"""
SELECT CASE WHEN isodow(order_timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(DISTINCT order_id) AS orders_count, {_SALES_REVENUE} AS total_revenue
FROM sales GROUP BY 1"""

SALES_TRENDS_HOURLY_SQL = WITH_SALES + f"""
SELECT CAST(order_timestamp AS DATE) AS sales_date, CAST(hour(order_timestamp) AS INT) AS sales_hour,
       count(DISTINCT order_id) AS orders_count, {_SALES_REVENUE} AS total_revenue
FROM sales GROUP BY 1, 2 ORDER BY sales_date ASC NULLS FIRST, sales_hour ASC NULLS FIRST"""

SALES_WEEKDAY_VS_WEEKEND_SQL = KPI_WEEKDAY_VS_WEEKEND_SQL

VIEW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS cnt FROM ({sql})"
    for name, sql in [
        ("kpi_daily_revenue", KPI_DAILY_REVENUE_SQL),
        ("kpi_average_order_value", KPI_AVERAGE_ORDER_VALUE_SQL),
        ("kpi_revenue_by_category", KPI_REVENUE_BY_CATEGORY_SQL),
        ("kpi_revenue_per_hour", KPI_REVENUE_PER_HOUR_SQL),
        ("kpi_top_menu_items", KPI_TOP_MENU_ITEMS_SQL),
        ("kpi_weekday_vs_weekend", KPI_WEEKDAY_VS_WEEKEND_SQL),
        ("sales_trends_hourly", SALES_TRENDS_HOURLY_SQL),
        ("sales_weekday_vs_weekend", SALES_WEEKDAY_VS_WEEKEND_SQL),
    ])

DERIVE_PAYMENTS_SQL = WITH_SALES + """
SELECT order_id, CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(31,2)) AS expected_amount,
       min(order_timestamp) AS payment_timestamp
FROM sales GROUP BY order_id"""

PAYMENT_RECONCILIATION_SQL = WITH_SALES + """,
expected AS (SELECT order_id, CAST(coalesce(sum(quantity * item_price), 0) AS DECIMAL(31,2)) AS expected_amount
             FROM sales GROUP BY order_id),
paid AS (SELECT order_id, CAST(sum(payment_amount) AS DECIMAL(31,2)) AS paid_amount, count(*) AS payment_count
         FROM payments GROUP BY order_id)
SELECT coalesce(e.order_id, p.order_id) AS order_id, e.expected_amount, p.paid_amount,
       coalesce(p.payment_count, 0) AS payment_count,
       CASE WHEN e.order_id IS NULL THEN 'orphan_payment'
            WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN p.paid_amount IS NULL THEN 'short'
            WHEN p.paid_amount = e.expected_amount THEN 'matched'
            WHEN p.paid_amount < e.expected_amount THEN 'short'
            ELSE 'over' END AS status
FROM expected e FULL OUTER JOIN paid p ON e.order_id = p.order_id"""
