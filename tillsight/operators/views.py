"""The eight reporting views over the cleaned sales tables.

The views about orders share one base: every order with what its lines came
to.  Lines are added up per order before the join, so a view moves one row per
order.  Joins are inner, null group keys form their own group, and a sum of
nothing is null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

MONEY = "decimal(31,2)"


def _charged() -> Column:
    return F.sum(F.col("quantity") * F.col("item_price")).alias("takings")


def order_takings(tables: Tables) -> DataFrame:
    """(order_id, at, takings) for every order row that has lines."""
    takings = tables["order_items"].groupBy("order_id").agg(_charged())
    return tables["orders"].select("order_id", F.col("order_timestamp").alias("at")).join(takings, "order_id")


def menu_sales(tables: Tables) -> DataFrame:
    """(item_name, category_id, sold, takings) for every menu row whose item was sold."""
    sold = tables["order_items"].groupBy("menu_item_id").agg(F.sum("quantity").alias("sold"), _charged())
    return tables["menu_items"].join(sold, "menu_item_id").select("item_name", "category_id", "sold", "takings")


def _revenue() -> Column:
    return F.sum("takings").cast(MONEY).alias("total_revenue")


def _orders_by(**keys: Callable[[], Column]) -> Callable[[Tables], DataFrame]:
    """A view of distinct orders and revenue for each value of ``keys``."""
    def view(tables: Tables) -> DataFrame:
        grouped = order_takings(tables).groupBy(*[key().alias(name) for name, key in keys.items()])
        return grouped.agg(F.count_distinct("order_id").alias("orders_count"), _revenue())
    return view


def _date() -> Column:
    return F.to_date("at")


def _hour() -> Column:
    return F.hour("at")


def _day_type() -> Column:
    return F.when(F.weekday("at") >= 5, "weekend").otherwise("weekday")


daily_orders = _orders_by(sales_date=_date)
hourly_orders = _orders_by(sales_date=_date, sales_hour=_hour)
orders_by_day_type = _orders_by(day_type=_day_type)


def average_order_value(tables: Tables) -> DataFrame:
    value = F.try_divide(F.col("total_revenue").cast("double"), F.col("orders_count"))
    return daily_orders(tables).select("sales_date", value.alias("average_order_value"))


def revenue_by_category(tables: Tables) -> DataFrame:
    return menu_sales(tables).join(tables["categories"], "category_id").groupBy("category_name").agg(_revenue())


def top_menu_items(tables: Tables) -> DataFrame:
    return (menu_sales(tables).groupBy("item_name").agg(F.sum("sold").alias("total_quantity"), _revenue())
            .orderBy(F.desc_nulls_last("total_revenue"), "item_name"))


VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "kpi_daily_revenue": daily_orders,
    "kpi_average_order_value": average_order_value,
    "kpi_revenue_by_category": revenue_by_category,
    "kpi_revenue_per_hour": _orders_by(sales_hour=_hour),
    "kpi_top_menu_items": top_menu_items,
    "kpi_weekday_vs_weekend": orders_by_day_type,
    "sales_trends_hourly": lambda tables: hourly_orders(tables).orderBy("sales_date", "sales_hour"),
    "sales_weekday_vs_weekend": orders_by_day_type,
}


class ViewCreationError(RuntimeError):
    """A view could not be created; the run stops instead of skipping it."""


def register_views(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Create or replace every view by name over ``tables``; fail on the first one that cannot be created.

    ``tables`` holds ``orders`` (validated, times parsed), ``order_items``
    (deduplicated), ``menu_items`` and ``categories``.  Only the views take names in
    the session; a caller's own views of the tables' names stay.

    Returns the views by name.  Jobs go on with these, as another job of the session may replace the names at any time.
    """
    views = {}
    for name, view in VIEWS.items():
        try:
            views[name] = view(tables)
            views[name].createOrReplaceTempView(name)
        except AnalysisException as exc:
            raise ViewCreationError(f"cannot create view {name}: {exc}") from exc
    return views


def sql_query(spark: SparkSession, query: str) -> DataFrame:
    """The result of any SELECT over the registered views and the session's tables, as a lazy DataFrame."""
    return spark.sql(query)


def view_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    """(view_name, cnt) for each of the views that :func:`register_views` returned, zero counts included."""
    frames = [view.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("view_name"), "cnt")
              for name, view in views.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
