"""Dashboard figures derived from the KPI tables."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import MONEY_SUM, round_half_even_ratio, year_month, zero_if_null_sum


def combine_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a join.

    The rows are stacked (missing columns null) and folded by one global
    aggregate that takes each column's only non-null value.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def category_share(by_category: DataFrame) -> DataFrame:
    """Add revenue_pct = revenue / total * 100, rounded half to even to 1 decimal.

    The input is already reduced to one row per category, so the grand total
    is a window over that small table.  Null when the total is 0.
    """
    total = F.sum("total_revenue").over(Window.partitionBy())
    out = by_category.withColumn("_total", total).withColumn(
        "revenue_pct",
        round_half_even_ratio(F.col("total_revenue") * 100 * 1000, F.col("_total") * 100, 10))
    return (out.drop("_total")
            .orderBy(F.desc("total_revenue"), F.asc("category_name")))


def top_n(ranked: DataFrame, n: int = 10, value: str = "total_revenue", name: str = "item_name") -> DataFrame:
    """The first ``n`` rows by value descending, then name ascending (a top-k, not a full sort)."""
    return ranked.orderBy(F.desc(value), F.asc(name)).limit(n)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table in key order (the first column when no key is given)."""
    keys = order_by or [df.columns[0]]
    return df.orderBy(*keys).limit(n)


def executive_summary(
    daily: DataFrame,
    per_day_orders: DataFrame,
    aov: DataFrame,
    peaks: DataFrame,
    items: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """One row: total_revenue, total_orders, avg_order_value, avg_daily_orders,
    peak_hour, top_item, top_category.

    Each figure is a global aggregate of a KPI table; first rows are picked with
    ``min_by`` on the KPI's own order (ties by ascending key).
    """
    parts = [
        daily.agg(F.sum("total_revenue").alias("total_revenue")),
        per_day_orders.agg(
            F.sum("orders_count").cast("bigint").alias("total_orders"),
            round_half_even_ratio(F.sum("orders_count") * 100, F.count(F.lit(1)), 100).alias("avg_daily_orders")),
        aov.agg(F.max("average_order_value").alias("avg_order_value")),
        peaks.agg(F.min_by("hour", F.struct(-F.col("orders_count"), F.col("hour"))).alias("peak_hour")),
        items.agg(F.min_by("item_name", F.struct(-F.col("total_revenue"), F.col("item_name"))).alias("top_item")),
        categories.agg(F.min_by("category_name", F.struct(-F.col("total_revenue"), F.col("category_name")))
                       .alias("top_category")),
    ]
    row = combine_single_rows(parts)
    return row.select(
        F.col("total_revenue").cast("decimal(31,2)").alias("total_revenue"),
        "total_orders", "avg_order_value", "avg_daily_orders",
        F.col("peak_hour").cast("int").alias("peak_hour"), "top_item", "top_category")


CUBE_DIMENSIONS = ("year_month", "location", "category_name")


def _first_in_subtotals(before: str) -> Column:
    """Bit g is set if no row of ``before`` belongs to the same row of the subtotal with grouping id g."""
    def bit(g: int) -> Column:
        kept = [c for i, c in enumerate(reversed(CUBE_DIMENSIONS)) if not g >> i & 1]
        seen = F.exists(before, lambda row: functools.reduce(
            Column.__and__, [row[c].eqNullSafe(F.col(c)) for c in kept], F.lit(True)))
        return F.when(seen, 0).otherwise(1 << g)

    return functools.reduce(Column.__add__, [bit(g) for g in range(1 << len(CUBE_DIMENSIONS))])


def sales_cube(detail: DataFrame) -> DataFrame:
    """Orders, quantity and revenue for every combination of month, site and category, with all subtotals.

    ``grouped_by`` names the dimensions of a row ("total" for none), which tells
    a subtotal from a missing site or category.  An order's lines are summed
    per combination first, before each row is repeated for the subtotals.

    An order counts once in each subtotal, on the first of its combinations that
    belongs there.  These are marked while the order's rows are together, so no
    task has to remember the orders of a subtotal.
    """
    per_order = (detail.where("order_timestamp is not null")
                 .groupBy("order_id", year_month("order_timestamp").alias("year_month"), "location", "category_name")
                 .agg(F.sum("quantity").alias("quantity"), F.sum("line_total").cast(MONEY_SUM).alias("revenue")))
    before = (Window.partitionBy("order_id").orderBy(*CUBE_DIMENSIONS)
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = per_order.withColumn("_before", F.collect_list(F.struct(*CUBE_DIMENSIONS)).over(before))
    marked = marked.withColumn("_first_in", _first_in_subtotals("_before")).drop("_before", "order_id")
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS])
    return (marked.cube(*CUBE_DIMENSIONS)
            .agg(names.alias("names"), F.sum(F.getbit("_first_in", F.grouping_id().cast("int"))).alias("orders_count"),
                 zero_if_null_sum("quantity", "bigint").alias("total_quantity"),
                 zero_if_null_sum("revenue").alias("total_revenue"))
            .select(F.when(F.col("names") == "", "total").otherwise(F.col("names")).alias("grouped_by"),
                    *CUBE_DIMENSIONS, "orders_count", "total_quantity", "total_revenue"))
