"""The order-line detail fact and the two inner-join bases of the SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.validate import require_columns

LINE_COLUMNS = ("order_item_id", "order_id", "menu_item_id", "quantity", "item_price")


def line_total(quantity: str = "quantity", price: str = "item_price"):
    """Charged amount of a line: quantity x price charged (decimal(21,2)); null if either is null."""
    return F.col(quantity) * F.col(price)


def order_detail(
    lines: DataFrame,
    orders: DataFrame,
    menu_items: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """One row per (line, matching order row), enriched with menu attributes.

    ``lines`` are deduplicated order lines and ``orders`` validated orders whose
    ``order_timestamp`` is already parsed.  Lines LEFT JOIN orders on order_id,
    so a line with no order keeps null order columns and a repeated order row
    repeats the line.  item_name / category_id come from ``menu_items`` and
    category_name from ``categories`` when those are given; keys match only
    when equal and non-null.

    The order join is a shuffle join on order_id (both sides grow with the
    data); the menu tables are joined after the shuffle, so the shuffled rows
    stay narrow, and Spark broadcasts them while they are small.
    """
    require_columns(lines, LINE_COLUMNS)
    require_columns(orders, ("order_id", "order_timestamp"))
    o = orders.select(
        F.col("order_id").alias("_o_id"),
        F.col("order_timestamp").alias("_o_ts"),
        F.col("location").alias("_o_loc") if "location" in orders.columns else F.lit(None).cast("string").alias("_o_loc"),
    )
    detail = (lines.select(*LINE_COLUMNS)
              .join(o, F.col("order_id") == F.col("_o_id"), "left")
              .select(*LINE_COLUMNS,
                      F.col("_o_ts").alias("order_timestamp"),
                      F.col("_o_loc").alias("location"),
                      line_total().alias("line_total")))
    if menu_items is not None:
        m = menu_items.select(
            F.col("menu_item_id").alias("_m_id"), "item_name", "category_id")
        detail = (detail.join(m, F.col("menu_item_id") == F.col("_m_id"), "left").drop("_m_id"))
        if categories is not None:
            c = categories.select(
                F.col("category_id").alias("_c_id"), "category_name")
            detail = detail.join(c, F.col("category_id") == F.col("_c_id"), "left").drop("_c_id")
        else:
            detail = detail.withColumn("category_name", F.lit(None).cast("string"))
    else:
        detail = detail.withColumns({
            "item_name": F.lit(None).cast("string"),
            "category_id": F.lit(None).cast("bigint"),
            "category_name": F.lit(None).cast("string"),
        })
    return detail


def order_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order_id with lines, matching order row): the order-level grain of the detail.

    ``line_total`` here is the sum of the order's line totals (null when all
    are null), so every KPI that only reads order time, site, order id and
    revenue gives the same result on this table as on the line-level detail.
    Lines are summed per order_id before the join: the shuffle carries
    partial sums (one row per order per task) instead of every line, and the
    join reuses that partitioning.  Orders are matched as in
    :func:`order_detail` (left join; no match gives null time and site).
    """
    require_columns(lines, ("order_id", "quantity", "item_price"))
    require_columns(orders, ("order_id", "order_timestamp"))
    totals = (lines.groupBy("order_id")
              .agg(F.sum(line_total()).cast("decimal(31,2)").alias("line_total")))
    o = orders.select(
        F.col("order_id").alias("_o_id"),
        F.col("order_timestamp").alias("_o_ts"),
        F.col("location").alias("_o_loc") if "location" in orders.columns else F.lit(None).cast("string").alias("_o_loc"))
    return (totals.join(o, F.col("order_id") == F.col("_o_id"), "left")
            .select("order_id", F.col("_o_ts").alias("order_timestamp"), F.col("_o_loc").alias("location"),
                    "line_total"))


def sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned orders INNER JOIN deduplicated lines on order_id (base of the time views)."""
    o = orders.select("order_id", "order_timestamp", "location", "order_status")
    li = lines.select(F.col("order_id").alias("_l_order_id"), "order_item_id",
                      "menu_item_id", "quantity", "item_price")
    return (o.join(li, F.col("order_id") == F.col("_l_order_id"), "inner")
            .select("order_id", "order_timestamp", "location", "order_status",
                    "order_item_id", "menu_item_id", "quantity", "item_price"))


def catalog_lines(lines: DataFrame, menu_items: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Deduplicated lines INNER JOIN menu items (INNER JOIN categories when given)."""
    m = menu_items.select(
        F.col("menu_item_id").alias("_m_id"), "item_name", "category_id")
    out = lines.join(m, F.col("menu_item_id") == F.col("_m_id"), "inner")
    if categories is not None:
        c = categories.select(F.col("category_id").alias("_c_id"), "category_name")
        out = out.join(c, F.col("category_id") == F.col("_c_id"), "inner")
    else:
        out = out.withColumn("category_name", F.lit(None).cast("string"))
    return out.select("order_item_id", "order_id", "quantity", "item_price", "item_name", "category_name")
