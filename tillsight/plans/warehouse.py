"""The warehouse under its declared constraints: sound rows in named tables, the eight views, refused rows aside."""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators import constraints
from tillsight.operators.clean import keep_first, normalize_timestamps
from tillsight.operators.validate import validate_orders
from tillsight.plans.inputs import output_root
from tillsight.schemas import RAW_TABLES, WAREHOUSE_TABLES
from tillsight.session import Workspace
from tillsight.sources.tables import FILE_POSITION, read_table
from tillsight.sources.warehouse import Layout, buckets_for, month_of, publish

DATABASE = "warehouse"

_ORDERS = """
SELECT {columns}, {measures} FROM {{db}}.order_takings GROUP BY ALL"""
_MEASURES = "count(DISTINCT order_id) AS orders_count, CAST(sum(takings) AS DECIMAL(31,2)) AS total_revenue"
_DAY_TYPE = "CASE WHEN weekday(at) >= 5 THEN 'weekend' ELSE 'weekday' END AS day_type"

# The stored views, each over the tables and the views before it.
VIEW_SQL: dict[str, str] = {
    "orders": "SELECT order_id, customer_id, staff_id, order_timestamp, order_status, location FROM {db}.orders_by_month",
    "order_takings": """
SELECT o.order_id, o.order_timestamp AS at, l.takings
FROM {db}.orders o JOIN (SELECT order_id, sum(quantity * item_price) AS takings FROM {db}.order_items GROUP BY order_id) l
ON o.order_id = l.order_id""",
    "kpi_daily_revenue": _ORDERS.format(columns="to_date(at) AS sales_date", measures=_MEASURES),
    "kpi_average_order_value": """
SELECT sales_date, try_divide(CAST(total_revenue AS DOUBLE), orders_count) AS average_order_value FROM {db}.kpi_daily_revenue""",
    "kpi_revenue_by_category": """
SELECT c.category_name, CAST(sum(l.quantity * l.item_price) AS DECIMAL(31,2)) AS total_revenue
FROM {db}.order_items l JOIN {db}.menu_items m ON l.menu_item_id = m.menu_item_id
JOIN {db}.categories c ON m.category_id = c.category_id GROUP BY c.category_name""",
    "kpi_revenue_per_hour": _ORDERS.format(columns="hour(at) AS sales_hour", measures=_MEASURES),
    "kpi_top_menu_items": """
SELECT m.item_name, sum(l.quantity) AS total_quantity, CAST(sum(l.quantity * l.item_price) AS DECIMAL(31,2)) AS total_revenue
FROM {db}.order_items l JOIN {db}.menu_items m ON l.menu_item_id = m.menu_item_id
GROUP BY m.item_name ORDER BY total_revenue DESC NULLS LAST, item_name""",
    "kpi_weekday_vs_weekend": _ORDERS.format(columns=_DAY_TYPE, measures=_MEASURES),
    "sales_trends_hourly": _ORDERS.format(columns="to_date(at) AS sales_date, hour(at) AS sales_hour", measures=_MEASURES)
                           + " ORDER BY sales_date, sales_hour",
    "sales_weekday_vs_weekend": _ORDERS.format(columns=_DAY_TYPE, measures=_MEASURES),
}


def positioned_sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The cleaned sources of the warehouse tables, each row with its place in the files; absent ones are empty."""
    found = {}
    for source, _ in WAREHOUSE_TABLES.values():
        rows = read_table(spark, base, source, required=False, with_position=True)
        if rows is None:
            declared = ", ".join(f"{c} {t}" for c, t in RAW_TABLES[source])
            rows = spark.createDataFrame([], f"{declared}, {FILE_POSITION} struct<file: string, row: bigint>")
        found[source] = rows
    found["pos_orders"] = normalize_timestamps(validate_orders(found["pos_orders"]))
    found["order_lines"] = keep_first(found["order_lines"].repartition("order_item_id"), ["order_item_id"], [FILE_POSITION])
    return found


def constrained_warehouse_load(spark: SparkSession, base: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """Load the warehouse as its constraints demand, row by row in file order, parents before children.

    Accepted rows go to the tables of ``WAREHOUSE_TABLES``, refused ones to
    ``refused_NAME`` with the rules that they break.  Orders are stored by month and, like
    their lines and payments, split by order id.  All tables and the views of ``VIEW_SQL`` are published
    together in ``root``/constrained, where later sessions open them with
    :func:`tillsight.sources.warehouse.open_warehouse`.

    Returns one row for each refused row and rule: table_name, row_id, rule.
    """
    root = f"{root or output_root(spark, base)}/constrained"
    with Workspace(spark) as space:
        accepted: dict[str, DataFrame] = {}
        tables: dict[str, tuple[DataFrame, Layout]] = {}
        sources = positioned_sources(spark, base)
        for source, _ in WAREHOUSE_TABLES.values():
            judged = constraints.judge(source, sources[source], FILE_POSITION, accepted, space)
            accepted[source] = judged.accepted
            sources[source] = judged.refused
        buckets = buckets_for(accepted["order_lines"].count())
        for table, (source, ddl) in WAREHOUSE_TABLES.items():
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl).fields]
            rows, name, layout = accepted[source].select(*columns), table, Layout()
            if table == "orders":
                rows, name = rows.withColumn("order_month", month_of("order_timestamp")), "orders_by_month"
                layout = Layout(("order_month",), "order_id", buckets, "order_timestamp")
            elif table in ("order_items", "payments"):
                layout = Layout((), "order_id", buckets)
            tables[name] = rows, layout
            tables[f"refused_{table}"] = sources[source], Layout()
        publish(spark, root, tables, VIEW_SQL, database)
    refused = [spark.table(f"{database}.refused_{table}").select(
        F.lit(source).alias("table_name"), F.col(RAW_TABLES[source][0][0]).cast("bigint").alias("row_id"),
        F.explode("rules").alias("rule")) for table, (source, _) in WAREHOUSE_TABLES.items()]
    return functools.reduce(DataFrame.unionByName, refused)


def orders_of_day(spark: SparkSession, day: datetime.date, database: str = DATABASE) -> DataFrame:
    """The accepted orders of one day; only the files of its month are read, and of those only the parts near the day."""
    start = F.lit(day).cast("timestamp_ntz")
    return (spark.table(f"{database}.orders_by_month").where(F.col("order_month") == F.lit(day.replace(day=1)))
            .where((F.col("order_timestamp") >= start) & (F.col("order_timestamp") < start + F.expr("INTERVAL 1 DAY")))
            .drop("order_month"))
