"""Cleaning, validation and profiling jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import clean, profile, validate
from tillsight.plans.inputs import clean_lines, output_root, raw
from tillsight.plans.sql_common import LINES_CLEAN_CTE, ORDERS_CLEAN_CTE, TS_SHAPE, WS
from tillsight.schemas import RAW_TABLES, SALES_TABLES
from tillsight.sources.files import write_table


def validate_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders that carry timestamp text."""
    return validate.validate_orders(raw(spark, base, "pos_orders"))


def validate_menu_items(spark: SparkSession, base: str) -> DataFrame:
    """Menu items that have a name and a price."""
    return validate.validate_menu_items(raw(spark, base, "menu_items"))


def normalize_order_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Every order row with its timestamp text parsed (null where it does not parse)."""
    return clean.normalize_timestamps(raw(spark, base, "pos_orders"))


def deduplicate_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """First row per order_item_id in file order."""
    return clean_lines(spark, base)


def timestamp_parse_failures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the orders whose timestamp text does not parse to a quarantine table and return it."""
    failures = clean.timestamp_parse_failures(validate.validate_orders(raw(spark, base, "pos_orders")))
    path = out or f"{output_root(spark, base)}/quarantine/order_timestamps"
    write_table(failures, path)
    return spark.read.parquet(path)


def apply_defaults(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Orders with database defaults filled for omitted columns: (order_id, order_status).

    The guests, with the job's start time as created_at when the column is
    absent, are written to ``with_defaults/guests``.
    """
    if raw(spark, base, "guests", required=False) is not None:
        write_table(guests_with_defaults(spark, base), out or f"{output_root(spark, base)}/with_defaults/guests")
    orders = clean.apply_defaults(raw(spark, base, "pos_orders"), clean.order_defaults())
    return orders.select("order_id", "order_status")


def guests_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Guests with created_at filled by the job's start time when the column is absent."""
    return clean.apply_defaults(raw(spark, base, "guests"), clean.guest_defaults())


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Column types and non-null counts of the orders before and after validation."""
    orders = raw(spark, base, "pos_orders")
    return profile.validation_report(orders, validate.validate_orders(orders))


def raw_data_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row, null-cell and duplicate-row counts of the seven raw sales tables."""
    tables = {}
    for name in SALES_TABLES:
        df = raw(spark, base, name, required=False)
        if df is not None:
            tables[name] = df
    return profile.tables_profile(tables)


def items_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Named menu items per category."""
    return profile.items_per_category(raw(spark, base, "menu_items"), raw(spark, base, "menu_categories"))


def catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    """Menu rows and distinct category names."""
    return profile.catalog_summary(raw(spark, base, "menu_items"), raw(spark, base, "menu_categories"))


# DuckDB statements of the same results, used by the tests.

VALIDATE_ORDERS_SQL = "SELECT * FROM pos_orders WHERE order_timestamp IS NOT NULL"

VALIDATE_MENU_ITEMS_SQL = "SELECT * FROM menu_items WHERE item_name IS NOT NULL AND unit_price IS NOT NULL"

NORMALIZE_ORDER_TIMESTAMPS_SQL = rf"""
SELECT order_id, customer_id, staff_id,
       CASE WHEN regexp_full_match(t, '{TS_SHAPE}') THEN try_cast(t AS TIMESTAMP) END AS order_timestamp,
       order_status, location
FROM (SELECT *, regexp_replace(order_timestamp, '^{WS}+|{WS}+$', '', 'g') AS t FROM pos_orders)"""

DEDUPLICATE_ORDER_LINES_SQL = "WITH " + LINES_CLEAN_CTE + "\nSELECT * FROM lines_clean"

TIMESTAMP_PARSE_FAILURES_SQL = rf"""
SELECT order_id, order_timestamp AS raw_timestamp
FROM (SELECT *, regexp_replace(order_timestamp, '^{WS}+|{WS}+$', '', 'g') AS t FROM pos_orders)
WHERE order_timestamp IS NOT NULL
  AND (NOT regexp_full_match(t, '{TS_SHAPE}') OR try_cast(t AS TIMESTAMP) IS NULL)"""

APPLY_DEFAULTS_SQL = "SELECT order_id, order_status FROM pos_orders"

ITEMS_PER_CATEGORY_SQL = """
SELECT c.category_name, count(m.item_name) AS item_count
FROM menu_items m JOIN menu_categories c ON m.category_id = c.category_id
GROUP BY c.category_name"""

CATALOG_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM menu_items) AS item_count,
       (SELECT count(DISTINCT category_name) FROM menu_categories) AS category_count"""


def _audit_sql(table: str, columns: list[str]) -> str:
    nulls = " + ".join(f"CAST(\"{c}\" IS NULL AS BIGINT)" for c in columns)
    cols = ", ".join(f'"{c}"' for c in columns)
    return (f"SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, "
            f"CAST(sum(n * nc) AS BIGINT) AS null_cells, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows "
            f"FROM (SELECT count(*) AS n, any_value({nulls}) AS nc FROM {table} GROUP BY {cols})")


def raw_data_audit_sql() -> str:
    return "\nUNION ALL\n".join(_audit_sql(t, [c for c, _ in RAW_TABLES[t]]) for t in SALES_TABLES)


RAW_DATA_AUDIT_SQL = raw_data_audit_sql()

ORDERS_CLEAN_SQL = "WITH " + ORDERS_CLEAN_CTE + "\nSELECT * FROM orders_clean"


_REPORT_COLUMNS = [("order_id", "bigint"), ("customer_id", "bigint"), ("staff_id", "bigint"),
                   ("order_timestamp", "string"), ("order_status", "string"), ("location", "string")]

VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS row_count FROM pos_orders{where}"
    for stage, where in (("before", ""), ("after", " WHERE order_timestamp IS NOT NULL"))
    for c, t in _REPORT_COLUMNS)
