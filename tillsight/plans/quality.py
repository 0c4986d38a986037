"""Integrity jobs: the warehouse constraints checked over the tables as loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cascade, integrity
from tillsight.plans.inputs import loaded_tables, output_root, raw
from tillsight.plans.sql_common import LINES_CLEAN_CTE, ORDERS_CLEAN_CTE
from tillsight.session import Workspace, small_result
from tillsight.sources.files import write_table

CHECKED_TABLES = ("menu_categories", "menu_items", "guests", "staff_members", "pos_orders",
                  "order_lines", "payments", "inventory_usage", "restaurant_listings")


def _summary(spark: SparkSession, base: str, check: str) -> DataFrame:
    """Counts per rule of one check; the offending rows are written to ``violations/CHECK/TABLE``."""
    with Workspace(spark) as space:
        tables = loaded_tables(spark, base, CHECKED_TABLES, keep=lambda _, df: space.keep(df))
        for name, rows in offending_rows(tables, check).items():
            write_table(rows, f"{output_root(spark, base)}/violations/{check}/{name}")
        return small_result(integrity.integrity_summary(tables, (check,)).drop("check"))


def offending_rows(tables: dict[str, DataFrame], check: str) -> dict[str, DataFrame]:
    """By table, the rows that break rules of ``check``, with the rules' names in ``rules``.

    A row that breaks several unique or foreign-key rules comes once for each.
    """
    found: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame, rule: str) -> None:
        rows = rows.select(*tables[name].columns, F.array(F.lit(rule)).alias("rules"))
        found[name] = found[name].unionByName(rows) if name in found else rows

    if check == "unique":
        for name, df in tables.items():
            for column in integrity.UNIQUE_RULES.get(name, ()):
                add(name, integrity.unique_violations(df, column), f"unique:{column}")
    elif check == "foreign_key":
        for child, column, parent, key in integrity.FOREIGN_KEY_RULES:
            if child in tables and parent in tables:
                add(child, integrity.foreign_key_violations(tables[child], column, tables[parent], key),
                    f"fk:{column}->{parent}")
    else:
        for name, df in tables.items():
            if integrity.row_rules(name, (check,)):
                found[name] = integrity.row_rule_violations(df, name, (check,))
    return found


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Nulls in every mandatory column."""
    return _summary(spark, base, "not_null")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Rows sharing a primary or unique key value."""
    return _summary(spark, base, "unique")


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose reference has no parent."""
    return _summary(spark, base, "foreign_key")


def check_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking the value checks."""
    return _summary(spark, base, "range")


def check_type_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Values that would not fit the warehouse column types."""
    return _summary(spark, base, "type_bound")


def integrity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every integrity rule in one report (orders and lines are cleaned once)."""
    with Workspace(spark) as space:
        tables = loaded_tables(spark, base, CHECKED_TABLES, keep=lambda _, df: space.keep(df))
        return small_result(integrity.integrity_summary(tables))


def cascade_delete(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove cancelled orders with their lines and payments; write the survivors.

    Returns (table_name, kept_rows, removed_rows) per table.
    """
    tables = {name: raw(spark, base, name) for name in ("pos_orders", "order_lines", "payments")}
    marked = cascade.mark_cascade(tables, {"pos_orders": F.col("order_status") == "cancelled"})
    root, report = out or f"{output_root(spark, base)}/after_cascade", []
    for name, df in marked.items():
        seen = Observation(name)
        counted = df.observe(seen, F.count_if(~F.col("_gone")).alias("kept"), F.count_if("_gone").alias("removed"))
        write_table(cascade.survivors({name: counted})[name], f"{root}/{name}")
        report.append((name, seen.get["kept"], seen.get["removed"]))
    return spark.createDataFrame(report, "table_name string, kept_rows bigint, removed_rows bigint")


# DuckDB statements of the same results, used by the tests.

_LOADED = {"pos_orders": "orders_clean", "order_lines": "lines_clean"}
_PREFIX = "WITH " + ",".join([ORDERS_CLEAN_CTE, LINES_CLEAN_CTE]) + "\n"


def _t(table: str) -> str:
    return _LOADED.get(table, table)


def _row(check: str, table: str, rule: str, count_sql: str) -> str:
    return (f"SELECT '{check}' AS \"check\", '{table}' AS table_name, '{rule}' AS rule, "
            f"CAST(({count_sql}) AS BIGINT) AS violations")


def _not_null_rows() -> list[str]:
    return [_row("not_null", t, f"not_null:{c}", f"SELECT count(*) FROM {_t(t)} WHERE {c} IS NULL")
            for t, cols in integrity.NOT_NULL_RULES.items() for c in cols]


def _unique_rows() -> list[str]:
    return [_row("unique", t, f"unique:{c}",
                 f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {_t(t)} "
                 f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
            for t, cols in integrity.UNIQUE_RULES.items() for c in cols]


def _fk_rows() -> list[str]:
    return [_row("foreign_key", child, f"fk:{col}->{parent}",
                 f"SELECT count(*) FROM {_t(child)} ch WHERE ch.{col} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM {_t(parent)} p WHERE p.{key} = ch.{col})")
            for child, col, parent, key in integrity.FOREIGN_KEY_RULES]


def _range_rows() -> list[str]:
    return [_row("range", t, rule, f"SELECT count(*) FROM {_t(t)} WHERE ({pred}) = false")
            for t, rule, pred in integrity.RANGE_RULES]


def _type_rows() -> list[str]:
    rows = [_row("type_bound", t, f"len:{c}<={n}", f"SELECT count(*) FROM {_t(t)} WHERE length({c}) > {n}")
            for t, cols in integrity.LENGTH_RULES.items() for c, n in cols]
    rows += [_row("type_bound", t, f"num:{c}",
                  f"SELECT count(*) FROM {_t(t)} WHERE abs(round({c}, {s})) >= {10 ** (p - s)}")
             for t, cols in integrity.NUMERIC_RULES.items() for c, p, s in cols]
    return rows


def _union(rows: list[str], with_check: bool) -> str:
    body = "\nUNION ALL\n".join(rows)
    if with_check:
        return _PREFIX + body
    return _PREFIX + f"SELECT table_name, rule, violations FROM ({body})"


CHECK_NOT_NULL_SQL = _union(_not_null_rows(), False)
CHECK_UNIQUE_SQL = _union(_unique_rows(), False)
CHECK_FOREIGN_KEYS_SQL = _union(_fk_rows(), False)
CHECK_RANGES_SQL = _union(_range_rows(), False)
CHECK_TYPE_BOUNDS_SQL = _union(_type_rows(), False)
INTEGRITY_SUMMARY_SQL = _union(
    _not_null_rows() + _unique_rows() + _fk_rows() + _range_rows() + _type_rows(), True)

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT order_id FROM pos_orders WHERE order_status = 'cancelled')
SELECT 'pos_orders' AS table_name,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM gone) OR order_id IS NULL) AS kept_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)) AS removed_rows FROM pos_orders
UNION ALL
SELECT 'order_lines',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM gone) OR order_id IS NULL),
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)) FROM order_lines
UNION ALL
SELECT 'payments',
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM gone) OR order_id IS NULL),
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)) FROM payments"""

