"""Integrity rules of the warehouse schema, run as set-based Spark jobs.

Parquet tables cannot enforce NOT NULL / UNIQUE / FOREIGN KEY / CHECK
constraints, so each constraint becomes a job that counts (and can return)
the rows breaking it.  Summaries are ``(table_name, rule, violations)``.

Row-local rules (not null, ranges, type bounds) are counted for all columns
of a table in a single aggregation pass.  Key rules first reduce the table to
one row per key value (partial aggregation, so a hot key costs one row per
task), and only the small set of offending keys is joined back to rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Mandatory columns (NOT NULL in the warehouse DDL), per raw table.
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "menu_categories": ("category_id", "category_name"),
    "menu_items": ("menu_item_id", "category_id", "item_name", "unit_price"),
    "guests": ("customer_id", "created_at"),
    "staff_members": ("staff_id",),
    "pos_orders": ("order_id", "order_timestamp", "order_status"),
    "order_lines": ("order_item_id", "order_id", "menu_item_id", "quantity", "item_price"),
    "payments": ("payment_id", "order_id", "payment_method", "payment_amount", "payment_timestamp"),
    "inventory_usage": ("inventory_usage_id", "menu_item_id", "usage_date", "quantity_used"),
    "restaurant_listings": ("restaurant_id", "restaurant_name"),
}

# Primary keys (first column) and UNIQUE columns.
UNIQUE_RULES: dict[str, tuple[str, ...]] = {
    "menu_categories": ("category_id", "category_name"),
    "menu_items": ("menu_item_id",),
    "guests": ("customer_id", "email"),
    "staff_members": ("staff_id",),
    "pos_orders": ("order_id",),
    "order_lines": ("order_item_id",),
    "payments": ("payment_id",),
    "inventory_usage": ("inventory_usage_id",),
    "restaurant_listings": ("restaurant_id",),
}

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEY_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("menu_items", "category_id", "menu_categories", "category_id"),
    ("pos_orders", "customer_id", "guests", "customer_id"),
    ("pos_orders", "staff_id", "staff_members", "staff_id"),
    ("order_lines", "order_id", "pos_orders", "order_id"),
    ("order_lines", "menu_item_id", "menu_items", "menu_item_id"),
    ("payments", "order_id", "pos_orders", "order_id"),
    ("inventory_usage", "menu_item_id", "menu_items", "menu_item_id"),
)

# CHECK constraints: (table, rule name, predicate SQL that must hold).
RANGE_RULES: tuple[tuple[str, str, str], ...] = (
    ("menu_items", "range:unit_price>=0", "unit_price >= 0"),
    ("order_lines", "range:quantity>0", "quantity > 0"),
    ("order_lines", "range:item_price>=0", "item_price >= 0"),
    ("payments", "range:payment_amount>=0", "payment_amount >= 0"),
    ("inventory_usage", "range:quantity_used>=0", "quantity_used >= 0"),
)

# VARCHAR(n) limits of the warehouse DDL: table -> ((column, max characters), ...).
LENGTH_RULES: dict[str, tuple[tuple[str, int], ...]] = {
    "guests": (("first_name", 100), ("last_name", 100), ("email", 255), ("phone", 50)),
    "staff_members": (("first_name", 100), ("last_name", 100), ("role", 100)),
    "menu_categories": (("category_name", 100),),
    "menu_items": (("item_name", 150),),
    "pos_orders": (("order_status", 50), ("location", 100)),
    "payments": (("payment_method", 50),),
    "inventory_usage": (("unit", 50),),
    "restaurant_listings": (
        ("restaurant_name", 255), ("city", 100), ("locality", 150), ("locality_verbose", 200),
        ("currency", 50), ("rating_color", 50), ("rating_text", 50),
    ),
}

# NUMERIC(p, s) columns of the warehouse DDL: table -> ((column, p, s), ...).
NUMERIC_RULES: dict[str, tuple[tuple[str, int, int], ...]] = {
    "menu_items": (("unit_price", 10, 2),),
    "order_lines": (("item_price", 10, 2),),
    "payments": (("payment_amount", 10, 2),),
    "inventory_usage": (("quantity_used", 10, 2),),
    "restaurant_listings": (
        ("average_cost_for_two", 10, 2), ("longitude", 11, 6), ("latitude", 11, 6),
        ("aggregate_rating", 3, 1),
    ),
}

CHECK_NAMES = ("not_null", "unique", "foreign_key", "range", "type_bound")


@dataclass(frozen=True)
class RowRule:
    """A rule decided by one row alone: ``broken`` is true for an offending row."""

    table: str
    rule: str
    check: str
    broken: Column


def numeric_overflow(c: Column, precision: int, scale: int) -> Column:
    """True when |value|, rounded half up to ``scale``, needs more than ``precision`` digits."""
    limit = 10 ** (precision - scale)
    return F.abs(F.round(c, scale)) >= F.lit(limit)


def row_rules(table: str, checks: tuple[str, ...] = ("not_null", "range", "type_bound")) -> list[RowRule]:
    rules: list[RowRule] = []
    if "not_null" in checks:
        for c in NOT_NULL_RULES.get(table, ()):
            rules.append(RowRule(table, f"not_null:{c}", "not_null", F.col(c).isNull()))
    if "range" in checks:
        for t, name, pred in RANGE_RULES:
            if t == table:
                cond = F.expr(pred)
                rules.append(RowRule(table, name, "range", cond.isNotNull() & ~cond))
    if "type_bound" in checks:
        for c, n in LENGTH_RULES.get(table, ()):
            rules.append(RowRule(table, f"len:{c}<={n}", "type_bound",
                                 F.coalesce(F.length(c) > n, F.lit(False))))
        for c, p, s in NUMERIC_RULES.get(table, ()):
            rules.append(RowRule(table, f"num:{c}", "type_bound",
                                 F.coalesce(numeric_overflow(F.col(c), p, s), F.lit(False))))
    return rules


def _stack_counts(table: str, one_row: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of counts (one column per rule) into summary rows, in one pass."""
    entries = [F.struct(F.lit(check).alias("check"), F.lit(rule).alias("rule"),
                        F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias("violations"))
               for check, rule, alias in rules]
    return (one_row.select(F.explode(F.array(*entries)).alias("_e"))
            .select(F.col("_e.check").alias("check"), F.lit(table).alias("table_name"),
                    F.col("_e.rule").alias("rule"), F.col("_e.violations").alias("violations")))


def row_rule_summary(tables: Mapping[str, DataFrame], checks: tuple[str, ...]) -> DataFrame | None:
    """Counts of every row-local rule, one aggregation pass per table."""
    out = None
    for table, df in tables.items():
        rules = row_rules(table, checks)
        if not rules:
            continue
        aliases = [f"_r{i}" for i in range(len(rules))]
        one_row = df.agg(*[F.count_if(r.broken).alias(a) for r, a in zip(rules, aliases)])
        part = _stack_counts(table, one_row, [(r.check, r.rule, a) for r, a in zip(rules, aliases)])
        out = part if out is None else out.unionByName(part)
    return out


def row_rule_violations(df: DataFrame, table: str, checks: tuple[str, ...]) -> DataFrame:
    """Offending rows of the row-local rules, with the broken rule names in ``rules``."""
    rules = row_rules(table, checks)
    names = F.filter(F.array(*[F.when(r.broken, F.lit(r.rule)) for r in rules]), lambda x: x.isNotNull())
    return df.withColumn("rules", names).where(F.size("rules") > 0)


def duplicated_keys(df: DataFrame, column: str) -> DataFrame:
    """(key, rows) for each non-null key value held by two or more rows."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where("rows > 1"))


def _with_every_rule(spark, found: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per listed (check, table, rule), 0 where no violating key was found.

    The rule list is tiny (one row per rule); the counts come from the data.
    """
    catalog = spark.createDataFrame(rules, "check string, table_name string, rule string")
    return (F.broadcast(catalog).join(found, ["check", "table_name", "rule"], "left")
            .select("check", "table_name", "rule",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


def _stack_key(df: DataFrame, column: str) -> list[Column]:
    dtype = dict(df.dtypes)[column]
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return [F.col(column).cast("bigint").alias("key_num"), F.lit(None).cast("string").alias("key_text")]
    return [F.lit(None).cast("bigint").alias("key_num"), F.col(column).cast("string").alias("key_text")]


def unique_summary(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Every unique rule in one aggregation.

    Non-null key values of all rules are stacked as (rule, key) and
    counted together: one shuffle for all rules, and a hot key value is
    pre-counted in every task.
    """
    parts, rules = [], []
    for table, df in tables.items():
        for c in UNIQUE_RULES.get(table, ()):
            rule = f"unique:{c}"
            parts.append(df.where(F.col(c).isNotNull()).select(
                F.lit("unique").alias("check"), F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                *_stack_key(df, c)))
            rules.append(("unique", table, rule))
    if not parts:
        return None
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_key = (stacked.groupBy("check", "table_name", "rule", "key_num", "key_text")
               .agg(F.count(F.lit(1)).alias("rows")))
    found = (per_key.where(F.col("rows") > 1).groupBy("check", "table_name", "rule")
             .agg(F.sum("rows").alias("violations")))
    return _with_every_rule(stacked.sparkSession, found, rules)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose key value is shared with another row (every copy)."""
    keys = duplicated_keys(df, column).select(column)
    return df.join(keys, column, "left_semi")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(key, rows) for each non-null child value that matches no parent key.

    The child is reduced to one row per value before the join, so the join
    moves distinct values, not rows, and a hot value costs nothing extra.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
    return values.join(parents, F.col(column) == F.col("_pk"), "left_anti")


def foreign_key_summary(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Every foreign-key rule in one aggregation, without a join.

    Child references and parent keys of all rules are stacked as
    (rule, key, child rows, is parent) and grouped once; a key with child
    rows and no parent row is an orphan.
    """
    parts, rules = [], []
    for child, column, parent, key in FOREIGN_KEY_RULES:
        if child not in tables or parent not in tables:
            continue
        rule = f"fk:{column}->{parent}"
        head = [F.lit("foreign_key").alias("check"), F.lit(child).alias("table_name"), F.lit(rule).alias("rule")]
        parts.append(tables[child].where(F.col(column).isNotNull()).select(
            *head, *_stack_key(tables[child], column), F.lit(1).cast("bigint").alias("child_rows"),
            F.lit(False).alias("is_parent")))
        parts.append(tables[parent].where(F.col(key).isNotNull()).select(
            *head, *_stack_key(tables[parent], key), F.lit(0).cast("bigint").alias("child_rows"),
            F.lit(True).alias("is_parent")))
        rules.append(("foreign_key", child, rule))
    if not parts:
        return None
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_key = (stacked.groupBy("check", "table_name", "rule", "key_num", "key_text")
               .agg(F.sum("child_rows").alias("rows"), F.max("is_parent").alias("has_parent")))
    found = (per_key.where(~F.col("has_parent")).groupBy("check", "table_name", "rule")
             .agg(F.sum("rows").alias("violations")))
    return _with_every_rule(stacked.sparkSession, found, rules)


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    keys = orphan_keys(child, column, parent, parent_key).select(column)
    return child.join(keys, column, "left_semi")


def integrity_summary(tables: Mapping[str, DataFrame], checks: tuple[str, ...] = CHECK_NAMES) -> DataFrame:
    """(check, table_name, rule, violations) for every rule of the selected checks."""
    parts = []
    row_checks = tuple(c for c in checks if c in ("not_null", "range", "type_bound"))
    if row_checks:
        parts.append(row_rule_summary(tables, row_checks))
    if "unique" in checks:
        parts.append(unique_summary(tables))
    if "foreign_key" in checks:
        parts.append(foreign_key_summary(tables))
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_violating_rows(table: str, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` plus a boolean ``violates``: the row breaks at least one rule of ``table``.

    Key rules are decided on the reduced key sets (duplicated keys, orphan
    references), which are then left-joined to the rows.  Those sets are
    usually tiny; with adaptive execution Spark measures them after they are
    built and broadcasts them when small, and keeps a shuffle join otherwise.
    """
    flags = [r.broken for r in row_rules(table)]
    out = df
    marks = []
    for i, c in enumerate(UNIQUE_RULES.get(table, ())):
        mark = f"_dup{i}"
        keys = duplicated_keys(df, c).select(F.col(c).alias(mark + "_k"), F.lit(True).alias(mark))
        out = out.join(keys, F.col(c) == F.col(mark + "_k"), "left").drop(mark + "_k")
        flags.append(F.coalesce(F.col(mark), F.lit(False)))
        marks.append(mark)
    for i, (child, column, parent, key) in enumerate(FOREIGN_KEY_RULES):
        if child != table or parent not in tables:
            continue
        mark = f"_fk{i}"
        keys = (orphan_keys(df, column, tables[parent], key)
                .select(F.col(column).alias(mark + "_k"), F.lit(True).alias(mark)))
        out = out.join(keys, F.col(column) == F.col(mark + "_k"), "left").drop(mark + "_k")
        flags.append(F.coalesce(F.col(mark), F.lit(False)))
        marks.append(mark)
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | f
    return out.withColumn("violates", any_flag).drop(*marks)
