"""Deletes that follow the declared references from table to table."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.integrity import FOREIGN_KEY_RULES

# (child table, column, parent table, parent key), the directory's tables included.
REFERENCES = (
    *FOREIGN_KEY_RULES,
    ("restaurant_cuisines", "restaurant_id", "restaurants", "restaurant_id"),
    ("restaurant_cuisines", "category_id", "cuisine_categories", "category_id"),
)


def mark_cascade(tables: Mapping[str, DataFrame], removed: Mapping[str, Column],
                 references: Sequence[tuple[str, str, str, str]] = REFERENCES) -> dict[str, DataFrame]:
    """Add ``_gone`` to every table: whether a row goes when the rows that match ``removed`` do.

    A row goes if its table's condition holds, if it shares a referenced key with a row
    that goes, or if it refers to one; the references are followed over any number
    of levels.  Null keys and references to rows that aren't there remove nothing.
    Only distinct keys of removed rows are joined.  References that run in a circle are refused.
    """
    if unknown := set(removed) - set(tables):
        raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")
    known = [r for r in references if r[0] in tables and r[2] in tables]
    order = TopologicalSorter({name: {parent for child, _, parent, _ in known if child == name} for name in tables})
    marked: dict[str, DataFrame] = {}
    gone_keys: dict[tuple[str, str], DataFrame] = {}

    def mark(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        hit = keys.select(F.col(keys.columns[0]).alias("_key"))
        return (df.join(hit, F.col(column) == F.col("_key"), "left")
                .withColumn("_gone", F.col("_gone") | F.col("_key").isNotNull()).drop("_key"))

    for name in order.static_order():
        df = tables[name].withColumn("_gone", F.coalesce(removed.get(name, F.lit(False)), F.lit(False)))
        reached = name in removed
        for child, column, parent, key in known:
            if child == name and (parent, key) in gone_keys:
                df, reached = mark(df, column, gone_keys[parent, key]), True
        for key in sorted({key for _, _, parent, key in known if parent == name and reached}):
            keys = df.where(F.col("_gone") & F.col(key).isNotNull()).select(key).distinct()
            gone_keys[name, key] = keys
            df = mark(df, key, keys)
        marked[name] = df
    return {name: marked[name] for name in tables}


def cascade_delete(orders: DataFrame, children: Mapping[str, DataFrame],
                   removed: Column | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove orders matching ``removed`` (default: status exactly 'cancelled') with their children.

    Every row carrying a removed order_id goes, in ``orders`` (all repeats) and
    in each child table; other rows stay, orphans included.  Returns the
    surviving tables and a (table_name, kept_rows, removed_rows) summary.
    """
    condition = removed if removed is not None else F.col("order_status") == "cancelled"
    marked = mark_cascade({"pos_orders": orders, **children}, {"pos_orders": condition},
                          [(name, "order_id", "pos_orders", "order_id") for name in children])
    counts = [df.agg(F.count_if(~F.col("_gone")).alias("kept_rows"), F.count_if("_gone").alias("removed_rows"))
              .select(F.lit(name).alias("table_name"), "kept_rows", "removed_rows") for name, df in marked.items()]
    return survivors(marked), functools.reduce(DataFrame.unionByName, counts)


def survivors(marked: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that stay, without the mark."""
    return {name: df.where(~F.col("_gone")).drop("_gone") for name, df in marked.items()}
