"""Table profiles: row, null-cell and duplicate counts; column reports; menu size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.dashboard import combine_single_rows


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, row_count, null_cells, duplicate_rows) of one table.

    Rows are grouped by all their columns (nulls equal), which pre-aggregates
    exact copies map-side; a group of k identical rows adds k-1 duplicates and
    k times its null cells.
    """
    cols = df.columns
    nulls_in_row = sum((F.col(f"`{c}`").isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    grouped = (df.groupBy(*[F.col(f"`{c}`") for c in cols])
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_nulls", nulls_in_row))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_cells", "duplicate_rows")


def tables_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = table_profile(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def column_report(stage: str, df: DataFrame) -> DataFrame:
    """(stage, column_name, data_type, non_null, row_count): one aggregation pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                        F.col(f"_nn{i}").cast("bigint").alias("non_null"))
               for i, c in enumerate(cols)]
    return (one.select(F.col("_rows").cast("bigint").alias("row_count"),
                       F.posexplode(F.array(*entries)).alias("_pos", "_e"))
            .select(F.lit(stage).alias("stage"), "_e.column_name", "_e.data_type", "_e.non_null",
                    "row_count"))


def validation_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Column reports of a table before and after validation."""
    return column_report("before", before).unionByName(column_report("after", after))


def items_per_category(menu_items: DataFrame, categories: DataFrame) -> DataFrame:
    """(category_name, item_count): named items per category, inner join on category_id."""
    return (menu_items.join(categories.select("category_id", "category_name"), "category_id", "inner")
            .groupBy("category_name")
            .agg(F.count("item_name").alias("item_count")))


def catalog_summary(menu_items: DataFrame, categories: DataFrame) -> DataFrame:
    """(item_count, category_count): menu rows and distinct non-null category names."""
    return combine_single_rows([
        menu_items.agg(F.count(F.lit(1)).alias("item_count")),
        categories.agg(F.count_distinct("category_name").alias("category_count")),
    ])
