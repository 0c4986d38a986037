"""Restaurant directory preparation: tidy columns, boolean flags, cuisine dimension and bridge."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import strip_whitespace
from tillsight.schemas import DIRECTORY_FLAGS


def snake_case(name: str) -> str:
    """Strip, lower-case, and turn each space, slash or hyphen into one underscore."""
    return re.sub(r"[ /-]", "_", name.strip().lower())


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def yes_no_flags(df: DataFrame, flags: Iterable[str] = DIRECTORY_FLAGS) -> DataFrame:
    """Exactly "Yes" is true; any other text, null included, is false."""
    present = [c for c in flags if c in df.columns]
    return df.withColumns({c: F.col(c).eqNullSafe("Yes") for c in present})


def cuisine_entries(listings: DataFrame, keep: Iterable[str] = ("restaurant_id",)) -> DataFrame:
    """One row per non-empty entry of each listing's comma-separated cuisine list.

    Entries are stripped of surrounding Unicode white space; repeats are kept.
    """
    return (listings.select(*keep, F.explode(F.split("cuisines", ",")).alias("_entry"))
            .select(*keep, strip_whitespace("_entry").alias("category_name"))
            .where(F.length("category_name") > 0))


def number_in_order(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number the rows 1..n by the text in ``order_col`` ascending (values must be distinct).

    Rows are numbered within groups of equal first characters; the sizes of the
    groups before it give each group's offset.  Both depend on values alone, so
    the numbers are the same however often and wherever they are computed.
    """
    grouped = df.withColumn("_start", F.substring(order_col, 1, 2))
    before = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("_start").agg(F.count(F.lit(1)).alias("_n"))
               .select("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    own = F.row_number().over(Window.partitionBy("_start").orderBy(order_col))
    return (grouped.withColumn("_own", own).join(offsets, "_start")
            .withColumn(id_col, (F.col("_offset") + F.col("_own")).cast("bigint")).drop("_start", "_own", "_offset"))


def cuisine_dimension(listings: DataFrame) -> DataFrame:
    """(category_id, category_name): distinct cuisine names numbered in code-point order.

    Names compare exactly ("Cafe" and "cafe" differ; Unicode forms are not
    unified).  Spark orders strings by their UTF-8 bytes, which is code-point
    order.
    """
    names = cuisine_entries(listings, keep=()).distinct()
    return number_in_order(names, "category_name", "category_id").select("category_id", "category_name")


def cuisine_bridge(listings: DataFrame, dimension: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """(restaurant_id, category_id) for every cuisine entry of every listing row.

    Repeats are kept (a cuisine listed twice, or a repeated listing row, gives
    repeated pairs); ``distinct=True`` keeps each pair once, as a key would.
    """
    dim = dimension if dimension is not None else cuisine_dimension(listings)
    entries = cuisine_entries(listings)
    pairs = (entries.join(dim, "category_name", "inner")
             .select("restaurant_id", "category_id"))
    return pairs.distinct() if distinct else pairs


def restaurants_per_cuisine(listings: DataFrame) -> DataFrame:
    """(category_name, restaurants, avg_rating), most listed cuisine first.

    restaurants counts distinct restaurant ids; avg_rating averages their
    aggregate_rating, leaving out 0 ("not rated").
    """
    per_restaurant = (cuisine_entries(listings, keep=("restaurant_id", "aggregate_rating"))
                      .groupBy("category_name", "restaurant_id")
                      .agg(F.max("aggregate_rating").alias("rating")))
    return (per_restaurant.groupBy("category_name")
            .agg(F.count("restaurant_id").alias("restaurants"),
                 F.avg(F.when(F.col("rating") != 0, F.col("rating"))).alias("avg_rating"))
            .orderBy(F.desc("restaurants"), F.asc("category_name")))
