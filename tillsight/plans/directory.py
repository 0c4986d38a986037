"""Restaurant directory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import directory
from tillsight.plans.inputs import output_root, raw
from tillsight.sources.files import write_table


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return directory.snake_case_columns(raw(spark, base, "restaurant_listings"))


def cuisine_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cuisine names numbered in code-point order."""
    return directory.cuisine_dimension(_listings(spark, base))


def cuisine_bridge(spark: SparkSession, base: str) -> DataFrame:
    """(restaurant_id, category_id) per cuisine entry."""
    return directory.cuisine_bridge(_listings(spark, base))


def restaurants_per_cuisine(spark: SparkSession, base: str) -> DataFrame:
    """Restaurants and average rating per cuisine."""
    return directory.restaurants_per_cuisine(_listings(spark, base))


def directory_preparation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write restaurants, cuisine categories and bridge to their own folder; return restaurants.

    The cuisine categories go to ``directory/cuisine_categories``, apart from
    the menu's categories.
    """
    tidy = directory.yes_no_flags(directory.snake_case_columns(raw(spark, base, "restaurant_listings")))
    root = out or f"{output_root(spark, base)}/directory"
    write_table(directory.cuisine_dimension(tidy), f"{root}/cuisine_categories")
    # The bridge takes its ids from the written dimension, so the two always agree.
    dim = spark.read.parquet(f"{root}/cuisine_categories")
    write_table(directory.cuisine_bridge(tidy, dim), f"{root}/restaurant_cuisines")
    write_table(tidy.drop("cuisines"), f"{root}/restaurants")
    return spark.read.parquet(f"{root}/restaurants")


# DuckDB statements of the same results, used by the tests.

_ENTRIES = r"""
entries AS (
  SELECT restaurant_id, aggregate_rating,
         regexp_replace(e, '^[\t\n\x0b\f\r\x{85}\pZ]+|[\t\n\x0b\f\r\x{85}\pZ]+$', '', 'g') AS category_name
  FROM (SELECT restaurant_id, aggregate_rating, unnest(string_split(cuisines, ',')) AS e
        FROM restaurant_listings WHERE cuisines IS NOT NULL)
),
named AS (SELECT * FROM entries WHERE length(category_name) > 0),
dim AS (SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_id,
               category_name FROM (SELECT DISTINCT category_name FROM named))"""

CUISINE_DIMENSION_SQL = "WITH" + _ENTRIES + "\nSELECT * FROM dim"

CUISINE_BRIDGE_SQL = "WITH" + _ENTRIES + """
SELECT n.restaurant_id, d.category_id FROM named n JOIN dim d ON n.category_name = d.category_name"""

RESTAURANTS_PER_CUISINE_SQL = "WITH" + _ENTRIES + """
SELECT category_name, count(*) AS restaurants, avg(CASE WHEN rating <> 0 THEN rating END) AS avg_rating
FROM (SELECT category_name, restaurant_id, max(aggregate_rating) AS rating FROM named
      GROUP BY category_name, restaurant_id)
GROUP BY category_name ORDER BY restaurants DESC, category_name ASC"""

DIRECTORY_PREPARATION_SQL = """
SELECT restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose,
       longitude, latitude, average_cost_for_two, currency,
       coalesce(has_table_booking = 'Yes', false) AS has_table_booking,
       coalesce(has_online_delivery = 'Yes', false) AS has_online_delivery,
       coalesce(is_delivering_now = 'Yes', false) AS is_delivering_now,
       coalesce(switch_to_order_menu = 'Yes', false) AS switch_to_order_menu,
       price_range, aggregate_rating, rating_color, rating_text, votes
FROM restaurant_listings"""
