"""Column guards and row validators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_REQUIRED = ("order_id", "order_timestamp")
MENU_ITEM_REQUIRED = ("menu_item_id", "item_name", "unit_price")


class MissingColumnsError(ValueError):
    """Raised before any rows are read when a required column is absent."""


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Fail with "Missing required columns: [...]" unless every column exists.

    Only the schema is consulted, so no Spark job runs.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")
    return df


def drop_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def validate_orders(df: DataFrame, required: Iterable[str] = ORDER_REQUIRED) -> DataFrame:
    """Keep orders that carry timestamp text; other columns are untouched.

    Repeats and null order ids survive, and so does text that will not parse:
    parsing is a later step with its own quarantine report.
    """
    require_columns(df, required)
    return drop_null(df, ["order_timestamp"])


def validate_menu_items(df: DataFrame, required: Iterable[str] = MENU_ITEM_REQUIRED) -> DataFrame:
    """Keep menu items with a name and a price; negative or zero prices stay."""
    require_columns(df, required)
    return drop_null(df, ["item_name", "unit_price"])
