"""Loading and cleaning the raw tables of one export folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.clean import keep_first, normalize_timestamps
from tillsight.operators.detail import order_detail, order_fact
from tillsight.operators.validate import require_columns, validate_orders
from tillsight.schemas import RAW_TABLES
from tillsight.sources.tables import FILE_POSITION, number_positions, read_table

OUTPUT_DIR_CONF = "tillsight.output.dir"


def raw(spark: SparkSession, base: str, name: str, required: bool = True) -> DataFrame | None:
    """A raw table as exported, typed by name."""
    return read_table(spark, base, name, required=required)


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Validated orders (non-null timestamp text) with order_timestamp parsed; repeats kept."""
    return normalize_timestamps(validate_orders(raw(spark, base, "pos_orders")))


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines keeping the first row per order_item_id in file order.

    Few lines repeat, so they are moved to their order_item_id before any are sorted: a task then
    sorts a shuffle partition, not all rows of a file's part, which can be tens of millions.
    """
    lines = read_table(spark, base, "order_lines", with_position=True)
    require_columns(lines, ("order_item_id", "order_id", "menu_item_id", "quantity", "item_price"))
    moved = number_positions(lines).repartition("order_item_id")
    return keep_first(moved, ["order_item_id"], [FILE_POSITION]).drop(FILE_POSITION)


def detail(spark: SparkSession, base: str, with_menu: bool = True) -> DataFrame:
    """The order-line detail fact of ``base``.

    Without ``with_menu`` the menu joins are skipped and the item and category
    columns are null, for callers that only read times, sites and totals.
    """
    if with_menu:
        return order_detail(clean_lines(spark, base), clean_orders(spark, base),
                            raw(spark, base, "menu_items", required=False),
                            raw(spark, base, "menu_categories", required=False))
    return order_detail(clean_lines(spark, base), clean_orders(spark, base))


def orders_with_lines(spark: SparkSession, base: str) -> DataFrame:
    """The order-level grain of the detail: (order_id, order_timestamp, location, line_total)."""
    return order_fact(clean_lines(spark, base), clean_orders(spark, base))


def loaded_tables(spark: SparkSession, base: str, names: tuple[str, ...],
                  keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Tables as the integrity rules see them: orders validated and parsed,
    lines deduplicated, the rest as read; absent tables are left out.

    Jobs that read the two cleaned fact tables many times pass ``keep``, which
    stores a table by name and returns the stored one.
    """
    out: dict[str, DataFrame] = {}
    keep = keep or (lambda _, df: df)
    for name in names:
        if name == "pos_orders":
            out[name] = keep(name, clean_orders(spark, base))
        elif name == "order_lines":
            out[name] = keep(name, clean_lines(spark, base))
        else:
            df = raw(spark, base, name, required=False)
            if df is not None:
                out[name] = df
    return out


def output_root(spark: SparkSession, base: str) -> str:
    """Where jobs publish their tables for the export folder ``base``.

    ``tillsight.output.dir`` when set, else a folder under the session's
    warehouse directory, one per input folder: its last name and a digest of
    its full path, so that folders of equal name never share tables or state.
    On a cluster all executors have to share this folder, as they do for Spark's own tables.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillsight"
    path = base.rstrip("/")
    full = path if "://" in path else os.path.abspath(path.removeprefix("file:"))
    return f"{root.rstrip('/')}/{os.path.basename(path)}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"


def optional_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw table, or an empty one with its declared columns where the export lacks it."""
    found = raw(spark, base, name, required=False)
    if found is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in RAW_TABLES[name]))
    return found
