"""Cleaning transforms: timestamp parsing, keep-first deduplication, defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import parse_timestamp_text
from tillsight.sources.tables import FILE_POSITION


def normalize_timestamps(df: DataFrame, columns: Iterable[str] = ("order_timestamp",)) -> DataFrame:
    """Parse each listed text column into ``timestamp_ntz``; bad values become null.

    Every value is parsed on its own (no format is guessed from other rows).
    Columns the table does not have are skipped.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: parse_timestamp_text(c) for c in present})


def keep_first(
    df: DataFrame,
    keys: Iterable[str],
    order_by: Iterable[str | Column] = (FILE_POSITION,),
) -> DataFrame:
    """Keep the first row per key, first by ``order_by`` (file order by default).

    Null keys compare equal.  Spark plans this as a partial top-1 per key
    before the shuffle and a final one after it, so a key that holds a large
    share of the rows still sends at most one row per input split.  Where most
    keys are unique, repartition ``df`` by them first, which leaves out the first
    of the two sorts.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def deduplicate(df: DataFrame, subset: Iterable[str] | None = None,
                order_by: Iterable[str | Column] | None = None) -> DataFrame:
    """Keep the first row per key (all columns when ``subset`` is None).

    Without an ordering, and without a file position column, any one row of
    each key may be kept; identical rows make that choice invisible.
    """
    subset = list(subset) if subset is not None else [c for c in df.columns if c != FILE_POSITION]
    if order_by is None:
        if FILE_POSITION in df.columns:
            order_by = [FILE_POSITION]
        else:
            return df.dropDuplicates(subset)
    return keep_first(df, subset, order_by)


def timestamp_parse_failures(validated_orders: DataFrame) -> DataFrame:
    """Rows whose timestamp text is present but does not parse: (order_id, raw_timestamp)."""
    return (validated_orders
            .where(F.col("order_timestamp").isNotNull()
                   & parse_timestamp_text("order_timestamp").isNull())
            .select("order_id", F.col("order_timestamp").alias("raw_timestamp")))


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each absent column with its default; present columns, nulls too, stay as they are."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def order_defaults() -> dict[str, Column]:
    """order_status defaults to 'completed'."""
    return {"order_status": F.lit("completed")}


def guest_defaults(run_started_at: Column | None = None) -> dict[str, Column]:
    """created_at defaults to the job's start time (one value for the whole run)."""
    return {"created_at": run_started_at if run_started_at is not None else F.localtimestamp()}
