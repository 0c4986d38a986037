"""Orders over time: the states each one went through, and the shifts in which they were taken."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import MONEY_SUM, parse_timestamp_text, strip_whitespace, zero_if_null_sum
from tillsight.operators.clean import keep_first
from tillsight.operators.detail import line_total
from tillsight.sources.tables import FILE_POSITION


def order_versions(orders: DataFrame) -> DataFrame:
    """Every state of each order: its columns as read, version_no from 1, and is_current for the last.

    ``orders`` carry their file position.  A row equal to the order's row just
    before it was sent twice and is no new state; a return to an earlier state is.
    """
    columns = [c for c in orders.columns if c != FILE_POSITION]
    in_file = Window.partitionBy("order_id").orderBy(FILE_POSITION)
    before = F.lag(F.struct(*columns)).over(in_file)
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in columns])
    changed = (orders.withColumn("_before", before)
               .where(F.col("_before").isNull() | ~same))
    return (changed.withColumns({"version_no": F.row_number().over(in_file),
                                 "is_current": F.lead("order_id").over(in_file).isNull()})
            .select("order_id", "version_no", *[c for c in columns if c != "order_id"], "is_current"))


def staff_shifts(orders: DataFrame, lines: DataFrame, max_gap_hours: int = 4) -> DataFrame:
    """(staff_id, shift_start, shift_end, orders_count, total_revenue) per run of orders without a longer gap.

    ``orders`` are raw with their file position; the last row of each order
    counts.  Orders without staff or time of day are left out.  Orders of one
    hour always share a shift, so they are summed by hour before a staff
    member's hours are put in order: a till account that takes a large part of
    all orders has no more than 24 rows a day there.
    """
    if max_gap_hours < 1:
        raise ValueError("max_gap_hours must be at least 1")
    taken = (keep_first(orders, ["order_id"], [F.desc(FILE_POSITION)])
             .where(F.col("staff_id").isNotNull() & (F.length(strip_whitespace("order_timestamp")) > len("yyyy-MM-dd")))
             .select("order_id", "staff_id", parse_timestamp_text("order_timestamp").alias("ts")).where("ts is not null"))
    totals = lines.groupBy("order_id").agg(F.sum(line_total()).cast(MONEY_SUM).alias("total"))
    hours = (taken.join(totals, "order_id", "left")
             .groupBy("staff_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
                  F.sum("total").alias("total")))
    by_time = Window.partitionBy("staff_id").orderBy("first")
    starts = F.col("first") > F.lag("last").over(by_time) + F.make_dt_interval(hours=F.lit(max_gap_hours))
    return (hours.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
            .withColumn("shift", F.sum("starts").over(by_time))
            .groupBy("staff_id", "shift")
            .agg(F.min("first").alias("shift_start"), F.max("last").alias("shift_end"),
                 F.sum("n").alias("orders_count"), zero_if_null_sum("total").alias("total_revenue"))
            .drop("shift"))
