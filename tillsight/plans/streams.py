"""Streaming jobs over an export folder: the table files are the stream's source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.inputs import output_root
from tillsight.plans.sql_common import TS_SHAPE, WS
from tillsight.streaming import incremental as inc

_OUT = {
    inc.DAILY.name: "order_date date, total_revenue decimal(31,2)",
    inc.HOURLY.name: "sales_date date, sales_hour int, orders_count bigint, total_revenue decimal(31,2)",
}


def _published(spark: SparkSession, state: str, grain: inc.Grain) -> DataFrame:
    try:
        return spark.read.parquet(f"{state}/published")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], _OUT[grain.name])
        raise


def run_sales_aggregate(spark: SparkSession, orders_path: str, lines_path: str, state: str,
                        grain: inc.Grain, max_files_per_trigger: int | None = None,
                        block_size: int = inc.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Process everything that has landed (resuming from the checkpoint) and return the result."""
    q = inc.start_sales_aggregate(spark, orders_path, lines_path, state, grain, max_files_per_trigger,
                                  block_size=block_size)
    q.awaitTermination()
    return _published(spark, state, grain)


def incremental_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue kept current from streaming orders and lines."""
    state = f"{output_root(spark, base)}/streams/incremental_daily_revenue"
    return run_sales_aggregate(spark, inc.export_glob(base, "pos_orders"),
                               inc.export_glob(base, "order_lines"), state, inc.DAILY)


def streaming_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per sales date and hour from streaming orders and lines."""
    state = f"{output_root(spark, base)}/streams/streaming_hourly_sales"
    return run_sales_aggregate(spark, inc.export_glob(base, "pos_orders"),
                               inc.export_glob(base, "order_lines"), state, inc.HOURLY)


def run_order_quarantine(spark: SparkSession, orders_path: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    q = inc.start_order_quarantine(spark, orders_path, out, f"{out}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    try:
        return spark.read.parquet(f"{out}/outcomes").drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], "order_id bigint, raw_timestamp string, ts timestamp_ntz, "
                                             "outcome string")
        raise


def streaming_order_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every streamed order row with its parse outcome; accepted and quarantined rows are written apart."""
    out = f"{output_root(spark, base)}/streams/order_quarantine"
    return run_order_quarantine(spark, inc.export_glob(base, "pos_orders"), out)


# DuckDB statement of the quarantine outcomes, used by the tests.
STREAMING_ORDER_QUARANTINE_SQL = rf"""
SELECT order_id, order_timestamp AS raw_timestamp, ts,
       CASE WHEN order_timestamp IS NULL THEN 'dropped' WHEN ts IS NULL THEN 'quarantined'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, CASE WHEN regexp_full_match(t, '{TS_SHAPE}') THEN try_cast(t AS TIMESTAMP) END AS ts
      FROM (SELECT *, regexp_replace(order_timestamp, '^{WS}+|{WS}+$', '', 'g') AS t FROM pos_orders))"""
