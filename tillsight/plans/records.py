"""Jobs that keep order and guest records: order history, people behind guest records, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import guest_records, order_history
from tillsight.plans.inputs import clean_lines, output_root, raw
from tillsight.plans.sql_common import LINES_CLEAN_CTE, TS_SHAPE, WS
from tillsight.session import Workspace, materialize
from tillsight.sources.files import write_table
from tillsight.sources.tables import FILE_POSITION, read_table

AWAY_DAYS = 180


def order_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every state of every order, stored beside a table of the current ones (``order_versions``, ``current_orders``)."""
    root = out or output_root(spark, base)
    versions = order_history.order_versions(read_table(spark, base, "pos_orders", with_position=True))
    stored = spark.read.schema(versions.schema).parquet(write_table(versions, f"{root}/order_versions"))
    write_table(stored.where("is_current").drop("version_no", "is_current"), f"{root}/current_orders")
    return stored


def staff_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Who worked when, rebuilt from the orders they took, with each shift's orders and takings."""
    return order_history.staff_shifts(read_table(spark, base, "pos_orders", with_position=True), clean_lines(spark, base))


def guest_identities(spark: SparkSession, base: str) -> DataFrame:
    """A common id for all guest records of one person."""
    with Workspace(spark) as space:
        return materialize(guest_records.guest_identities(raw(spark, base, "guests"), space))


def guest_data_erasure(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Erase guests who have been away for 180 days; returns who they were and how many orders stay.

    Writes the remaining guests and all orders as ``guests.parquet`` and
    ``pos_orders.parquet``, a folder that other jobs can read.  Orders keep
    their places in the file, as later rows correct earlier ones.
    """
    root = out or f"{output_root(spark, base)}/after_erasure"
    guests, orders = raw(spark, base, "guests"), read_table(spark, base, "pos_orders", with_position=True)
    erased = materialize(guest_records.absent_guests(guests, orders, AWAY_DAYS))
    write_table(guests.join(erased, "customer_id", "left_anti"), f"{root}/guests.parquet")
    kept = guest_records.without_guests(orders, erased).orderBy(FILE_POSITION)
    write_table(kept.drop(FILE_POSITION), f"{root}/pos_orders.parquet")
    return erased


# DuckDB statements of the same results, used by the tests.

_PLACED_ROWS = rf"""placed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '{TS_SHAPE}') THEN try_cast(t AS TIMESTAMP) END AS ts
  FROM (SELECT *, row_number() OVER () AS pos, regexp_replace(order_timestamp, '^{WS}+|{WS}+$', '', 'g') AS t
        FROM pos_orders))"""

ORDER_VERSIONS_SQL = """
WITH placed AS (SELECT *, row_number() OVER () AS pos,
                       ROW(customer_id, staff_id, order_timestamp, order_status, location) AS state FROM pos_orders),
changed AS (SELECT * FROM (SELECT *, lag(pos) OVER w AS earlier, lag(state) OVER w AS before FROM placed
                           WINDOW w AS (PARTITION BY order_id ORDER BY pos))
            WHERE earlier IS NULL OR state IS DISTINCT FROM before)
SELECT order_id, CAST(row_number() OVER w AS INT) AS version_no, customer_id, staff_id, order_timestamp, order_status,
       location, pos = max(pos) OVER (PARTITION BY order_id) AS is_current
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY pos)"""

STAFF_SHIFTS_SQL = f"""
WITH {_PLACED_ROWS}, {LINES_CLEAN_CTE}, totals AS (
  SELECT order_id, sum(quantity * item_price) AS total FROM lines_clean GROUP BY 1), taken AS (
  SELECT staff_id, ts, total FROM (SELECT DISTINCT ON (order_id) * FROM placed ORDER BY order_id, pos DESC)
  LEFT JOIN totals USING (order_id) WHERE ts IS NOT NULL AND length(t) > 10 AND staff_id IS NOT NULL), starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY staff_id ORDER BY ts) > INTERVAL 4 HOUR, true) AS new FROM taken), shifts AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY staff_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS shift FROM starts)
SELECT staff_id, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS orders_count,
       CAST(coalesce(sum(total), 0) AS DECIMAL(31,2)) AS total_revenue
FROM shifts GROUP BY staff_id, shift"""

GUEST_DATA_ERASURE_SQL = f"""
WITH {_PLACED_ROWS}, per_guest AS (
  SELECT customer_id, max(ts) AS ordered, count(DISTINCT order_id) AS n FROM placed GROUP BY 1), seen AS (
  SELECT g.customer_id, greatest(g.created_at, ordered) AS last_seen, coalesce(n, 0) AS orders_kept
  FROM guests g LEFT JOIN per_guest p ON g.customer_id = p.customer_id)
SELECT * FROM seen WHERE last_seen < (SELECT max(ts) FROM placed) - INTERVAL {AWAY_DAYS} DAY"""
