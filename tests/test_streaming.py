"""Streaming jobs: after all files land, results equal the batch jobs, also across a restart."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tillsight.plans import kpis, streams, views
from tillsight.streaming import incremental as inc


def _land(spark, base, name, target, pieces, reverse=False):
    """Split a table into ``pieces`` files landing one by one (optionally last rows first)."""
    df = spark.read.parquet(f"{base}/{name}.parquet").withColumn("_i", F.monotonically_increasing_id())
    bounds = df.select(F.percentile_approx("_i", [i / pieces for i in range(1, pieces)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    order = list(range(pieces))[::-1] if reverse else list(range(pieces))
    for k, i in enumerate(order):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col("_i") > lo)
        if hi is not None:
            part = part.where(F.col("_i") <= hi)
        part.drop("_i").coalesce(1).write.mode("overwrite").parquet(f"{target}/part{k:03d}")
    return target


def _run_in_two_halves(spark, grain, orders_dir, lines_dir, state, base, block_size=1 << 20):
    # First only some files have landed; then the rest arrive and the query resumes.
    staged_o = tempfile.mkdtemp(prefix="land-o-")
    staged_l = tempfile.mkdtemp(prefix="land-l-")
    o_parts = sorted(os.listdir(orders_dir))
    l_parts = sorted(os.listdir(lines_dir))
    for p in o_parts[: len(o_parts) // 2]:
        os.symlink(f"{orders_dir}/{p}", f"{staged_o}/{p}")
    for p in l_parts:
        os.symlink(f"{lines_dir}/{p}", f"{staged_l}/{p}")
    streams.run_sales_aggregate(spark, f"{staged_o}/*/*.parquet", f"{staged_l}/*/*.parquet", state, grain, 2,
                                block_size)
    for p in o_parts[len(o_parts) // 2:]:
        os.symlink(f"{orders_dir}/{p}", f"{staged_o}/{p}")
    return streams.run_sales_aggregate(spark, f"{staged_o}/*/*.parquet", f"{staged_l}/*/*.parquet",
                                       state, grain, 2, block_size)


def test_incremental_daily_revenue_matches_batch_with_late_orders(spark):
    base = data_dir("sf0.01")
    orders_dir = _land(spark, base, "pos_orders", tempfile.mkdtemp(prefix="o-"), 4, reverse=True)
    lines_dir = _land(spark, base, "order_lines", tempfile.mkdtemp(prefix="l-"), 3)
    state = tempfile.mkdtemp(prefix="state-")
    got = _run_in_two_halves(spark, inc.DAILY, orders_dir, lines_dir, state, base)
    want = kpis.daily_revenue(spark, base)
    assert_same_rows(got.select("order_date", "total_revenue"), want.columns,
                     [tuple(r) for r in want.collect()])


def test_streaming_hourly_sales_matches_view(spark):
    base = data_dir("odd")
    # Orders land last-first (late); re-sent lines keep their order of arrival, so the
    # first copy of a line is also the first to arrive.
    orders_dir = _land(spark, base, "pos_orders", tempfile.mkdtemp(prefix="o-"), 3, reverse=True)
    lines_dir = _land(spark, base, "order_lines", tempfile.mkdtemp(prefix="l-"), 3)
    state = tempfile.mkdtemp(prefix="state-")
    # Small id blocks: the batches touch many blocks, and pruning must not change the result.
    got = _run_in_two_halves(spark, inc.HOURLY, orders_dir, lines_dir, state, base, block_size=997)
    want = views.sales_trends_hourly(spark, base)
    assert_same_rows(got.select(*want.columns), want.columns, [tuple(r) for r in want.collect()])


def test_order_quarantine_outcomes(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="q-")
    got = streams.run_order_quarantine(spark, inc.export_glob(base, "pos_orders"), out)
    counts = {r.outcome: r["count"] for r in got.groupBy("outcome").count().collect()}
    raw = spark.read.parquet(f"{base}/pos_orders.parquet")
    assert sum(counts.values()) == raw.count()
    assert counts["dropped"] == raw.where("order_timestamp IS NULL").count()
    assert spark.read.parquet(f"{out}/quarantine").count() == counts["quarantined"]
    assert spark.read.parquet(f"{out}/orders").count() == counts["accepted"]
    # A restart finds nothing new and repeats nothing.
    again = streams.run_order_quarantine(spark, inc.export_glob(base, "pos_orders"), out)
    assert again.count() == raw.count()


def test_state_reads_prune_to_the_batch_blocks(spark):
    state = tempfile.mkdtemp(prefix="blocks-")
    rows = spark.createDataFrame([(i, i * 10) for i in range(1, 50)], "order_id long, v long")
    inc._write_batch(rows, f"{state}/t", 0, "order_id", 10)
    inc._write_batch(rows, f"{state}/t", 1, "order_id", 10)
    earlier = inc._earlier(spark, f"{state}/t", 1, "order_id long, v long", [2])
    assert sorted(r.order_id for r in earlier.collect()) == list(range(20, 30))
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "block" in plan and "batch_id" in plan
    # A replayed batch replaces its own partitions instead of adding rows.
    inc._write_batch(rows, f"{state}/t", 1, "order_id", 10)
    assert spark.read.parquet(f"{state}/t").count() == 2 * rows.count()


def test_streams_read_an_export_folder_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="folder-export-")
    orders = spark.range(300).selectExpr("id AS order_id", "id AS customer_id", "id AS staff_id",
                                         "'2024-01-05 10:00:00' AS order_timestamp", "'completed' AS order_status",
                                         "'Harbor Square' AS location")
    orders.repartition(3).write.parquet(f"{base}/pos_orders.parquet")
    out = tempfile.mkdtemp(prefix="q-")
    got = streams.run_order_quarantine(spark, inc.export_glob(base, "pos_orders"), out)
    assert got.count() == 300 and got.where("outcome = 'accepted'").count() == 300


def test_first_copy_of_a_line_counts_in_any_order_of_arrival(spark):
    """The file that stands first lands last, with the first copies of lines that were sent again changed."""
    base = tempfile.mkdtemp(prefix="reversed-export-")
    orders = "order_id long, customer_id long, staff_id long, order_timestamp string, order_status string, location string"
    lines = "order_item_id long, order_id long, menu_item_id long, quantity int, item_price decimal(10,2)"

    def land(name, part, rows, ddl):
        staged = tempfile.mkdtemp(prefix="part-")
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(staged)
        os.makedirs(f"{base}/{name}.parquet", exist_ok=True)
        found = next(f for f in os.listdir(staged) if f.startswith("part-"))
        os.rename(f"{staged}/{found}", f"{base}/{name}.parquet/{part}.parquet")

    price = Decimal("3.00")
    land("pos_orders", "a", [(1, 1, 1, "2024-01-05 10:00:00", "completed", "x"), (2, 1, 1, "2024-01-06 11:00:00", "completed", "x")], orders)
    # Line 10 was sent again with another quantity, line 11 with another order.
    land("order_lines", "b", [(10, 1, 1, 33, price), (11, 2, 1, 2, price), (12, 1, 1, 1, None)], lines)
    states = {grain: tempfile.mkdtemp(prefix="state-") for grain in (inc.DAILY, inc.HOURLY)}
    jobs = {inc.DAILY: kpis.daily_revenue, inc.HOURLY: views.sales_trends_hourly}
    for rows in (None, [(10, 1, 1, 1, price), (11, 1, 1, 2, price), (13, 10**12, 1, 1, price)]):
        if rows:
            land("order_lines", "a", rows, lines)
        for grain, state in states.items():
            got = streams.run_sales_aggregate(spark, inc.export_glob(base, "pos_orders"), inc.export_glob(base, "order_lines"),
                                              state, grain, None, 1 << 20)
            want = jobs[grain](spark, base)
            assert_same_rows(got.select(*want.columns), want.columns, [tuple(r) for r in want.collect()])
