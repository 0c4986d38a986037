"""Jobs on exports and folders in an unusual state."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time
from types import SimpleNamespace

import numpy as np
import pytest

from tests.conftest import data_dir
from tillsight.models import sarima
from tillsight.operators.directory import number_in_order
from tillsight.plans import nightly, streams
from tillsight.plans.inputs import output_root
from tillsight.session import Workspace
from tillsight.sources.files import ensure_table
from tillsight.sources.tables import read_table
from tillsight.streaming import incremental


def test_nightly_job_without_the_optional_tables(spark, scratch_dir):
    base = tempfile.mkdtemp(prefix="required-only-")
    for name in ("pos_orders", "order_lines"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), base)
    spark.range(3).createOrReplaceTempView("orders")
    report = nightly.daily_etl_run(spark, base, f"{scratch_dir}/required-only")
    assert report.count() == 10
    assert spark.table("kpi_daily_revenue").count() > 0 and spark.table("kpi_top_menu_items").count() == 0
    assert spark.table("orders").count() == 3  # the caller's own view


def test_an_unreadable_table_is_left_alone(spark, scratch_dir):
    path = f"{scratch_dir}/unreadable"
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "w") as file:
        file.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        ensure_table(spark, path, "a int")
    assert os.listdir(path) == ["part-0.parquet"]
    ensure_table(spark, f"{scratch_dir}/absent", "a int")
    assert spark.read.parquet(f"{scratch_dir}/absent").count() == 0


def test_folders_of_equal_name_have_their_own_output(spark):
    roots = {output_root(spark, f"/exports/{brand}/2024-04-30") for brand in ("a", "b")}
    assert len(roots) == 2 and roots == {output_root(spark, f"/exports/{brand}/2024-04-30/") for brand in ("a", "b")}


def test_output_goes_to_the_warehouse_of_a_cluster():
    folder = f"file:{os.getcwd()}/spark-warehouse"  # Spark's default
    cluster = SimpleNamespace(conf={"spark.master": "spark://made-up-for-the-test:7077", "spark.sql.warehouse.dir": folder})
    assert output_root(cluster, "/exports/2024-04-30").startswith(f"{folder}/tillsight/2024-04-30-")


def test_csv_values_with_line_breaks(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    with open(f"{base}/menu_categories.csv", "w") as file:
        file.write('category_id,category_name\n1,"Soups\nand salads"\n2,Mains\n')
    assert [tuple(r) for r in read_table(spark, base, "menu_categories").orderBy("category_id").collect()] == [
        (1, "Soups\nand salads"), (2, "Mains")]


def test_numbers_follow_the_order_with_and_without_exchange_reuse(spark):
    names = spark.range(5000).selectExpr("concat(char(65 + id % 23), id * 7919 % 5003) AS name")
    expected = {name: i for i, name in enumerate(sorted(r.name for r in names.collect()), 1)}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        found = {r.name: r.id for r in number_in_order(names.repartition(7), "name", "id").collect()}
        assert found == expected
    spark.conf.unset("spark.sql.exchange.reuse")


def test_likelihood_depends_on_the_moving_average_without_stationarity():
    w = np.random.default_rng(4).standard_normal(120).cumsum()
    values = [sarima.concentrated_loglik(np.array([1.02, ma, 0.1]), w, 7)[0] for ma in (-0.6, 0.0, 0.6)]
    assert len({round(v, 3) for v in values}) == 3


@pytest.mark.parametrize("grain", [incremental.DAILY, incremental.HOURLY])
def test_lines_that_arrive_before_any_order(spark, grain):
    base, state = tempfile.mkdtemp(prefix="early-lines-"), tempfile.mkdtemp(prefix="state-")
    lines = spark.createDataFrame([(1, 10**12, 5, 2)], "order_item_id bigint, order_id bigint, menu_item_id bigint, quantity int")
    lines.selectExpr("*", "CAST(3 AS decimal(10,2)) AS item_price").write.parquet(f"{base}/lines")
    orders = spark.createDataFrame([(10**12, "2024-01-05 10:00:00")], "order_id bigint, order_timestamp string").selectExpr(
        "order_id", "1L AS customer_id", "1L AS staff_id", "order_timestamp", "'completed' AS order_status", "'here' AS location")
    orders.where("false").write.parquet(f"{base}/orders")
    run = lambda: streams.run_sales_aggregate(spark, f"{base}/orders", f"{base}/lines", state, grain).collect()
    assert run() == []
    orders.write.mode("append").parquet(f"{base}/orders")
    assert [float(r.total_revenue) for r in run()] == [6.0]


def test_stored_tables_leave_no_shuffle_files(spark):
    """They go when the table is written, not when the driver next collects garbage; the session's setting stays."""
    def files():
        return set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*"))

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    old, before = files(), spark.conf.get(setting)
    stored = Workspace(spark).keep(spark.range(1000).repartition(3, "id"))
    end = time.monotonic() + 10
    while files() - old and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - old
    assert spark.conf.get(setting) == before and stored.count() == 1000
