"""The nightly job: published tables, reruns, warehouse load decisions and raw appends."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir
from tillsight.operators.validate import MissingColumnsError
from tillsight.plans import kpis, nightly
from tillsight.sources.tables import MissingTableError


def test_etl_publishes_kpis_and_reruns_identically(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="etl-")
    first = {r.kpi_name: (r.row_count, r.null_ts_rows) for r in nightly.daily_etl_run(spark, base, root).collect()}
    assert set(first) == set(nightly.KPI_NAMES)
    assert first["daily_revenue"][0] == kpis.daily_revenue(spark, base).count()
    back = {r.kpi_name: r for r in nightly.kpi_report_read(spark, base, root).collect()}
    assert {k: v.row_count for k, v in back.items()} == {k: v[0] for k, v in first.items()}
    assert back["daily_revenue"].columns == "order_date,total_revenue"
    assert spark.read.parquet(f"{root}/kpi/daily_revenue").schema["order_date"].dataType.simpleString() == "date"
    staged = spark.read.parquet(f"{root}/staging/order_detail")
    assert first["daily_revenue"][1] == staged.where("order_timestamp IS NULL").count()
    staged_rows = staged.count()
    second = {r.kpi_name: (r.row_count, r.null_ts_rows) for r in nightly.daily_etl_run(spark, base, root).collect()}
    assert first == second
    assert spark.read.parquet(f"{root}/staging/order_detail").count() == staged_rows


def test_view_counts_are_of_the_run_s_own_tables(spark, monkeypatch):
    """Another job that replaces the session's views in between, here by empty ones, changes nothing."""
    root, register = tempfile.mkdtemp(prefix="etl-"), nightly.register_views_over

    def then_replace(*args):
        views = register(*args)
        for name in views:
            spark.range(0).createOrReplaceTempView(name)
        return views

    monkeypatch.setattr(nightly, "register_views_over", then_replace)
    nightly.daily_etl_run(spark, data_dir("sf0.001"), root)
    assert spark.read.parquet(f"{root}/reports/view_row_counts").where("cnt > 0").count() == 8


def test_report_read_of_missing_table_fails(spark):
    with pytest.raises(Exception):
        nightly.kpi_report_read(spark, data_dir("sf0.01"), tempfile.mkdtemp(prefix="empty-")).collect()


def test_missing_required_table_stops_the_run(spark):
    empty = tempfile.mkdtemp(prefix="noinput-")
    with pytest.raises(MissingTableError):
        nightly.daily_etl_run(spark, empty, tempfile.mkdtemp(prefix="etl-"))


def test_warehouse_load_only_loads_clean_tables(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="wh-")
    report = {r.table_name: r for r in nightly.warehouse_load(spark, base, root).collect()}
    assert list(report) == ["categories", "menu_items", "customers", "staff", "orders", "order_items", "payments"]
    for name, r in report.items():
        assert r.loaded == (r.violation_rows == 0)
        held = spark.read.parquet(f"{root}/warehouse/{name}").count()
        assert held == (r.input_rows if r.loaded else 0)
    # The dirty sample breaks rules in most tables (null names, orphans, bad prices).
    assert not report["menu_items"].loaded and report["menu_items"].violation_rows > 0
    with pytest.raises(RuntimeError):
        nightly.warehouse_load(spark, base, root, stop_on_violation=True)


def test_raw_append_twice_doubles(spark):
    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="append-")
    pairs = (("menu_categories", "menu_categories"), ("staff_members", "staff_members"))
    one = {r.table_name: r.appended_rows for r in nightly.raw_table_append(spark, base, root, pairs).collect()}
    nightly.raw_table_append(spark, base, root, pairs)
    for table, n in one.items():
        assert spark.read.parquet(f"{root}/raw_append/{table}").count() == 2 * n


def test_detail_requires_columns(spark):
    from tillsight.operators.detail import order_detail
    lines = spark.createDataFrame([(1, 1, 1, 1)], "order_item_id long, order_id long, menu_item_id long, quantity int")
    orders = spark.createDataFrame([(1, "2024-01-01")], "order_id long, order_timestamp string")
    with pytest.raises(MissingColumnsError, match="^Missing required columns"):
        order_detail(lines, orders)
