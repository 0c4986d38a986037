"""Physical plans: what reaches the scans, where the shuffles are, what is broadcast."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_dir
from tillsight.operators import kpis as kpi_ops
from tillsight.operators.clean import keep_first
from tillsight.plans import inputs, kpis, quality, views
from tillsight.plans.inputs import clean_lines
from tillsight.session import checkpoint_dir
from tillsight.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    """Plan as if every fact table were far above the broadcast threshold."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(kpis.daily_revenue(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_timestamp)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_timestamp:string>" in plan
    # The lines scan reads only what daily revenue needs (no menu item id).
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,quantity:int,item_price:decimal(10,2)" in plan


def test_keep_first_limits_before_and_after_the_shuffle(spark):
    lines = read_table(spark, data_dir("sf0.01"), "order_lines", with_position=True)
    plan = _plan(keep_first(lines, ["order_item_id"]))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan and "Final" in plan
    # Order lines, of which few repeat, are sorted and limited only after the shuffle.
    plan = _plan(clean_lines(spark, data_dir("sf0.01")))
    after, before = plan.split("Exchange hashpartitioning(order_item_id")
    assert after.count("WindowGroupLimit") == 1 and "Final" in after and "Sort [" in after
    assert "WindowGroupLimit" not in before and "Sort [" not in before


def test_joins_carry_no_broadcast_hint(spark, no_auto_broadcast):
    plan = _plan(inputs.detail(spark, data_dir("sf0.01")).groupBy("category_name").count())
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_aggregates_combine_map_side(spark):
    plan = _plan(kpis.peak_hours(spark, data_dir("sf0.01")))
    assert "partial_count" in plan or "partial_sum" in plan


def test_kpi_column_types_are_stable(spark):
    base = data_dir("sf0.001")
    expected = {
        kpis.daily_revenue: [("order_date", "date"), ("total_revenue", "decimal(31,2)")],
        kpis.weekly_revenue: [("year", "int"), ("week", "int"), ("total_revenue", "decimal(31,2)")],
        kpis.monthly_revenue: [("year_month", "string"), ("total_revenue", "decimal(31,2)")],
        kpis.average_order_value: [("average_order_value", "double")],
        kpis.orders_per_day: [("order_date", "date"), ("orders_count", "bigint")],
        kpis.peak_hours: [("hour", "int"), ("orders_count", "bigint")],
        kpis.weekday_vs_weekend: [("day_type", "string"), ("orders_count", "bigint"),
                                  ("total_revenue", "decimal(31,2)")],
        kpis.top_menu_items: [("item_name", "string"), ("total_quantity", "bigint"),
                              ("total_revenue", "decimal(31,2)")],
        kpis.daily_revenue_by_location: [("location", "string"), ("order_date", "date"),
                                         ("orders_count", "bigint"), ("total_revenue", "decimal(31,2)")],
    }
    for job, cols in expected.items():
        assert [(f.name, f.dataType.simpleString()) for f in job(spark, base).schema.fields] == cols, job.__name__


def _stored_folders(spark):
    root = os.path.join(checkpoint_dir(spark), "tillsight-stage")
    return sum(len(folders) for _, folders, _ in os.walk(root))


def test_jobs_clean_the_lines_once_and_leave_nothing_behind(spark, monkeypatch):
    """Reads of order_lines are counted at the only function that scans raw tables."""
    reads = []
    monkeypatch.setattr(inputs, "read_table", lambda s, b, name, **k: reads.append(name) or read_table(s, b, name, **k))
    before = _stored_folders(spark)
    for job in (quality.check_foreign_keys, quality.check_unique, quality.integrity_summary, kpis.executive_summary,
                views.view_row_counts):
        reads.clear()
        job(spark, data_dir("sf0.001")).collect()
        # Counting the views' rows defines them once more over the raw tables, without reading them.
        assert reads.count("order_lines") == (2 if job is views.view_row_counts else 1), job.__name__
    assert _stored_folders(spark) == before


def test_kpis_are_the_same_on_summed_tables(spark):
    lines = inputs.detail(spark, data_dir("odd")).cache()
    orders, items = kpi_ops.summed_by_order(lines), kpi_ops.summed_by_item(lines)
    for name in kpi_ops.KPIS:
        summed = kpi_ops.run_kpi(name, items if name in kpi_ops.ITEM_KPIS else orders)
        direct = kpi_ops.run_kpi(name, lines)
        assert summed.dtypes == direct.dtypes, name
        assert sorted(map(str, summed.collect())) == sorted(map(str, direct.collect())), name
    assert kpi_ops.run_kpi(lambda df: df.groupBy("location").count(), lines).count() > 1
    lines.unpersist()


def test_first_lines_are_sorted_without_file_paths(spark):
    plan = _plan(clean_lines(spark, data_dir("sf0.01")))
    assert "file_path" not in plan and "row_index" in plan


def test_first_line_of_a_table_in_several_files(spark):
    base = tempfile.mkdtemp(prefix="several files %-")
    for i, quantity in enumerate((5, 6, 7)):
        line = spark.createDataFrame([(1, quantity)], "order_item_id bigint, quantity int").selectExpr(
            "order_item_id", "2L AS order_id", "3L AS menu_item_id", "quantity", "CAST(1 AS decimal(10,2)) AS item_price")
        line.coalesce(1).write.parquet(f"{base}/order_lines.parquet/part={2 - i}")
    assert [r.quantity for r in clean_lines(spark, base).collect()] == [7]
