"""Cleaning, view, payment, integrity and directory jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillsight.plans import cleaning, directory, kpis, nightly, quality, views

CASES = {
    "order_detail_staging": (nightly.order_detail_staging, nightly.ORDER_DETAIL_STAGING_SQL, False),
    "executive_summary": (kpis.executive_summary, kpis.EXECUTIVE_SUMMARY_SQL, False),
    "validation_report": (cleaning.validation_report, cleaning.VALIDATION_REPORT_SQL, False),
    "validate_orders": (cleaning.validate_orders, cleaning.VALIDATE_ORDERS_SQL, False),
    "validate_menu_items": (cleaning.validate_menu_items, cleaning.VALIDATE_MENU_ITEMS_SQL, False),
    "normalize_order_timestamps": (cleaning.normalize_order_timestamps,
                                   cleaning.NORMALIZE_ORDER_TIMESTAMPS_SQL, False),
    "deduplicate_order_lines": (cleaning.deduplicate_order_lines, cleaning.DEDUPLICATE_ORDER_LINES_SQL, False),
    "timestamp_parse_failures": (cleaning.timestamp_parse_failures, cleaning.TIMESTAMP_PARSE_FAILURES_SQL, False),
    "apply_defaults": (cleaning.apply_defaults, cleaning.APPLY_DEFAULTS_SQL, False),
    "raw_data_audit": (cleaning.raw_data_audit, cleaning.RAW_DATA_AUDIT_SQL, False),
    "items_per_category": (cleaning.items_per_category, cleaning.ITEMS_PER_CATEGORY_SQL, False),
    "catalog_summary": (cleaning.catalog_summary, cleaning.CATALOG_SUMMARY_SQL, False),
    "sales_lines": (views.sales_lines, views.SALES_LINES_SQL, False),
    "catalog_lines": (views.catalog_lines, views.CATALOG_LINES_SQL, False),
    "kpi_daily_revenue": (views.kpi_daily_revenue, views.KPI_DAILY_REVENUE_SQL, False),
    "kpi_average_order_value": (views.kpi_average_order_value, views.KPI_AVERAGE_ORDER_VALUE_SQL, False),
    "kpi_revenue_by_category": (views.kpi_revenue_by_category, views.KPI_REVENUE_BY_CATEGORY_SQL, False),
    "kpi_revenue_per_hour": (views.kpi_revenue_per_hour, views.KPI_REVENUE_PER_HOUR_SQL, False),
    "kpi_top_menu_items": (views.kpi_top_menu_items, views.KPI_TOP_MENU_ITEMS_SQL, True),
    "kpi_weekday_vs_weekend": (views.kpi_weekday_vs_weekend, views.KPI_WEEKDAY_VS_WEEKEND_SQL, False),
    "sales_trends_hourly": (views.sales_trends_hourly, views.SALES_TRENDS_HOURLY_SQL, True),
    "sales_weekday_vs_weekend": (views.sales_weekday_vs_weekend, views.SALES_WEEKDAY_VS_WEEKEND_SQL, False),
    "view_row_counts": (views.view_row_counts, views.VIEW_ROW_COUNTS_SQL, False),
    "derive_payments": (views.derive_payments, views.DERIVE_PAYMENTS_SQL, False),
    "payment_reconciliation": (views.payment_reconciliation, views.PAYMENT_RECONCILIATION_SQL, False),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL, False),
    "check_foreign_keys": (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL, False),
    "check_ranges": (quality.check_ranges, quality.CHECK_RANGES_SQL, False),
    "check_type_bounds": (quality.check_type_bounds, quality.CHECK_TYPE_BOUNDS_SQL, False),
    "integrity_summary": (quality.integrity_summary, quality.INTEGRITY_SUMMARY_SQL, False),
    "cascade_delete": (quality.cascade_delete, quality.CASCADE_DELETE_SQL, False),
    "cuisine_dimension": (directory.cuisine_dimension, directory.CUISINE_DIMENSION_SQL, False),
    "cuisine_bridge": (directory.cuisine_bridge, directory.CUISINE_BRIDGE_SQL, False),
    "restaurants_per_cuisine": (directory.restaurants_per_cuisine, directory.RESTAURANTS_PER_CUISINE_SQL, True),
    "directory_preparation": (directory.directory_preparation, directory.DIRECTORY_PREPARATION_SQL, False),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, sf):
    job, sql, ordered = CASES[name]
    base = data_dir(sf)
    cols, rows = duck(sql, base)
    assert_same_rows(job(spark, base), cols, rows, ordered=ordered)
