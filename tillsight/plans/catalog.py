"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import cleaning, directory, forecasting, kpis, nightly, quality, streams, views

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # cleaning and profiling
    "validate_orders": cleaning.validate_orders,
    "validate_menu_items": cleaning.validate_menu_items,
    "normalize_order_timestamps": cleaning.normalize_order_timestamps,
    "deduplicate_order_lines": cleaning.deduplicate_order_lines,
    "timestamp_parse_failures": cleaning.timestamp_parse_failures,
    "apply_defaults": cleaning.apply_defaults,
    "validation_report": cleaning.validation_report,
    "raw_data_audit": cleaning.raw_data_audit,
    "items_per_category": cleaning.items_per_category,
    "catalog_summary": cleaning.catalog_summary,
    # KPIs and dashboard
    "daily_revenue": kpis.daily_revenue,
    "weekly_revenue": kpis.weekly_revenue,
    "weekly_revenue_iso": kpis.weekly_revenue_iso,
    "monthly_revenue": kpis.monthly_revenue,
    "average_order_value": kpis.average_order_value,
    "orders_per_day": kpis.orders_per_day,
    "approx_orders_per_day": kpis.approx_orders_per_day,
    "revenue_per_hour": kpis.revenue_per_hour,
    "peak_hours": kpis.peak_hours,
    "weekday_vs_weekend": kpis.weekday_vs_weekend,
    "top_menu_items": kpis.top_menu_items,
    "revenue_by_category": kpis.revenue_by_category,
    "hourly_profile": kpis.hourly_profile,
    "daily_revenue_by_location": kpis.daily_revenue_by_location,
    "location_peak_hours": kpis.location_peak_hours,
    "category_share": kpis.category_share,
    "top_n_items": kpis.top_n_items,
    "executive_summary": kpis.executive_summary,
    # views and payments
    "sales_lines": views.sales_lines,
    "catalog_lines": views.catalog_lines,
    "kpi_daily_revenue": views.kpi_daily_revenue,
    "kpi_average_order_value": views.kpi_average_order_value,
    "kpi_revenue_by_category": views.kpi_revenue_by_category,
    "kpi_revenue_per_hour": views.kpi_revenue_per_hour,
    "kpi_top_menu_items": views.kpi_top_menu_items,
    "kpi_weekday_vs_weekend": views.kpi_weekday_vs_weekend,
    "sales_trends_hourly": views.sales_trends_hourly,
    "sales_weekday_vs_weekend": views.sales_weekday_vs_weekend,
    "view_row_counts": views.view_row_counts,
    "derive_payments": views.derive_payments,
    "payment_reconciliation": views.payment_reconciliation,
    # integrity
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_foreign_keys": quality.check_foreign_keys,
    "check_ranges": quality.check_ranges,
    "check_type_bounds": quality.check_type_bounds,
    "integrity_summary": quality.integrity_summary,
    "cascade_delete": quality.cascade_delete,
    # directory
    "cuisine_dimension": directory.cuisine_dimension,
    "cuisine_bridge": directory.cuisine_bridge,
    "restaurants_per_cuisine": directory.restaurants_per_cuisine,
    "directory_preparation": directory.directory_preparation,
    # forecasting
    "fill_daily_gaps": forecasting.fill_daily_gaps,
    "holdout_split": forecasting.holdout_split,
    "future_dates": forecasting.future_dates,
    "baseline_forecast": forecasting.baseline_forecast,
    "location_baseline_forecast": forecasting.location_baseline_forecast,
    "sarima_forecast": forecasting.sarima_forecast,
    "sarima_diagnostics": forecasting.sarima_diagnostics,
    "additive_forecast": forecasting.additive_forecast,
    "forecast_components": forecasting.forecast_components,
    "backtest": forecasting.backtest,
    "forecast_metrics": forecasting.forecast_metrics,
    "model_comparison": forecasting.model_comparison,
    "revenue_forecast_study": forecasting.revenue_forecast_study,
    "next_week_forecast": forecasting.next_week_forecast,
    "location_next_week_forecast": forecasting.location_next_week_forecast,
    "location_forecast_metrics": forecasting.location_forecast_metrics,
    "location_model_comparison": forecasting.location_model_comparison,
    "location_sarima_diagnostics": forecasting.location_sarima_diagnostics,
    # nightly job and warehouse
    "order_detail_staging": nightly.order_detail_staging,
    "daily_etl_run": nightly.daily_etl_run,
    "warehouse_load": nightly.warehouse_load,
    "kpi_report_read": nightly.kpi_report_read,
    "raw_table_append": nightly.raw_table_append,
    # streaming
    "incremental_daily_revenue": streams.incremental_daily_revenue,
    "streaming_hourly_sales": streams.streaming_hourly_sales,
    "streaming_order_quarantine": streams.streaming_order_quarantine,
}
