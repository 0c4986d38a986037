"""KPI jobs against their DuckDB statements, on the sample and the irregular tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillsight.plans import kpis

CASES = {
    "daily_revenue": (kpis.daily_revenue, kpis.DAILY_REVENUE_SQL, False),
    "weekly_revenue": (kpis.weekly_revenue, kpis.WEEKLY_REVENUE_SQL, False),
    "weekly_revenue_iso": (kpis.weekly_revenue_iso, kpis.WEEKLY_REVENUE_ISO_SQL, False),
    "monthly_revenue": (kpis.monthly_revenue, kpis.MONTHLY_REVENUE_SQL, False),
    "average_order_value": (kpis.average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL, False),
    "orders_per_day": (kpis.orders_per_day, kpis.ORDERS_PER_DAY_SQL, False),
    "revenue_per_hour": (kpis.revenue_per_hour, kpis.REVENUE_PER_HOUR_SQL, False),
    "peak_hours": (kpis.peak_hours, kpis.PEAK_HOURS_SQL, True),
    "weekday_vs_weekend": (kpis.weekday_vs_weekend, kpis.WEEKDAY_VS_WEEKEND_SQL, False),
    "top_menu_items": (kpis.top_menu_items, kpis.TOP_MENU_ITEMS_SQL, True),
    "revenue_by_category": (kpis.revenue_by_category, kpis.REVENUE_BY_CATEGORY_SQL, True),
    "hourly_profile": (kpis.hourly_profile, kpis.HOURLY_PROFILE_SQL, True),
    "daily_revenue_by_location": (kpis.daily_revenue_by_location, kpis.DAILY_REVENUE_BY_LOCATION_SQL, False),
    "location_peak_hours": (kpis.location_peak_hours, kpis.LOCATION_PEAK_HOURS_SQL, False),
    "category_share": (kpis.category_share, kpis.CATEGORY_SHARE_SQL, True),
    "top_n_items": (kpis.top_n_items, kpis.TOP_N_ITEMS_SQL, True),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_kpi_matches_sql(spark, name, sf):
    job, sql, ordered = CASES[name]
    base = data_dir(sf)
    cols, rows = duck(sql, base)
    assert_same_rows(job(spark, base), cols, rows, ordered=ordered)
