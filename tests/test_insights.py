"""Guest and menu-use jobs against their SQL."""

from __future__ import annotations

import pytest
from tillsight.operators import dashboard


def test_sales_cube_counts_an_order_once_in_each_subtotal(spark):
    """Order 1 is stored twice, with another month and site; its categories are food and none."""
    detail = spark.sql("""SELECT order_id, CAST(ts AS TIMESTAMP_NTZ) AS order_timestamp, location, category_name, 1 AS quantity,
                                 CAST(2 AS DECIMAL(21,2)) AS line_total
                          FROM VALUES (1, '2024-01-31', 'north', 'food'), (1, '2024-01-31', 'north', NULL), (1, '2024-02-01', NULL, 'food'),
                                      (1, '2024-02-01', NULL, NULL), (2, '2024-02-01', 'north', 'food') AS t(order_id, ts, location, category_name)""")
    counts = {tuple(row)[:4]: row["orders_count"] for row in dashboard.sales_cube(detail).collect()}
    assert {key[1:]: n for key, n in counts.items() if key[0] == "year_month"} == {("2024-01", None, None): 1, ("2024-02", None, None): 2}
    assert {key[2]: n for key, n in counts.items() if key[0] == "location"} == {"north": 2, None: 1}
    assert {key[3]: n for key, n in counts.items() if key[0] == "category_name"} == {"food": 2, None: 1}
    assert {key[2:]: n for key, n in counts.items() if key[0] == "location,category_name"} == {
        ("north", "food"): 2, ("north", None): 1, (None, "food"): 1, (None, None): 1}
    assert counts["total", None, None, None] == 2
