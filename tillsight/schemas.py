"""Declared column types of the raw exports and the warehouse tables.

Raw tables are read by column name and cast to these types, so a file whose
columns come in another order, or a CSV whose values arrive as text, binds the
same way.  Extra columns are kept.
"""

from __future__ import annotations

# Raw till, back-office and directory exports: (column, Spark SQL type).
RAW_TABLES: dict[str, list[tuple[str, str]]] = {
    "menu_categories": [("category_id", "bigint"), ("category_name", "string")],
    "menu_items": [
        ("menu_item_id", "bigint"),
        ("category_id", "bigint"),
        ("item_name", "string"),
        ("item_description", "string"),
        ("unit_price", "decimal(10,2)"),
    ],
    "staff_members": [
        ("staff_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("role", "string"),
        ("hire_date", "date"),
    ],
    "guests": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("created_at", "timestamp_ntz"),
    ],
    "pos_orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("staff_id", "bigint"),
        ("order_timestamp", "string"),
        ("order_status", "string"),
        ("location", "string"),
    ],
    "order_lines": [
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("menu_item_id", "bigint"),
        ("quantity", "int"),
        ("item_price", "decimal(10,2)"),
    ],
    "payments": [
        ("payment_id", "bigint"),
        ("order_id", "bigint"),
        ("payment_method", "string"),
        ("payment_amount", "decimal(10,2)"),
        ("payment_timestamp", "timestamp_ntz"),
    ],
    "inventory_usage": [
        ("inventory_usage_id", "bigint"),
        ("menu_item_id", "bigint"),
        ("usage_date", "date"),
        ("quantity_used", "decimal(18,2)"),
        ("unit", "string"),
    ],
    "restaurant_listings": [
        ("restaurant_id", "bigint"),
        ("restaurant_name", "string"),
        ("country_code", "int"),
        ("city", "string"),
        ("address", "string"),
        ("locality", "string"),
        ("locality_verbose", "string"),
        ("longitude", "double"),
        ("latitude", "double"),
        ("cuisines", "string"),
        ("average_cost_for_two", "double"),
        ("currency", "string"),
        ("has_table_booking", "string"),
        ("has_online_delivery", "string"),
        ("is_delivering_now", "string"),
        ("switch_to_order_menu", "string"),
        ("price_range", "int"),
        ("aggregate_rating", "double"),
        ("rating_color", "string"),
        ("rating_text", "string"),
        ("votes", "int"),
    ],
}

# The seven sales tables the nightly job reads; the first two are required.
SALES_TABLES = (
    "pos_orders",
    "order_lines",
    "menu_items",
    "menu_categories",
    "guests",
    "staff_members",
    "payments",
)
REQUIRED_SALES_TABLES = ("pos_orders", "order_lines")

# Warehouse tables: name -> (source raw table, DDL).  Listed parents first, so
# loading in this order never writes a child before the rows it refers to.
WAREHOUSE_TABLES: dict[str, tuple[str, str]] = {
    "categories": ("menu_categories", "category_id BIGINT, category_name STRING"),
    "menu_items": (
        "menu_items",
        "menu_item_id BIGINT, category_id BIGINT, item_name STRING, "
        "item_description STRING, unit_price DECIMAL(10,2)",
    ),
    "customers": (
        "guests",
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "phone STRING, created_at TIMESTAMP_NTZ",
    ),
    "staff": (
        "staff_members",
        "staff_id BIGINT, first_name STRING, last_name STRING, role STRING, hire_date DATE",
    ),
    "orders": (
        "pos_orders",
        "order_id BIGINT, customer_id BIGINT, staff_id BIGINT, "
        "order_timestamp TIMESTAMP_NTZ, order_status STRING, location STRING",
    ),
    "order_items": (
        "order_lines",
        "order_item_id BIGINT, order_id BIGINT, menu_item_id BIGINT, quantity INT, "
        "item_price DECIMAL(10,2)",
    ),
    "payments": (
        "payments",
        "payment_id BIGINT, order_id BIGINT, payment_method STRING, "
        "payment_amount DECIMAL(10,2), payment_timestamp TIMESTAMP_NTZ",
    ),
}

# Directory flags stored as "Yes"/"No" text in the listings.
DIRECTORY_FLAGS = (
    "has_table_booking",
    "has_online_delivery",
    "is_delivering_now",
    "switch_to_order_menu",
)
