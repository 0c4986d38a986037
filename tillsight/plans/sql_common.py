"""DuckDB statements that state what the jobs compute, used as test oracles.

They read the raw tables by name (views over the same Parquet files) and
restate the cleaning rules in plain SQL: timestamp text is trimmed, must
have an accepted shape and a valid date, lines keep their first row per
order_item_id in file order, and the detail is a left join of lines to
orders and the menu.
"""

# Leading / trailing Unicode white space, as a regular-expression class.
WS = r"[\t\n\x0b\f\r\x{85}\pZ]"

TS_SHAPE = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?|T\d{2}:\d{2}:\d{2})?"

ORDERS_CLEAN_CTE = rf"""
orders_clean AS (
  SELECT order_id, customer_id, staff_id,
         CASE WHEN regexp_full_match(t, '{TS_SHAPE}') THEN try_cast(t AS TIMESTAMP) END AS order_timestamp,
         order_status, location
  FROM (SELECT *, regexp_replace(order_timestamp, '^{WS}+|{WS}+$', '', 'g') AS t
        FROM pos_orders WHERE order_timestamp IS NOT NULL)
)"""

LINES_CLEAN_CTE = """
lines_clean AS (
  SELECT order_item_id, order_id, menu_item_id, quantity, item_price FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM order_lines))
  WHERE rn = 1
)"""

DETAIL_CTE = """
detail AS (
  SELECT l.order_item_id, l.order_id, l.menu_item_id, l.quantity, l.item_price,
         o.order_timestamp, o.location, l.quantity * l.item_price AS line_total,
         m.item_name, m.category_id, c.category_name
  FROM lines_clean l
  LEFT JOIN orders_clean o ON l.order_id = o.order_id
  LEFT JOIN menu_items m ON l.menu_item_id = m.menu_item_id
  LEFT JOIN menu_categories c ON m.category_id = c.category_id
)"""

SALES_LINES_CTE = """
sales AS (
  SELECT o.order_id, o.order_timestamp, o.location, o.order_status,
         l.order_item_id, l.menu_item_id, l.quantity, l.item_price
  FROM orders_clean o JOIN lines_clean l ON o.order_id = l.order_id
)"""

WITH_DETAIL = "WITH " + ",".join([ORDERS_CLEAN_CTE, LINES_CLEAN_CTE, DETAIL_CTE]) + "\n"
WITH_SALES = "WITH " + ",".join([ORDERS_CLEAN_CTE, LINES_CLEAN_CTE, SALES_LINES_CTE]) + "\n"
WITH_CLEAN = "WITH " + ",".join([ORDERS_CLEAN_CTE, LINES_CLEAN_CTE]) + "\n"

MONEY = "DECIMAL(31,2)"


def revenue(expr: str = "line_total") -> str:
    """Sum that is 0 when every value is null."""
    return f"CAST(coalesce(sum({expr}), 0) AS {MONEY})"


def half_even_ratio(num: str, den: str, scale_factor: int) -> str:
    """num / den rounded half to even on a 1/scale_factor grid, exactly (integers, den > 0)."""
    q = f"(({num}) // ({den}))"
    r = f"(({num}) % ({den}))"
    up = f"(2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1))"
    return (f"CASE WHEN ({den}) <> 0 THEN CAST({q} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE)"
            f" / {float(scale_factor)} END")
