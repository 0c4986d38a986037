"""Deletes over the reference graph against a loop that follows every reference."""

import random

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cascade

COLUMNS = {
    "guests": "customer_id long, email string", "pos_orders": "order_id long, customer_id long, staff_id long",
    "order_lines": "order_item_id long, order_id long, menu_item_id long", "payments": "payment_id long, order_id long",
    "restaurants": "restaurant_id long", "restaurant_cuisines": "restaurant_id long, category_id long"}


def by_hand(rows, gone):
    """Follow references from removed rows until nothing more goes."""
    names = {t: [c.split()[0] for c in ddl.split(", ")] for t, ddl in COLUMNS.items()}
    while True:
        more = set()
        for child, column, parent, key in cascade.REFERENCES:
            if child not in rows or parent not in rows:
                continue
            keys = {rows[parent][i][names[parent].index(key)] for t, i in gone if t == parent} - {None}
            more |= {(child, i) for i, row in enumerate(rows[child]) if row[names[child].index(column)] in keys}
            more |= {(parent, i) for i, row in enumerate(rows[parent]) if row[names[parent].index(key)] in keys}
        if more <= gone:
            return {t: sorted((r for i, r in enumerate(rows[t]) if (t, i) not in gone), key=str) for t in rows}
        gone = gone | more


@pytest.mark.parametrize("start", ["guests", "pos_orders", "restaurants"])
def test_equals_following_references(spark, start):
    draw = random.Random(7)
    rows = {t: [tuple(draw.choice([None, *range(9)]) if "string" not in c else "x" for c in ddl.split(", ")) for _ in range(25)]
            for t, ddl in COLUMNS.items()}
    key = COLUMNS[start].split()[0]
    tables = {t: spark.createDataFrame(own, COLUMNS[t]) for t, own in rows.items()}
    left = cascade.survivors(cascade.mark_cascade(tables, {start: F.col(key) <= 2}))
    expected = by_hand(rows, {(start, i) for i, r in enumerate(rows[start]) if r[0] is not None and r[0] <= 2})
    assert {t: sorted(map(tuple, df.collect()), key=str) for t, df in left.items()} == expected
    assert sum(map(len, expected.values())) < sum(map(len, rows.values()))


def test_circles_and_unknown_tables(spark):
    one = spark.createDataFrame([(1, 1)], "a long, b long")
    with pytest.raises(ValueError):
        cascade.mark_cascade({"x": one, "y": one}, {"x": F.lit(True)}, [("x", "a", "y", "b"), ("y", "a", "x", "b")])
    with pytest.raises(ValueError):
        cascade.mark_cascade({"x": one}, {"z": F.lit(True)})
