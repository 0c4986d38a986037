"""Payments per method and site against sums made one by one."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tillsight.plans import views


def test_equals_sums_made_one_by_one(spark):
    for sf in ("sf0.001", "odd"):
        base = data_dir(sf)
        sites: dict = {}
        for order in pq.read_table(f"{base}/pos_orders.parquet").to_pylist():
            sites.setdefault(order["order_id"], order["location"])
        tidy = lambda text: None if text is None else text.strip().lower()
        rows, payments = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)]), pq.read_table(f"{base}/payments.parquet").to_pylist()
        for p in payments:
            row, amount = rows[tidy(p["payment_method"]), tidy(sites.get(p["order_id"]))], p["payment_amount"] or 0
            at = 2 if amount < 0 else 0
            row[at] += 1
            row[at + 1] += amount
        found = views.payment_method_mix(spark, base).collect()
        assert {(r.payment_method, r.location): [r.payment_count, r.paid_amount, r.refund_count, r.refunded_amount]
                for r in found} == dict(rows)
        assert sum(r.payment_count + r.refund_count for r in found) == len(payments)
        for r in found:
            taken = sum(row[1] for (_, site), row in rows.items() if site == r.location)
            assert r.paid_share is None if not taken else abs(r.paid_share - float(r.paid_amount / taken)) < 1e-12
