"""Order history and guest records against SQL and against plain loops."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillsight.operators.components import components
from tillsight.operators.guest_records import guest_identities
from tillsight.operators.order_history import order_versions, staff_shifts
from tillsight.plans import records
from tillsight.session import Workspace
from tillsight.sources.tables import FILE_POSITION

ORDER = "order_id long, customer_id long, staff_id long, order_timestamp string, order_status string, location string"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [records.order_versions, records.staff_shifts, records.guest_data_erasure])
def test_job_matches_sql(spark, job, sf):
    cols, rows = duck(getattr(records, f"{job.__name__.upper()}_SQL"), data_dir(sf))
    assert_same_rows(job(spark, data_dir(sf)), cols, rows)


def _persons(guests: list[dict]) -> dict[int, int]:
    """Each record's smallest linked record, found by merging labels until nothing changes."""
    label, keys = {g["customer_id"]: g["customer_id"] for g in guests}, {}
    for g in guests:
        digits = re.sub("[^0-9]", "", g["phone"] or "")
        for key in ((g["email"] or "").strip().lower(), digits[-10:] if len(digits) >= 10 else ""):
            if key:
                keys.setdefault(key, set()).add(g["customer_id"])
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            low = min(label[m] for m in members)
            for m in members:
                changed |= label[m] != low
                label[m] = low
    return label


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_guest_identities_equal_merged_labels(spark, sf):
    label = _persons(pq.read_table(f"{data_dir(sf)}/guests.parquet").to_pylist())
    sizes = list(label.values())
    assert (sorted(tuple(r) for r in records.guest_identities(spark, data_dir(sf)).collect())
            == sorted((c, p, sizes.count(p)) for c, p in label.items()))


def test_guest_identities_link_over_several_steps(spark):
    # Made-up addresses and numbers.
    rows = [(9, "a@x.example", None), (5, " A@X.example\t", "+1 (555) 010-2000"), (7, None, "5550102000"), (3, "", "12345"),
            (2, " ", "12345"), (1, None, None)]
    with Workspace(spark) as space:
        found = guest_identities(spark.createDataFrame(rows, "customer_id long, email string, phone string"), space).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (5, 5, 3), (7, 5, 3), (9, 5, 3)]


@pytest.mark.parametrize("edges,expected", [
    ([], {}),
    ([(1, 1), (None, 2)], {}),
    ([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], {**{i: 0 for i in range(41)}, 100: 100, 101: 100}),
    ([(5000, i) for i in range(1, 3000)] + [(7000, 5000), (6000, 7000)], {i: 1 for i in [*range(1, 3000), 5000, 6000, 7000]}),
    ([(50, i) for i in range(1, 50)] + [(50, 60), (61, 60)], {i: 1 for i in [*range(1, 51), 60, 61]}),
])
def test_components(spark, edges, expected):
    with Workspace(spark) as space:
        found = components(spark.createDataFrame(edges, "a long, b long"), space).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def _in_file(spark, rows):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"{ORDER}, {FILE_POSITION} int")


def test_versions_keep_returns_and_skip_resent_rows(spark):
    new, paid = (1, None, 4, " x ", "new", None), (1, None, 4, " x ", "paid", None)
    found = order_versions(_in_file(spark, [new, new, paid, (2, 5, None, None, None, None), paid, new])).collect()
    assert sorted((r.order_id, r.version_no, r.order_status, r.is_current) for r in found if r.order_id == 1) == [
        (1, 1, "new", False), (1, 2, "paid", False), (1, 3, "new", True)]
    assert [(r.version_no, r.is_current) for r in found if r.order_id == 2] == [(1, True)]


def test_shift_ends_after_a_gap_of_more_than_four_hours(spark):
    at = ["2024-01-01 22:30:00", "2024-01-02 02:30:00", "2024-01-02 06:30:01", "2024-01-02", "junk", None]
    orders = _in_file(spark, [(i, None, 7, t, None, None) for i, t in enumerate(at)] + [(9, None, None, at[0], None, None)])
    lines = spark.createDataFrame([(0, 2, Decimal("1.50")), (0, 1, None), (2, 1, None)],
                                  "order_id long, quantity int, item_price decimal(10,2)")
    found = sorted(map(tuple, staff_shifts(orders, lines).collect()))
    start = datetime(2024, 1, 1, 22, 30)
    assert found == [(7, start, start + timedelta(hours=4), 2, Decimal("3.00")),
                     (7, datetime(2024, 1, 2, 6, 30, 1), datetime(2024, 1, 2, 6, 30, 1), 1, Decimal("0.00"))]


def test_current_orders_are_the_last_rows(spark, scratch_dir):
    base, out = data_dir("sf0.001"), f"{scratch_dir}/history"
    records.order_versions(spark, base, out=out)
    last = {o["order_id"]: tuple(o.values()) for o in pq.read_table(f"{base}/pos_orders.parquet").to_pylist()}
    current = spark.read.parquet(f"{out}/current_orders").collect()
    assert len(current) == len(last) and {r.order_id: tuple(r) for r in current} == last


def test_erasure_keeps_all_else_and_ends_after_one_run(spark, scratch_dir):
    base, out = data_dir("sf0.01"), f"{scratch_dir}/erased"
    erased = {r.customer_id for r in records.guest_data_erasure(spark, base, out=out).collect()}
    assert erased
    expected = pq.read_table(f"{base}/pos_orders.parquet").to_pylist()
    for order in expected:
        order["customer_id"] = None if order["customer_id"] in erased else order["customer_id"]
    stored = sorted(spark.read.parquet(f"{out}/pos_orders.parquet").inputFiles())
    written = [row for part in stored for row in pq.read_table(part.removeprefix("file://")).to_pylist()]
    assert written == expected
    guests = {g["customer_id"] for g in pq.read_table(f"{base}/guests.parquet").to_pylist()}
    assert {r.customer_id for r in spark.read.parquet(f"{out}/guests.parquet").collect()} == guests - erased
    assert records.guest_data_erasure(spark, out, out=f"{scratch_dir}/erased_again").count() == 0
