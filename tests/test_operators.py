"""Operators on small inputs built here, with odd rows, against hand-worked results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsight.functions.columns import parse_timestamp_text, round_half_even_ratio
from tillsight.operators import cascade, clean, dashboard, directory, integrity, kpis, payments, validate
from tillsight.plans import kpis as kpi_jobs
from tillsight.sources.files import report_read, report_write
from tillsight.sources.tables import FILE_POSITION, read_table

D = Decimal


@pytest.fixture(scope="module")
def fixture_detail(spark):
    rows = [
        (1, dt.datetime(2023, 1, 2, 10), 2, D("50.00"), "Burger", "Fastfood"),
        (1, dt.datetime(2023, 1, 2, 10), 1, D("30.00"), "Fries", "Fastfood"),
        (2, dt.datetime(2023, 1, 3, 14), 3, D("50.00"), "Burger", "Fastfood"),
        (2, dt.datetime(2023, 1, 3, 14), 1, D("100.00"), "Pizza", "Fastfood"),
        (3, dt.datetime(2023, 1, 7, 19), 1, D("60.00"), "Latte", "Coffee"),
        (3, dt.datetime(2023, 1, 7, 19), 2, D("40.00"), "Cookie", "Desserts"),
    ]
    df = spark.createDataFrame(rows, "order_id long, order_timestamp timestamp_ntz, quantity int, "
                                     "item_price decimal(10,2), item_name string, category_name string")
    return df.withColumn("line_total", F.col("quantity") * F.col("item_price")).withColumn("location", F.lit("A"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_fixture_kpis(fixture_detail):
    d = fixture_detail
    assert sorted(_rows(kpis.daily_revenue(d))) == [
        (dt.date(2023, 1, 2), D("130.00")), (dt.date(2023, 1, 3), D("250.00")), (dt.date(2023, 1, 7), D("140.00"))]
    assert _rows(kpis.weekly_revenue(d)) == [(2023, 1, D("520.00"))]
    assert _rows(kpis.monthly_revenue(d)) == [("2023-01", D("520.00"))]
    assert _rows(kpis.average_order_value(d)) == [(173.33,)]
    assert sorted(_rows(kpis.orders_per_day(d))) == [
        (dt.date(2023, 1, 2), 1), (dt.date(2023, 1, 3), 1), (dt.date(2023, 1, 7), 1)]
    assert sorted(_rows(kpis.revenue_per_hour(d))) == [(10, D("130.00")), (14, D("250.00")), (19, D("140.00"))]
    assert _rows(kpis.peak_hours(d)) == [(10, 1), (14, 1), (19, 1)]
    assert sorted(_rows(kpis.weekday_vs_weekend(d))) == [("weekday", 2, D("380.00")), ("weekend", 1, D("140.00"))]
    assert _rows(kpis.top_menu_items(d)) == [
        ("Burger", 5, D("250.00")), ("Pizza", 1, D("100.00")), ("Cookie", 2, D("80.00")),
        ("Latte", 1, D("60.00")), ("Fries", 1, D("30.00"))]
    share = _rows(dashboard.category_share(kpis.revenue_by_category(d)))
    assert share == [("Fastfood", 7, D("380.00"), 73.1), ("Desserts", 2, D("80.00"), 15.4),
                     ("Coffee", 1, D("60.00"), 11.5)]
    summary = _rows(dashboard.executive_summary(
        kpis.daily_revenue(d), kpis.orders_per_day(d), kpis.average_order_value(d), kpis.peak_hours(d),
        kpis.top_menu_items(d), kpis.revenue_by_category(d)))
    assert summary == [(D("520.00"), 3, 173.33, 1.0, 10, "Burger", "Fastfood")]
    assert _rows(dashboard.top_n(kpis.top_menu_items(d), 2)) == [("Burger", 5, D("250.00")), ("Pizza", 1, D("100.00"))]


def test_kpis_require_columns(fixture_detail):
    for fn in (kpis.daily_revenue, kpis.average_order_value, kpis.top_menu_items, kpis.revenue_by_category):
        with pytest.raises(validate.MissingColumnsError, match="^Missing required columns"):
            fn(fixture_detail.drop("line_total"))


def test_empty_detail_gives_null_average(spark, fixture_detail):
    assert _rows(kpis.average_order_value(fixture_detail.limit(0))) == [(None,)]


def test_weekly_calendar_year_vs_iso_year(spark):
    d = spark.createDataFrame([(1, dt.datetime(2023, 1, 1, 12), D("5.00")), (2, dt.datetime(2022, 12, 30, 9), D("1.00"))],
                              "order_id long, order_timestamp timestamp_ntz, line_total decimal(21,2)")
    assert sorted(_rows(kpis.weekly_revenue(d))) == [(2022, 52, D("1.00")), (2023, 52, D("5.00"))]
    assert _rows(kpis.weekly_revenue_iso(d)) == [(2022, 52, D("6.00"))]


def test_timestamp_parsing_edge_cases(spark):
    # Made-up raw till text, including padding with tabs and no-break spaces.
    cases = {
        "2023-01-05 10:11:12": dt.datetime(2023, 1, 5, 10, 11, 12),
        " \t2023-01-05T10:11:12 ": dt.datetime(2023, 1, 5, 10, 11, 12),
        "2023-01-05 10:11": dt.datetime(2023, 1, 5, 10, 11),
        "2023-01-05": dt.datetime(2023, 1, 5),
        "2023-02-30 10:00:00": None,
        "2023-01-05 25:00:00": None,
        "05/01/2023 10:00": None,
        "2023": None,
        "2023-01": None,
        "2023-01-05T10:11": None,
        "2023-01-05 10:11:12.5": None,
        "not-a-date": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ts for r in df.select("s", parse_timestamp_text("s").alias("ts")).collect()}
    assert got == cases


def test_validators(spark):
    orders = spark.createDataFrame([(1, "2023-01-01", "x"), (None, "2023-01-02", "y"), (3, None, "z"), (1, "", "w")],
                                   "order_id long, order_timestamp string, location string")
    out = validate.validate_orders(orders)
    assert out.columns == orders.columns and out.count() == 3
    with pytest.raises(validate.MissingColumnsError, match="^Missing required columns"):
        validate.validate_orders(orders.drop("order_timestamp"))
    menu = spark.createDataFrame([(1, "a", D("-1.00")), (2, None, D("1.00")), (3, "c", None), (4, "d", D("0.00"))],
                                 "menu_item_id long, item_name string, unit_price decimal(10,2)")
    assert sorted(r.menu_item_id for r in validate.validate_menu_items(menu).collect()) == [1, 4]
    with pytest.raises(validate.MissingColumnsError):
        validate.validate_menu_items(menu.select("menu_item_id"))


def test_keep_first_uses_position_not_partitioning(spark):
    rows = [(10, 1, 5), (10, 2, 1), (20, 3, 9), (None, 4, 1), (None, 5, 2), (20, 0, 7)]
    df = spark.createDataFrame(rows, "id long, pos long, v long").repartition(3)
    got = sorted(_rows(clean.keep_first(df, ["id"], ["pos"]).select("id", "v")), key=lambda r: str(r[0]))
    assert got == [(10, 5), (20, 7), (None, 1)]
    composite = spark.createDataFrame([(1, 10, 1, 0), (1, 10, 2, 1), (1, 20, 3, 2)], "o long, i long, q int, pos long")
    assert clean.keep_first(composite, ["o", "i"], ["pos"]).count() == 2
    assert clean.keep_first(composite.limit(0), ["o"], ["pos"]).count() == 0


def test_normalize_skips_absent_columns(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert clean.normalize_timestamps(df).collect() == df.collect()


def test_defaults_only_fill_absent_columns(spark):
    with_status = spark.createDataFrame([(1, None), (2, "cancelled")], "order_id long, order_status string")
    assert _rows(clean.apply_defaults(with_status, clean.order_defaults())) == [(1, None), (2, "cancelled")]
    without = with_status.drop("order_status")
    assert {r.order_status for r in clean.apply_defaults(without, clean.order_defaults()).collect()} == {"completed"}
    guests = spark.createDataFrame([(1,)], "customer_id long")
    filled = clean.apply_defaults(guests, clean.guest_defaults()).collect()[0]
    assert isinstance(filled.created_at, dt.datetime)


@settings(max_examples=60, deadline=None)
@given(st.integers(-10**12, 10**12), st.integers(1, 10**6), st.sampled_from([1, 10, 100]))
def test_round_half_even_ratio_is_exact(spark, num, den, scale):
    got = spark.range(1).select(round_half_even_ratio(F.lit(num), F.lit(den), scale)).first()[0]
    want = float((D(num) / D(den)).quantize(D(1), rounding=ROUND_HALF_EVEN) / scale)
    assert got == want


def test_round_half_even_ties(spark):
    vals = spark.range(1).select(round_half_even_ratio(F.lit(12500), F.lit(1000), 100).alias("a"),
                                 round_half_even_ratio(F.lit(13500), F.lit(1000), 100).alias("b"),
                                 round_half_even_ratio(F.lit(1), F.lit(0), 100).alias("c")).first()
    assert (vals.a, vals.b, vals.c) == (0.12, 0.14, None)


def test_kpis_do_not_depend_on_session_time_zone(spark):
    base = data_dir("sf0.01")
    before = sorted(_rows(kpi_jobs.hourly_profile(spark, base)))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(_rows(kpi_jobs.hourly_profile(spark, base)))
        monthly = sorted(_rows(kpi_jobs.monthly_revenue(spark, base)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert monthly == sorted(_rows(kpi_jobs.monthly_revenue(spark, base)))


def test_csv_export_reads_like_parquet(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="csv-")
    src = spark.read.parquet(f"{base}/pos_orders.parquet")
    src.write.option("header", "true").option("escape", '"').csv(f"{out}/pos_orders.csv")
    from_csv = read_table(spark, out, "pos_orders")
    assert from_csv.dtypes == read_table(spark, base, "pos_orders").dtypes
    assert from_csv.count() == src.count()
    assert from_csv.where("order_id IS NULL").count() == 0
    assert sorted(r.order_id for r in from_csv.select("order_id").collect()) == \
        sorted(r.order_id for r in src.select("order_id").collect())


def test_position_is_file_order(spark):
    df = read_table(spark, data_dir("sf0.01"), "order_lines", with_position=True)
    first = df.orderBy(FILE_POSITION).select("order_item_id").limit(3).collect()
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "order_lines.parquet")).limit(3).collect()
    assert [r.order_item_id for r in first] == [r.order_item_id for r in raw]


def test_report_round_trip_with_dates(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="rep-"), "nested", "deeper")
    rev = spark.createDataFrame([(dt.date(2024, 1, 1), 5)], "order_date date, rev long")
    orders = spark.createDataFrame([(3,)], "cnt long")
    for fmt in ("parquet", "csv"):
        report_write({"revenue": rev, "orders": orders}, f"{root}/{fmt}", fmt=fmt)
        back = report_read(spark, f"{root}/{fmt}", ["revenue", "orders"], fmt=fmt,
                           date_columns={"revenue": ["order_date"]})
        assert back["revenue"].collect()[0].order_date == dt.date(2024, 1, 1)
        assert back["orders"].collect()[0].cnt == 3
    with pytest.raises(Exception):
        report_read(spark, f"{root}/parquet", ["missing"])


def test_payment_statuses(spark):
    expected = spark.createDataFrame(
        [(1, D("10.00")), (2, D("10.00")), (3, D("10.00")), (4, D("10.00")), (5, D("10.00"))],
        "order_id long, expected_amount decimal(31,2)")
    # Made-up payments: exact, short, split-and-over, unpaid (no row), amount missing, orphan.
    paid = spark.createDataFrame(
        [(1, D("10.00")), (2, D("4.00")), (3, D("6.00")), (3, D("5.00")), (5, None), (9, D("1.00"))],
        "order_id long, payment_amount decimal(10,2)")
    got = {r.order_id: (r.status, r.payment_count) for r in payments.reconcile_payments(expected, paid).collect()}
    assert got == {1: ("matched", 1), 2: ("short", 1), 3: ("over", 2), 4: ("unpaid", 0), 5: ("short", 1),
                   9: ("orphan_payment", 1)}


def test_cascade_delete_removes_every_repeat(spark):
    orders = spark.createDataFrame([(1, "cancelled"), (1, "completed"), (2, " cancelled"), (3, "Cancelled")],
                                   "order_id long, order_status string")
    lines = spark.createDataFrame([(1,), (1,), (2,), (7,)], "order_id long")
    kept, summary = cascade.cascade_delete(orders, {"order_lines": lines})
    assert sorted(_rows(summary)) == [("order_lines", 2, 2), ("pos_orders", 2, 2)]
    assert sorted(r.order_id for r in kept["order_lines"].collect()) == [2, 7]


def test_directory_helpers(spark):
    raw = spark.createDataFrame(
        [(1, " Cafe ,cafe,\tCafe,, Crêpe ", "Yes"), (2, None, "yes"), (3, "", None), (1, "Thai", "NO")],
        "`Restaurant ID` long, `Cuisines` string, `Has Table/Booking` string")
    tidy = directory.snake_case_columns(raw)
    assert tidy.columns == ["restaurant_id", "cuisines", "has_table_booking"]
    flags = directory.yes_no_flags(tidy, ["has_table_booking"])
    # Rows in order: (1, " Cafe ...", "Yes"), (1, "Thai", "NO"), (2, None, "yes"), (3, "", None).
    assert [r.has_table_booking for r in flags.orderBy("restaurant_id", "cuisines").collect()] == \
        [True, False, False, False]
    dim = directory.cuisine_dimension(tidy.repartition(4))
    assert _rows(dim.orderBy("category_id")) == [(1, "Cafe"), (2, "Crêpe"), (3, "Thai"), (4, "cafe")]
    bridge = directory.cuisine_bridge(tidy)
    assert sorted(_rows(bridge)) == [(1, 1), (1, 1), (1, 2), (1, 3), (1, 4)]


def test_approx_orders_per_day_error_is_bounded(spark):
    from tillsight.plans import inputs
    d = inputs.detail(spark, data_dir("sf0.01"), with_menu=False)
    exact = {r.order_date: r.orders_count for r in kpis.orders_per_day(d).collect()}
    approx = {r.order_date: r.orders_count for r in kpis.approx_orders_per_day(d).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_preview_and_sql_query(spark):
    from tillsight.operators.views import sql_query
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, v string")
    assert [r.k for r in dashboard.preview(df, 2).collect()] == [1, 2]
    df.createOrReplaceTempView("preview_sample")
    assert sql_query(spark, "SELECT count(*) AS n FROM preview_sample").first().n == 3


def test_csv_tokens_and_quotes(spark):
    base = tempfile.mkdtemp(prefix="csvtok-")
    os.makedirs(f"{base}/menu_categories.csv")
    # Made-up export text: missing-value tokens and a quoted name with a comma.
    with open(f"{base}/menu_categories.csv/part-0.csv", "w") as fh:
        fh.write('category_name,category_id\n"Soups, Stews",1\nNA,2\nN/A,3\nNULL,NA\nMains,5\n')
    df = read_table(spark, base, "menu_categories")
    assert df.dtypes == [("category_name", "string"), ("category_id", "bigint")]
    got = sorted((r.category_id or 0, r.category_name) for r in df.collect())
    assert got == [(0, None), (1, "Soups, Stews"), (2, None), (3, None), (5, "Mains")]


def test_bridge_can_keep_each_pair_once(spark):
    raw = spark.createDataFrame([(1, "Thai, Thai"), (1, "Thai, Thai"), (2, "Cafe")],
                                "restaurant_id long, cuisines string")
    assert directory.cuisine_bridge(raw).count() == 5
    assert directory.cuisine_bridge(raw, distinct=True).count() == 2


def test_expected_payments_equal_the_pairwise_definition(spark):
    # Repeated order rows, a line with no price, an order without lines and a line without an order.
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10)), (1, dt.datetime(2024, 1, 1, 8)), (2, None), (3, dt.datetime(2024, 1, 2)),
         (4, dt.datetime(2024, 1, 3))],
        "order_id long, order_timestamp timestamp_ntz")
    lines = spark.createDataFrame(
        [(10, 1, 2, D("3.50")), (11, 1, 1, None), (12, 2, 1, None), (13, 3, 4, D("1.25")), (14, 9, 1, D("9.00"))],
        "order_item_id long, order_id long, quantity int, item_price decimal(10,2)")
    from tillsight.operators.detail import sales_lines
    pairs = sales_lines(orders.withColumn("location", F.lit(None).cast("string"))
                        .withColumn("order_status", F.lit(None).cast("string")),
                        lines.withColumn("menu_item_id", F.lit(1).cast("long")))
    want = sorted(_rows(payments.derive_payments(pairs)))
    got = sorted(_rows(payments.expected_payments(orders, lines)))
    assert got == want
    assert got == [(1, D("14.00"), dt.datetime(2024, 1, 1, 8)), (2, D("0.00"), None),
                   (3, D("5.00"), dt.datetime(2024, 1, 2))]


def test_validators_on_empty_input_and_extra_columns(spark):
    empty = spark.createDataFrame([], "order_id long, order_timestamp string, note string")
    out = validate.validate_orders(empty)
    assert out.count() == 0 and out.columns == ["order_id", "order_timestamp", "note"]
    menu = spark.createDataFrame([], "menu_item_id long, item_name string, unit_price double, extra int")
    assert validate.validate_menu_items(menu).columns == menu.columns


def test_normalize_several_columns_each_on_its_own(spark):
    df = spark.createDataFrame([("2023-01-02T03:04:05", "2023-01-02"), ("junk", " 2023-01-03 10:00 ")],
                               "created_at string, updated_at string")
    got = [tuple(r) for r in clean.normalize_timestamps(df, ["created_at", "updated_at", "absent"]).collect()]
    assert got == [(dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2)),
                   (None, dt.datetime(2023, 1, 3, 10, 0))]
