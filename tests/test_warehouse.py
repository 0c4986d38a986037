"""The constrained warehouse load against a loop that takes rows one by one, and its tables in another session."""

import datetime
import decimal
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsight.operators import constraints, integrity
from tillsight.plans import views, warehouse
from tillsight.schemas import RAW_TABLES, WAREHOUSE_TABLES
from tillsight.session import Workspace
from tillsight.sources import warehouse as store
from tillsight.sources.tables import FILE_POSITION


def _local_breaks(table, row):
    broken = [f"not_null:{c}" for c in integrity.NOT_NULL_RULES[table] if row[c] is None]
    for t, rule, _ in integrity.RANGE_RULES:
        column = rule.removeprefix("range:").split(">")[0]
        if t == table and row[column] is not None and (row[column] < 0 or (row[column] == 0 and not rule.endswith("=0"))):
            broken.append(rule)
    broken += [f"len:{c}<={n}" for c, n in integrity.LENGTH_RULES.get(table, ()) if row[c] is not None and len(row[c]) > n]
    return broken + [f"num:{c}" for c, p, s in integrity.NUMERIC_RULES.get(table, ())
                     if row[c] is not None and abs(row[c]) >= 10 ** (p - s)]


def load_row_by_row(sources):
    """Refusals (table, id, rule) and the accepted rows of each source."""
    taken = {source: [] for source, _ in WAREHOUSE_TABLES.values()}
    held = {(source, c): set() for source in taken for c in (*integrity.UNIQUE_RULES[source], RAW_TABLES[source][0][0])}
    refused = []
    for source in taken:
        for row in sorted(sources[source].collect(), key=lambda r: r[FILE_POSITION]):
            broken = _local_breaks(source, row)
            broken += [f"fk:{c}->{parent}" for child, c, parent, key in integrity.FOREIGN_KEY_RULES
                       if child == source and row[c] is not None and row[c] not in held[parent, key]]
            broken += [f"unique:{c}" for c in integrity.UNIQUE_RULES[source] if row[c] is not None and row[c] in held[source, c]]
            refused += [(source, row[0], rule) for rule in broken]
            if not broken:
                taken[source].append(row)
                for (table, c), values in held.items():
                    if table == source and row[c] is not None:
                        values.add(row[c])
    return sorted(refused, key=str), taken


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    return root, warehouse.constrained_warehouse_load(spark, data_dir("odd"), root, "sound").collect()


def test_load_equals_row_by_row(spark, loaded):
    refused, taken = load_row_by_row(warehouse.positioned_sources(spark, data_dir("odd")))
    assert sorted(map(tuple, loaded[1]), key=str) == refused
    for table, (source, _) in WAREHOUSE_TABLES.items():
        stored = spark.table(f"sound.{table}")
        assert stored.columns == [c for c, _ in RAW_TABLES[source]]
        assert sorted(map(str, map(tuple, stored.collect()))) == sorted(str(tuple(r)[:len(stored.columns)]) for r in taken[source])


def test_checks_find_nothing_in_accepted_rows(spark, loaded):
    tables = {source: spark.table(f"sound.{table}") for table, (source, _) in WAREHOUSE_TABLES.items()}
    assert integrity.integrity_summary(tables).where("violations > 0").count() == 0


def test_refused_rows_free_their_other_values(spark):
    """Made-up guests whose ids and addresses collide in chains."""
    draw = random.Random(2)
    ddl = ", ".join(f"{c} {t}" for c, t in RAW_TABLES["guests"]) + f", {FILE_POSITION} struct<file: string, row: bigint>"
    when = datetime.datetime(2024, 1, 1)
    chain = [(i // 2, "a", "b", f"{(i + 1) // 2}@x", None, when, ("c", i)) for i in range(11)]
    mixed = [(draw.randrange(25), "a", draw.choice(["b", "b" * 101]), draw.choice([None, *(f"{n}@y" for n in range(25))]), None,
              draw.choice([when, when, when, None]), ("m", i)) for i in range(80)]
    for rows in (chain, mixed, []):
        guests = spark.createDataFrame(rows, ddl)
        sources = {source: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in RAW_TABLES[source])
                                                 + f", {FILE_POSITION} struct<file: string, row: bigint>")
                   for source, _ in WAREHOUSE_TABLES.values()} | {"guests": guests}
        expected, taken = load_row_by_row(sources)
        with Workspace(spark) as space:
            judged = constraints.judge("guests", guests, FILE_POSITION, {}, space)
            found = judged.refused.select(F.lit("guests"), "customer_id", F.explode("rules")).collect()
            assert sorted(map(tuple, found), key=str) == expected
            assert sorted(r[0] for r in judged.accepted.collect()) == sorted(r[0] for r in taken["guests"])


def test_views_equal_those_of_the_session(spark, loaded):
    tables = {name: spark.table(f"sound.{name}") for name in ("orders", "order_items", "menu_items", "categories")}
    for name, view in views.view_ops.VIEWS.items():
        stored, direct = spark.table(f"sound.{name}"), view(tables)
        assert stored.dtypes == direct.dtypes, name
        assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect())), name


def test_another_process_opens_tables_and_views(spark, loaded):
    code = """
import sys
from tillsight.session import local_session
from tillsight.sources.warehouse import open_warehouse
spark = local_session(cores=2, spark__sql__warehouse__dir=sys.argv[2])
names = open_warehouse(spark, sys.argv[1] + "/constrained", "later")
print(*[spark.table("later." + name).count() for name in names], sep=",")
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(warehouse.__file__)))
    done = subprocess.run([sys.executable, "-c", code, loaded[0], loaded[0] + "/other"], capture_output=True, text=True, timeout=200,
                          cwd=os.path.dirname(root), check=True)
    names = store.open_warehouse(spark, f"{loaded[0]}/constrained", "sound")
    assert set(views.view_ops.VIEWS) <= set(names)
    assert done.stdout.split()[-1] == ",".join(str(spark.table(f"sound.{n}").count()) for n in names)


def test_one_day_reads_one_month_and_keys_need_no_shuffle(spark, loaded, capsys):
    day = spark.table("sound.orders").agg(F.to_date(F.min("order_timestamp"))).first()[0]
    orders = warehouse.orders_of_day(spark, day, "sound")
    assert orders.count() == spark.table("sound.orders").where(F.to_date("order_timestamp") == F.lit(day)).count() > 0
    orders.explain("formatted")
    assert f"/order_month={day:%Y-%m}-01]" in capsys.readouterr().out
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("sound.orders").join(spark.table("sound.order_items"), "order_id").join(spark.table("sound.payments"), "order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_publication_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "set's")
    with pytest.raises(store.NoWarehouseError):
        store.open_warehouse(spark, root, "steps")

    def publish(value, fail=False):
        first = spark.createDataFrame([(value, decimal.Decimal(value))], "a int, b decimal(10,2)")
        second = first.withColumn("b", F.raise_error(F.lit("made-up failure"))) if fail else first
        store.publish(spark, root, {"first": (first, store.Layout()), "second": (second, store.Layout(key="a", buckets=2))},
                      {"both": "SELECT f.a, s.b FROM {db}.first f JOIN {db}.second s ON f.a = s.a"}, "steps")

    for value in (1, 2, 3):
        publish(value)
        assert [r.a for r in spark.table("steps.both").collect()] == [value]
        with pytest.raises(Exception, match="made-up failure"):
            publish(9, fail=True)
        store.open_warehouse(spark, root, "steps")
        assert [r.a for r in spark.table("steps.both").collect()] == [value]
