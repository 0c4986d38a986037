"""Shared fixtures: one local Spark session and DuckDB access to the test tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW = ("menu_categories", "menu_items", "staff_members", "guests", "pos_orders", "order_lines",
       "payments", "inventory_usage", "restaurant_listings")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillsight-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("tillsight-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillsight-out-")


def duck(sql: str, base: str):
    """Run ``sql`` in DuckDB with the raw tables of ``base`` as views; returns rows."""
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cols = [d[0] for d in con.execute(sql).description]
    rows = con.fetchall()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row):
    return tuple((k, "" if x is None else x) for k, x in (_norm(v) for v in row))


def assert_same_rows(df, expected_cols, expected_rows, ordered=False, rel=1e-9):
    """Compare a Spark DataFrame with oracle rows: same columns, same multiset of rows."""
    assert df.columns == list(expected_cols), (df.columns, expected_cols)
    got = [tuple(r) for r in df.collect()]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            na, nb = _norm(a), _norm(b)
            if na[0] == "n" and nb[0] == "n" and na[1] is not None and nb[1] is not None:
                assert math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert na == nb, (g, e)
