"""The offending rows returned beside each integrity summary agree with its counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsight.plans import kpis, quality
from tillsight.plans.inputs import output_root


def test_offending_rows_match_the_summary(spark):
    base = data_dir("odd")
    for check, job in (("not_null", quality.check_not_null), ("unique", quality.check_unique),
                       ("foreign_key", quality.check_foreign_keys), ("range", quality.check_ranges)):
        summary = {(r.table_name, r.rule): r.violations for r in job(spark, base).collect() if r.violations}
        found = {}
        for name in quality.CHECKED_TABLES:
            path = f"{output_root(spark, base)}/violations/{check}/{name}"
            if os.path.exists(path.removeprefix("file:")):
                rows = spark.read.parquet(path).select(F.explode("rules").alias("rule")).groupBy("rule").count()
                found |= {(name, r.rule): r["count"] for r in rows.collect()}
        assert found == summary and found


def test_results_do_not_depend_on_shuffle_partitions(spark):
    base = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = sorted((tuple(r) for r in kpis.daily_revenue_by_location(spark, base).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = sorted((tuple(r) for r in kpis.daily_revenue_by_location(spark, base).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert three == thirteen
