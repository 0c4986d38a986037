"""The nightly job: stage the detail, publish the KPI tables, load the warehouse, register views.

Every write overwrites, so a rerun - also after a stop part-way - leaves the
same tables with the same rows.  Row counts are observed while writing, so
no table is read twice just to count it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators import integrity, kpis
from tillsight.operators import views as view_ops
from tillsight.operators.detail import order_detail
from tillsight.plans.inputs import clean_lines, clean_orders, loaded_tables, optional_raw, output_root, raw
from tillsight.plans.sql_common import WITH_DETAIL
from tillsight.schemas import REQUIRED_SALES_TABLES, SALES_TABLES, WAREHOUSE_TABLES
from tillsight.session import Workspace
from tillsight.sources.files import ensure_table, table_append, write_table

KPI_NAMES = tuple(kpis.KPIS)

# Independent jobs submitted at once from driver threads.
PARALLEL_JOBS = 4


def _observed_write(df: DataFrame, path: str, **metrics) -> dict:
    seen = Observation(path)
    exprs = [e.alias(k) for k, e in metrics.items()]
    write_table(df.observe(seen, *exprs), path)
    return seen.get


def stage_order_detail(spark: SparkSession, base: str, root: str | None = None,
                       cleaned: dict[str, DataFrame] | None = None) -> tuple[DataFrame, dict]:
    """Build the order detail, write it as the staging table (overwriting) and read it back.

    ``cleaned`` may pass already cleaned ``pos_orders`` and ``order_lines``.
    Returns the staged table and the counts observed while writing it.
    """
    for name in REQUIRED_SALES_TABLES:
        raw(spark, base, name)  # raises when a required table is missing
    cleaned = cleaned or {"pos_orders": clean_orders(spark, base), "order_lines": clean_lines(spark, base)}
    detail = order_detail(cleaned["order_lines"], cleaned["pos_orders"],
                          raw(spark, base, "menu_items", required=False),
                          raw(spark, base, "menu_categories", required=False))
    path = f"{root or output_root(spark, base)}/staging/order_detail"
    counts = _observed_write(detail, path, rows=F.count(F.lit(1)),
                             null_ts_rows=F.count_if(F.col("order_timestamp").isNull()))
    return spark.read.parquet(path), counts


def order_detail_staging(spark: SparkSession, base: str) -> DataFrame:
    """The staged order-line detail fact."""
    staged, _ = stage_order_detail(spark, base)
    return staged


def _in_parallel(tasks: dict, workers: int = PARALLEL_JOBS) -> dict:
    """Run independent Spark actions from a few driver threads so their jobs overlap."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def publish_kpis(spark: SparkSession, detail: DataFrame, root: str) -> dict[str, int]:
    """Write the ten KPI tables under ``root/kpi/NAME``; returns rows written per table.

    The detail is summed by order and by item, and the KPIs are computed side by side from
    these two smaller tables.
    """
    with Workspace(spark) as space:
        orders, items = space.keep(kpis.summed_by_order(detail)), space.keep(kpis.summed_by_item(detail))

        def write(name, source):
            return lambda: int(_observed_write(kpis.run_kpi(name, source), f"{root}/kpi/{name}", rows=F.count(F.lit(1)))["rows"])

        return _in_parallel({name: write(name, items if name in kpis.ITEM_KPIS else orders) for name in kpis.KPIS})


def _warehouse_sources(spark: SparkSession, base: str, root: str) -> dict[str, DataFrame]:
    """The sources of the warehouse tables; cleaned orders and lines are stored, each run in place of the last."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{root}/cleaned/{name}"))

    return loaded_tables(spark, base, tuple(src for src, _ in WAREHOUSE_TABLES.values()), keep=keep)


def warehouse_load(spark: SparkSession, base: str, root: str | None = None,
                   stop_on_violation: bool = False, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load cleaned tables into the warehouse where every integrity rule passes.

    (table_name, input_rows, violation_rows, loaded) per warehouse table.
    Absent tables are created empty with their declared schema; a table with
    violations keeps its earlier content; passing tables are replaced, parents
    before children.  With ``stop_on_violation`` nothing is written when any
    table has a violation.
    """
    root = root or output_root(spark, base)
    sources = sources or _warehouse_sources(spark, base, root)

    def check(table, src, ddl):
        def run():
            ensure_table(spark, f"{root}/warehouse/{table}", ddl)
            if src not in sources:
                return (table, 0, 0, False)
            flagged = integrity.flag_violating_rows(src, sources[src], sources)
            row = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("violates").alias("bad")).first()
            return (table, int(row["n"]), int(row["bad"]), int(row["bad"]) == 0)
        return run

    checked = _in_parallel({t: check(t, src, ddl) for t, (src, ddl) in WAREHOUSE_TABLES.items()})
    report = [checked[t] for t in WAREHOUSE_TABLES]
    if stop_on_violation and any(not ok for *_, ok in report):
        raise integrity_error(report)
    for (table, (src, ddl)), (_, _, _, ok) in zip(WAREHOUSE_TABLES.items(), report):
        if ok:
            schema = StructType.fromDDL(ddl)
            df = sources[src].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            write_table(df, f"{root}/warehouse/{table}")
    return spark.createDataFrame(
        report, "table_name string, input_rows bigint, violation_rows bigint, loaded boolean")


def integrity_error(report) -> RuntimeError:
    bad = [f"{t}: {v} rows" for t, _, v, ok in report if not ok]
    return RuntimeError("integrity violations, warehouse not loaded: " + "; ".join(bad))


def register_views_over(spark: SparkSession, base: str, cleaned: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    cleaned = cleaned or {"pos_orders": clean_orders(spark, base), "order_lines": clean_lines(spark, base)}
    return view_ops.register_views(spark, {
        "orders": cleaned["pos_orders"],
        "order_items": cleaned["order_lines"],
        "menu_items": optional_raw(spark, base, "menu_items"),
        "categories": optional_raw(spark, base, "menu_categories"),
    })


def daily_etl_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the nightly job end to end; returns (kpi_name, row_count, null_ts_rows) per KPI table.

    Steps: read the raw tables by name with declared types (orders and lines
    required), stage the detail, publish the ten KPI tables, load the
    warehouse, register the eight views and count their rows.
    """
    root = root or output_root(spark, base)
    # Orders and lines are cleaned once and shared by the detail, the warehouse and the views.
    sources = _warehouse_sources(spark, base, root)
    staged, counts = stage_order_detail(spark, base, root, sources)
    written = publish_kpis(spark, staged, root)
    warehouse_load(spark, base, root, sources=sources)
    view_counts = view_ops.view_row_counts(register_views_over(spark, base, sources))
    write_table(view_counts, f"{root}/reports/view_row_counts")
    null_ts = int(counts["null_ts_rows"])
    return spark.createDataFrame([(k, v, null_ts) for k, v in written.items()],
                                 "kpi_name string, row_count bigint, null_ts_rows bigint")


def kpi_report_read(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Read the published KPI tables back: (kpi_name, row_count, columns).

    A missing table raises instead of counting as empty.  Parquet keeps the
    column types, so dates come back as dates.
    """
    root = root or output_root(spark, base)
    out = None
    for name in KPI_NAMES:
        df = spark.read.parquet(f"{root}/kpi/{name}")
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("kpi_name"), "row_count", F.lit(",".join(df.columns)).alias("columns"))
        out = part if out is None else out.unionByName(part)
    return out


def raw_table_append(spark: SparkSession, base: str, root: str | None = None,
                     pairs: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Append raw tables, uncleaned, into same-named warehouse tables, in the order given.

    (table_name, appended_rows) per pair; an empty input appends nothing.
    Running it twice appends twice - this is the direct loading helper, not
    the checked warehouse load.
    """
    root = root or output_root(spark, base)
    pairs = pairs or tuple((t, t) for t in SALES_TABLES)
    rows = []
    for source, target in pairs:
        df = raw(spark, base, source)
        n = table_append(df, f"{root}/raw_append/{target}")
        rows.append((target, n))
    return spark.createDataFrame(rows, "table_name string, appended_rows bigint")


# DuckDB statement of the staged detail, used by the tests.
ORDER_DETAIL_STAGING_SQL = WITH_DETAIL + "SELECT * FROM detail"
