"""Sinks and published-table readers.

Published tables are folders of Parquet (or CSV) part files, written by
overwrite so that a rerun replaces rather than appends.  Appends are kept for
the raw loading helper, which is append-only by design.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` to ``path`` (default: Parquet, overwriting); returns the path."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", "true").option("escape", '"')
    parts = list(partition_by)
    if parts:
        w = w.partitionBy(*parts)
    w.save(path)
    return path


def csv_sink(df: DataFrame, path: str) -> str:
    """Header CSV, no index column, overwriting."""
    return write_table(df, path, fmt="csv")


def ensure_table(spark: SparkSession, path: str, ddl: str) -> None:
    """Create an empty table with schema ``ddl`` where ``path`` does not exist.

    A table that is there but cannot be read stops the run and is left alone.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        write_table(spark.createDataFrame([], ddl), path, mode="error")


def table_append(df: DataFrame, path: str, ddl: str | None = None) -> int:
    """Append ``df`` to the table at ``path``, binding columns by name; empty input is a no-op.

    Returns the number of rows appended.
    """
    if df.isEmpty():
        return 0
    if ddl is not None:
        schema = StructType.fromDDL(ddl)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    # Count the rows while writing them, in the same pass.
    seen = Observation("appended")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, mode="append")
    return int(seen.get["rows"])


def report_write(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Publish each named table under ``root/NAME`` (one folder per table), overwriting."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}", fmt=fmt) for name, df in tables.items()}


def report_read(spark: SparkSession, root: str, names: Iterable[str], fmt: str = "parquet",
                date_columns: Mapping[str, Iterable[str]] | None = None) -> dict[str, DataFrame]:
    """Read published tables back by name; a missing table raises.

    Parquet keeps types; for CSV the listed date columns are typed back to dates.
    """
    out = {}
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        if fmt == "csv":
            df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
            for c in (date_columns or {}).get(name, ()):
                if not isinstance(df.schema[c].dataType, DateType):
                    df = df.withColumn(c, F.to_date(c))
        else:
            df = spark.read.parquet(path)
        out[name] = df
    return out
