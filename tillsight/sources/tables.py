"""Raw table scans.

A raw table lives under a base folder as ``NAME.parquet`` (file or folder of
part files) or, for exports that arrive as text, ``NAME.csv`` with a header
row.  Columns bind by name and are cast to the declared types; columns the
declaration does not know are kept as read.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schemas import RAW_TABLES

# Name of the column that carries a row's position in the export:
# struct(file path, position inside that file).  Ordering by it is file order.
FILE_POSITION = "_file_position"

# Text tokens that CSV exports use for a missing value.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                   "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Holds the text of a CSV row whose number of fields isn't that of the header.
_ODD_ROW, _MARK = "_odd_row", "\x01"
_CSV = {"header": "true", "escape": '"', "multiLine": "true"}  # a quoted value may hold line breaks


class MissingTableError(FileNotFoundError):
    """A required raw table is absent from the base folder."""


def _path(base: str, name: str, ext: str) -> str:
    return f"{base.rstrip('/')}/{name}.{ext}"


def _try_read(spark: SparkSession, fmt: str, path: str) -> DataFrame | None:
    try:
        if fmt != "csv":
            return spark.read.format(fmt).load(path)
        # Read every column as text; the declared types are applied by name.
        names = spark.read.options(**_CSV).csv(path).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*names, _ODD_ROW)])
        return spark.read.options(**_CSV, columnNameOfCorruptRecord=_ODD_ROW).schema(schema).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _has_surplus_fields(names: list[str]) -> Column:
    """Whether a CSV row has more fields than the header: one more, put behind it, then isn't among the header's."""
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv(F.concat(F.col(_ODD_ROW), F.lit("," + _MARK)), schema, {"escape": '"'})
    marks = [F.coalesce(fields[f"c{i}"] == _MARK, F.lit(False)) for i in range(len(names))]
    surplus = F.when(F.col(_ODD_ROW).isNull(), False).otherwise(~functools.reduce(Column.__or__, marks))
    # Always true; Spark won't read the odd rows' text without another column.
    return surplus & (F.length(F.coalesce(F.col(f"`{names[0]}`"), F.lit(""))) >= 0)


def rejected_csv_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of ``NAME.csv`` with more fields than the header: (file, text), the text as read."""
    rows = _try_read(spark, "csv", _path(base, name, "csv"))
    if rows is None:
        raise MissingTableError(f"no {name}.csv found under {base}")
    return rows.where(_has_surplus_fields(rows.columns[:-1])).select(
        F.col("_metadata.file_path").alias("file"), F.col(_ODD_ROW).alias("text"))


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    return any(_try_read(spark, fmt, _path(base, name, ext)) is not None
               for fmt, ext in (("parquet", "parquet"), ("csv", "csv")))


def _typed(c: Column, dtype: str, from_text: bool) -> Column:
    if from_text:
        c = F.when(c.isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(c)
        return c.try_cast(dtype)
    return c.cast(dtype)


def read_table(
    spark: SparkSession,
    base: str,
    name: str,
    *,
    required: bool = True,
    with_position: bool = False,
    skip_surplus: bool = False,
) -> DataFrame | None:
    """Read raw table ``name`` from ``base`` with its declared column types.

    Returns None for an absent optional table and raises
    :class:`MissingTableError` for an absent required one.  With
    ``with_position`` the rows carry :data:`FILE_POSITION` so that
    "first row in file order" can be decided later, after any shuffle.

    A CSV row with fewer fields than the header gets nulls for the missing ones.
    One with more stops the job, as its text would be lost; with
    ``skip_surplus`` it is left to :func:`rejected_csv_rows`.
    """
    fmt, df = "parquet", _try_read(spark, "parquet", _path(base, name, "parquet"))
    if df is None:
        fmt, df = "csv", _try_read(spark, "csv", _path(base, name, "csv"))
    if df is None:
        if required:
            raise MissingTableError(f"required table {name!r} not found under {base}")
        return None

    if with_position:
        if fmt == "parquet":
            pos = F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            )
        else:
            # CSV has no row index; block start plus an id that rises within
            # each split orders rows the same way.
            pos = F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            )
        df = df.withColumn(FILE_POSITION, pos)

    declared = dict(RAW_TABLES.get(name, []))
    from_text = fmt == "csv"
    if from_text:
        surplus = _has_surplus_fields([c for c in df.columns if c not in (_ODD_ROW, FILE_POSITION)])
        stop = F.raise_error(F.concat(F.lit(f"{name}.csv has a row with more fields than its header: "), F.col(_ODD_ROW)))
        df = df.where(~surplus if skip_surplus else F.when(surplus, stop.cast("boolean")).otherwise(True)).drop(_ODD_ROW)
    cols = []
    for c in df.columns:
        if c in declared:
            cols.append(_typed(F.col(f"`{c}`"), declared[c], from_text).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def number_positions(df: DataFrame) -> DataFrame:
    """Turn the :data:`FILE_POSITION` of Parquet rows into one number of the same order.

    Sorting rows by it takes much less memory than with a file path in every row.
    Positions in CSV files stay as they are.
    """
    if "block" in df.schema[FILE_POSITION].dataType.names:
        return df
    row = F.col(f"{FILE_POSITION}.row")
    # Rows name local files with one slash, the list of files has three.
    files = sorted(path.replace("file:///", "file:/", 1) for path in df.inputFiles())
    if len(files) < 2:
        return df.withColumn(FILE_POSITION, row)
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "_number bigint, _path string")
    unknown = F.raise_error(F.concat(F.lit("file isn't in the table's list: "), F.col(f"{FILE_POSITION}.file"))).cast("bigint")
    return (df.join(F.broadcast(numbers), F.col(f"{FILE_POSITION}.file") == F.col("_path"), "left")
            .withColumn(FILE_POSITION, F.shiftleft(F.coalesce("_number", unknown), 40) + row).drop("_number", "_path"))
