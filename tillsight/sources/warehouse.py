"""Named tables and views that later sessions can open, published all at once.

A set of tables is written to one of two folders, in turn, and becomes the live one when
its list of contents is written at last.  Readers take the newest complete list, so a run
that stops on the way leaves the earlier set as it was, and each run replaces
what the last but one wrote.  Two runs must not publish to one folder at the same
time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SLOTS = ("a", "b")
_CONTENTS = "serial bigint, place int, name string, kind string, definition string"


@dataclass(frozen=True)
class Layout:
    """How a table is stored: partitioned by columns, which come last, and split by a key.

    Tables split by equal keys into equal numbers of buckets are joined and grouped by that key without a shuffle.
    """

    partition_by: tuple[str, ...] = ()
    key: str | None = None
    buckets: int = 1
    sort_by: str | None = None

    def clauses(self) -> str:
        parts = f" PARTITIONED BY ({', '.join(self.partition_by)})" if self.partition_by else ""
        if not self.key:
            return parts
        return f"{parts} CLUSTERED BY ({self.key}) SORTED BY ({self.sort_by or self.key}) INTO {self.buckets} BUCKETS"


class NoWarehouseError(FileNotFoundError):
    """No complete set of tables has been published in the folder."""


def _contents(spark: SparkSession, root: str, slot: str) -> list:
    try:
        return spark.read.schema(_CONTENTS).parquet(f"{root}/{slot}/_contents").orderBy("place").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _live(spark: SparkSession, root: str) -> tuple[int, str, list]:
    """Serial number, slot and contents of the newest complete set; serial 0 if there is none."""
    sets = [(_contents(spark, root, slot), slot) for slot in _SLOTS]
    return max(((rows[0]["serial"], slot, rows) for rows, slot in sets if rows), default=(0, _SLOTS[1], []))


def _create(spark: SparkSession, database: str, name: str, definition: str, location: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")  # forgets the name; the files stay
    where = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {database}.`{name}` {definition} LOCATION '{where}'")


def publish(spark: SparkSession, root: str, tables: Mapping[str, tuple[DataFrame, Layout]], views: Mapping[str, str],
            database: str) -> None:
    """Write ``tables`` and the SQL of ``views`` as the new live set of ``root``, and open it as ``database``.

    In a view's SQL, ``{db}`` stands for the database; a view may use those before it.
    """
    root = root.rstrip("/")
    serial, live, _ = _live(spark, root)
    slot = _SLOTS[1 - _SLOTS.index(live)]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name, (df, layout) in tables.items():
        columns = [c for c in df.columns if c not in layout.partition_by] + list(layout.partition_by)
        df = df.select(*columns)
        listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        definition = f"({listed}) USING parquet{layout.clauses()}"
        _create(spark, database, name, definition, f"{root}/{slot}/{name}")
        if layout.key:
            df = df.repartition(layout.buckets, layout.key)  # one file for each bucket
        df.write.insertInto(f"{database}.`{name}`", overwrite=True)
        rows.append((serial + 1, len(rows), name, "table", definition))
    rows += [(serial + 1, len(rows) + i, name, "view", sql) for i, (name, sql) in enumerate(views.items())]
    spark.createDataFrame(rows, _CONTENTS).coalesce(1).write.mode("overwrite").parquet(f"{root}/{slot}/_contents")
    open_warehouse(spark, root, database)


def open_warehouse(spark: SparkSession, root: str, database: str) -> list[str]:
    """Give the session the live tables and views of ``root``, as ``database``; returns their names.

    Only definitions are read.  With a catalog that outlives the session, one call serves all later
    sessions until the next publication.
    """
    root = root.rstrip("/")
    _, slot, rows = _live(spark, root)
    if not rows:
        raise NoWarehouseError(f"no published tables in {root}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for row in rows:
        if row["kind"] == "table":
            _create(spark, database, row["name"], row["definition"], f"{root}/{slot}/{row['name']}")
            if " PARTITIONED BY " in row["definition"]:
                spark.sql(f"ALTER TABLE {database}.`{row['name']}` RECOVER PARTITIONS")
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.`{row['name']}` AS {row['definition'].format(db=database)}")
    return [row["name"] for row in rows]


def buckets_for(rows: int, rows_a_bucket: int = 4_000_000) -> int:
    """A number of buckets that keeps each one's rows within a task's memory."""
    return max(1, -(-rows // rows_a_bucket))


def month_of(timestamp: str):
    """The first day of a timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")
