"""Streaming order validation and incrementally maintained sales aggregates.

Orders and lines are read with Structured Streaming from their landing
folders (or a glob matching the export file).  Each micro-batch is handled in
``foreachBatch`` and written under ``batch_id=N`` with dynamic partition
overwrite: if Spark replays a batch after a failure, its partition is
rewritten, not appended, so results are exactly once.  The checkpoint
folder records which batches are committed, so a restarted query resumes
after the last one.

The sales aggregates are maintained by delta: a batch adds only the
(order row, line) pairs it completes - new orders with every line seen so
far, and new lines with every order seen before - so late orders, lines
that arrive before their order and re-sent rows are all handled without
dropping anything for lateness and without re-reading earlier batches'
results.  Of a re-sent line the copy that stands first in the files counts:
where it arrives after another one, the batch takes the other one back (a
change of sign -1) and adds the first.  The published tables fold the per-batch deltas, which hold one
row per touched day (or day and hour) per batch.

The seen-row tables are partitioned by id block (``id div block_size``,
dealt over a fixed number of folders) and batch.  A batch reads only the blocks its own ids fall in, so when ids
grow with time (as till ids do) a batch touches a few recent blocks rather
than the whole history.  Results never depend on that: ids in any order
give the same answer, only more blocks are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsight.functions.columns import parse_timestamp_text
from tillsight.schemas import RAW_TABLES


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in RAW_TABLES[name]))


def export_glob(base: str, name: str) -> str:
    """A streaming source path matching the export ``NAME.parquet`` (a file or a folder of parts)."""
    return f"{base.rstrip('/')}/{name}.[p]arquet"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _arrival(df: DataFrame) -> DataFrame:
    """Tag rows with their arrival position: (file, row position inside the file)."""
    return df.withColumn("_pos", F.struct(F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("row")))


DEFAULT_BLOCK_SIZE = 1 << 20
# Id blocks share this many folders, however widely ids are spread.
BLOCK_FOLDERS = 64


def _block(column: str, block_size: int) -> Column:
    folder = F.pmod(F.floor(F.col(column) / block_size), F.lit(BLOCK_FOLDERS))
    return F.coalesce(folder, F.lit(0)).cast("bigint")


def _write_batch(df: DataFrame, path: str, batch_id: int, block_of: str | None = None,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Write one batch's rows under batch_id=N (and block=K), replacing what a replay wrote."""
    out = df.withColumn("batch_id", F.lit(batch_id))
    parts = ["batch_id"]
    if block_of is not None:
        out = out.withColumn("block", _block(block_of, block_size))
        parts = ["block", "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def _earlier(spark: SparkSession, path: str, batch_id: int, ddl: str,
             blocks: list[int] | None = None) -> DataFrame:
    """Rows written by batches before ``batch_id``, limited to ``blocks`` when given
    (both are partition columns, so only those folders are read)."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ddl)
        raise
    cond = F.col("batch_id") < batch_id
    if blocks is not None:
        cond = cond & F.col("block").isin(blocks)
    return df.where(cond).drop("batch_id", "block")


def _blocks(df: DataFrame, column: str, block_size: int) -> list[int]:
    """The folders a batch touches, at most :data:`BLOCK_FOLDERS`."""
    return [r.b for r in df.select(_block(column, block_size).alias("b")).distinct().collect()]


# --------------------------------------------------------------------------- quarantine

def classify_orders(orders: DataFrame) -> DataFrame:
    """Add raw_timestamp, ts and outcome (dropped / quarantined / accepted) to each order row."""
    ts = parse_timestamp_text("order_timestamp")
    outcome = (F.when(F.col("order_timestamp").isNull(), F.lit("dropped"))
               .when(ts.isNull(), F.lit("quarantined"))
               .otherwise(F.lit("accepted")))
    return orders.select("*", F.col("order_timestamp").alias("raw_timestamp"), ts.alias("ts"),
                         outcome.alias("outcome"))


def start_order_quarantine(spark: SparkSession, orders_path: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Validate streaming order rows; accepted rows go to ``out/orders``, unparseable ones to
    ``out/quarantine``, and every row's outcome to ``out/outcomes``."""
    classified = classify_orders(read_stream(spark, orders_path, "pos_orders", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = batch.where(F.col("outcome") == "accepted").drop("raw_timestamp", "outcome") \
            .withColumn("order_timestamp", F.col("ts")).drop("ts")
        _write_batch(accepted, f"{out}/orders", batch_id)
        _write_batch(batch.where(F.col("outcome") == "quarantined")
                     .select("order_id", "raw_timestamp"), f"{out}/quarantine", batch_id)
        _write_batch(batch.select("order_id", "raw_timestamp", "ts", "outcome"), f"{out}/outcomes", batch_id)
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --------------------------------------------------------------------------- sales deltas

@dataclass(frozen=True)
class Grain:
    """How pairs are grouped: by calendar date only, or by date and hour (view semantics)."""

    name: str
    keys: tuple[str, ...]
    count_orders: bool
    drop_null_ts: bool
    zero_when_all_null: bool


DAILY = Grain("daily", ("order_date",), False, True, True)
HOURLY = Grain("hourly", ("sales_date", "sales_hour"), True, False, False)

_ORDER_SEEN_DDL = "order_id bigint, ts timestamp_ntz"
_CHANGE_DDL = "order_id bigint, line_total decimal(21,2), sign int"
_FIRST_COPY_DDL = ("order_item_id bigint, _pos struct<file:string,row:bigint>, order_id bigint, "
                   "line_total decimal(21,2)")
_SLOT_DDL = "order_id bigint, sales_date date, sales_hour int, pairs bigint"


def _keys(grain: Grain):
    if grain is DAILY:
        return [F.to_date("ts").alias("order_date")]
    return [F.to_date("ts").alias("sales_date"), F.hour("ts").alias("sales_hour")]


def _union_streams(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o = _arrival(orders).select(
        F.lit("o").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("order_item_id"),
        "order_timestamp", F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(10,2)").alias("item_price"), "_pos")
    li = _arrival(lines).select(
        F.lit("l").alias("kind"), "order_id", "order_item_id", F.lit(None).cast("string").alias("order_timestamp"),
        "quantity", "item_price", "_pos")
    return o.unionByName(li)


def apply_sales_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, grain: Grain,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Fold one micro-batch of order and line rows into the state and delta tables under ``state``."""
    batch = batch.persist()
    new_orders = (batch.where((F.col("kind") == "o") & F.col("order_timestamp").isNotNull())
                  .select("order_id", parse_timestamp_text("order_timestamp").alias("ts")))
    if grain.drop_null_ts:
        new_orders = new_orders.where(F.col("ts").isNotNull())
    w = Window.partitionBy("order_item_id").orderBy("_pos")
    batch_lines = (batch.where(F.col("kind") == "l")
                   .withColumn("_r", F.row_number().over(w)).where("_r = 1")
                   .select("order_item_id", "_pos", "order_id",
                           (F.col("quantity") * F.col("item_price")).alias("line_total")))
    item_blocks = _blocks(batch_lines, "order_item_id", block_size)
    held = (_earlier(spark, f"{state}/first_copies", batch_id, _FIRST_COPY_DDL, item_blocks)
            .groupBy(F.col("order_item_id").alias("_held_id"))
            .agg(F.min(F.struct("_pos", "order_id", "line_total")).alias("_held")))
    first_copies = (batch_lines.join(held, F.col("order_item_id").eqNullSafe(F.col("_held_id")), "left")
                    .where(F.col("_held").isNull() | (F.col("_pos") < F.col("_held._pos"))).persist())
    change = F.array_compact(F.array(
        F.struct("order_id", "line_total", F.lit(1).alias("sign")),
        F.when(F.col("_held").isNotNull(),
               F.struct(F.col("_held.order_id"), F.col("_held.line_total"), F.lit(-1).alias("sign")))))
    changes = first_copies.select(F.inline(change)).where(F.col("order_id").isNotNull()).persist()
    new_orders = new_orders.persist()

    order_blocks = _blocks(new_orders.select("order_id").union(changes.select("order_id")), "order_id", block_size)
    old_orders = _earlier(spark, f"{state}/orders_seen", batch_id, _ORDER_SEEN_DDL, order_blocks)
    old_changes = _earlier(spark, f"{state}/line_changes", batch_id, _CHANGE_DDL, order_blocks)
    pairs = (new_orders.join(old_changes.unionByName(changes), "order_id", "inner")
             .unionByName(old_orders.join(changes, "order_id", "inner")))
    pairs = pairs.select("order_id", "line_total", "sign", *_keys(grain))

    keys = list(grain.keys)
    valued = F.col("line_total").isNotNull()
    delta = pairs.groupBy(*keys).agg(
        F.sum(F.when(F.col("sign") < 0, -F.col("line_total")).otherwise(F.col("line_total")))
        .cast("decimal(31,2)").alias("d_revenue"),
        F.sum(F.when(valued, F.col("sign")).otherwise(0)).alias("d_valued"),
        F.sum("sign").alias("d_pairs"))
    if grain.count_orders:
        slots = pairs.groupBy("order_id", *keys).agg(F.sum("sign").alias("pairs"))
        _write_batch(slots, f"{state}/slots_seen", batch_id, "order_id", block_size)
        seen = (spark.read.schema(f"{_SLOT_DDL}, block bigint, batch_id bigint").parquet(f"{state}/slots_seen")
                .where((F.col("batch_id") <= batch_id) & F.col("block").isin(order_blocks)))
        # An order counts where it has pairs; a batch can give it its first ones or take back its last ones.
        before = F.coalesce(F.sum(F.when(F.col("batch_id") < batch_id, F.col("pairs"))), F.lit(0)) > 0
        counts = (seen.groupBy("order_id", *keys)
                  .agg(((F.sum("pairs") > 0).cast("int") - before.cast("int")).alias("gained"))
                  .groupBy(*keys).agg(F.sum("gained").alias("d_orders")).where("d_orders <> 0"))
        delta = (delta.withColumn("d_orders", F.lit(0).cast("bigint"))
                 .unionByName(counts.select(*keys, F.lit(None).cast("decimal(31,2)").alias("d_revenue"),
                                            F.lit(0).cast("bigint").alias("d_valued"),
                                            F.lit(0).cast("bigint").alias("d_pairs"), "d_orders"))
                 .groupBy(*keys).agg(F.sum("d_revenue").cast("decimal(31,2)").alias("d_revenue"), F.sum("d_valued").alias("d_valued"),
                                     F.sum("d_pairs").alias("d_pairs"), F.sum("d_orders").alias("d_orders")))
    _write_batch(delta, f"{state}/deltas", batch_id)
    _write_batch(new_orders, f"{state}/orders_seen", batch_id, "order_id", block_size)
    _write_batch(changes, f"{state}/line_changes", batch_id, "order_id", block_size)
    _write_batch(first_copies.select("order_item_id", "_pos", "order_id", "line_total"), f"{state}/first_copies",
                 batch_id, "order_item_id", block_size)
    changes.unpersist()
    first_copies.unpersist()
    new_orders.unpersist()
    batch.unpersist()
    publish_sales(spark, state, grain)


def fold_deltas(spark: SparkSession, state: str, grain: Grain) -> DataFrame:
    """The current aggregate: per-batch deltas summed per key."""
    keys = list(grain.keys)
    # Declared, because a first batch may complete no pair of an order and a line, and then leaves no file.
    columns = ["sales_date date, sales_hour int", "d_orders bigint"] if grain.count_orders else ["order_date date"]
    ddl = ", ".join([*columns, "d_revenue decimal(31,2), d_valued bigint, d_pairs bigint"])
    d = spark.read.schema(ddl).parquet(f"{state}/deltas").groupBy(*keys).agg(
        F.sum("d_revenue").alias("rev"), F.sum("d_valued").alias("valued"), F.sum("d_pairs").alias("pairs"),
        *([F.sum("d_orders").alias("orders")] if grain.count_orders else []))
    d = d.where(F.col("pairs") > 0)
    if grain.zero_when_all_null:
        revenue = F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(31,2)")
    else:
        revenue = F.when(F.col("valued") > 0, F.col("rev")).cast("decimal(31,2)")
    cols = [*keys]
    if grain.count_orders:
        cols.append(F.col("orders").cast("bigint").alias("orders_count"))
    cols.append(revenue.alias("total_revenue"))
    return d.select(*cols)


def publish_sales(spark: SparkSession, state: str, grain: Grain) -> None:
    """Rewrite the published table from the deltas (small: one row per touched key per batch)."""
    fold_deltas(spark, state, grain).write.mode("overwrite").parquet(f"{state}/published")


def start_sales_aggregate(spark: SparkSession, orders_path: str, lines_path: str, state: str,
                          grain: Grain = DAILY, max_files_per_trigger: int | None = None,
                          available_now: bool = True, block_size: int = DEFAULT_BLOCK_SIZE) -> StreamingQuery:
    """Start the incremental aggregate over streaming orders and lines.

    ``state`` holds the checkpoint, the seen-row tables, the per-batch deltas
    and the published result (``state/published``).
    """
    src = _union_streams(read_stream(spark, orders_path, "pos_orders", max_files_per_trigger),
                         read_stream(spark, lines_path, "order_lines", max_files_per_trigger))
    writer = (src.writeStream
              .foreachBatch(lambda b, i: apply_sales_batch(spark, b, i, state, grain, block_size))
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
