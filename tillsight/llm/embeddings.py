"""Near-duplicate embeddings: Euclidean p-stable hashing finds candidates, exact cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.components import components
from tillsight.session import Workspace

# Unit vectors of cosine 0.98 lie 0.2 apart.  With buckets of width 1 they share one projection's bucket with
# probability 0.84, all 8 of a table with 0.25, and at least one of 16 tables with 0.99; unrelated vectors
# (1.4 apart) share a table's bucket once in 30,000.
TABLES, PROJECTIONS, WIDTH = 16, 8, 1.0
# Vectors that one confirming task holds of each of its two blocks.
BLOCK_ROWS = 2_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pd.DataFrame], tables: int, projections: int, width: float,
          seed: int) -> Iterator[pd.DataFrame]:
    planes: dict[int, tuple] = {}
    for batch in batches:
        for dim, rows in batch.groupby(batch["vector"].map(len)):
            if dim not in planes:
                rng = np.random.default_rng([seed, dim])
                planes[dim] = (rng.standard_normal((dim, tables * projections)),
                               rng.uniform(0, width, tables * projections))
            normals, shifts = planes[dim]
            x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            cells = np.floor((_unit(x) @ normals + shifts) / width).astype(np.int64)
            cells = cells.reshape(len(x), tables, projections)
            labels = [repr(g).encode() for g in rows["label"]]
            yield pd.DataFrame({
                "id": rows["id"], "vector": rows["vector"],
                "node": [xxhash.xxh3_128_digest(g + v.tobytes()) for g, v in zip(labels, x)],
                "codes": [[xxhash.xxh3_64_intdigest(g + c.tobytes()) - 2**63 for c in row]
                          for g, row in zip(labels, cells)]})


def _bucket_links(rows: pd.DataFrame, table: int, threshold: float) -> pd.DataFrame:
    """Links among a bucket's rows of two blocks: each row's weight of new links, and a row it is connected with."""
    x = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    codes = np.stack(rows["codes"].to_numpy())
    linked = x @ x.T >= threshold
    np.fill_diagonal(linked, False)
    block, first, second = rows["block"].to_numpy(), rows["first"].iloc[0], rows["second"].iloc[0]
    if first != second:
        linked &= block[:, None] != block[None, :]
    # The smallest position that each row reaches over links.
    reach, before = np.arange(len(x)), None
    while before is None or (reach != before).any():
        before = reach
        reach = np.minimum(reach, np.where(linked, reach[None, :], len(x)).min(axis=1))
    # A pair that an earlier table has brought together was counted there.
    for t in range(table):
        linked &= codes[:, t][:, None] != codes[:, t][None, :]
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "links": linked @ rows["copies"].to_numpy(), "other": nodes[reach]})


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", *, threshold: float = 0.98, tables: int = TABLES,
                           projections: int = PROJECTIONS, width: float = WIDTH, block_rows: int = BLOCK_ROWS,
                           seed: int = 7) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``threshold`` or more.

    Returns one row per row of ``rows``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (true where the two ids are equal).

    Every table cuts the unit vectors' random projections into cells of
    ``width``; vectors in equal cells are compared exactly.  Equal vectors
    count as one with a weight.  A bucket of more than ``block_rows`` vectors is
    compared block by block in separate tasks, which return sums and
    connecting links, never pairs.  A pair is counted in the first table that
    brings it together.

    Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite components, are linked with nothing.  Vectors of different
    lengths are never linked.  Rows that repeat an id are separate vectors.
    Other columns are not read.  An empty table gives an empty result.
    """
    space = Workspace(rows.sparkSession)
    source = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    hashed = space.keep(source.where(_linkable()).mapInPandas(
        lambda b: _hash(b, tables, projections, width, seed),
        T.StructType([source.schema["id"], source.schema["vector"], T.StructField("node", T.BinaryType()),
                      T.StructField("codes", T.ArrayType(T.LongType()))])))
    classes = space.keep(hashed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                    F.first("codes").alias("codes"), F.first("vector").alias("vector")))

    buckets = classes.select("node", F.posexplode("codes").alias("table", "code"))
    full = space.keep(buckets.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1")
                      .withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int")))
    bins = max(1, -(-(full.agg(F.sum("n")).first()[0] or 0) // block_rows))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least("block", j).alias("first"), F.greatest("block", j).alias("second")))
    # Small buckets share a task; every pair of blocks of a large one has its own.
    tasks = (buckets.join(full, ["table", "code"])
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("pair", F.explode(pairs))
             .select("node", "table", "code", "block", "pair.first", "pair.second",
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("table", "code"), F.lit(bins)))
                     .otherwise(F.xxhash64("table", "code", "pair")).alias("bin"))
             .join(classes.drop("id"), "node"))

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        parts = [_bucket_links(g, key[0], threshold)
                 for key, g in found.groupby(["table", "code", "first", "second"], sort=False)]
        return pd.concat(parts) if parts else found[["node"]].assign(links=0, other=None)

    links = space.keep(tasks.groupBy("bin").applyInPandas(compare, "node binary, links long, other binary"))
    linked = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), space)
    found = (classes.select("node", "id", "copies")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(lowest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = source.where(~_linkable()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = space.keep(hashed.select("id", "node").join(found, "node").select("id", "n_links", "component_id").union(alone)
                        .select(F.col("id").alias(id_col), "n_links", "component_id",
                                F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
    space.keep_only(result)
    return result


def _linkable() -> Column:
    """Whether a row takes part: it has a label and a vector of finite components, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
