"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import Workspace


def poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, as far as double precision tells them from 1."""
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 16).cast("int"))
    # The last probability is carried as a logarithm, which doesn't vanish for large rates.
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(steps, start, lambda s, k: F.struct(
        (s["log"] + F.log(rate) - F.log(k.cast("double"))).alias("log"),
        F.array_append(s["steps"], F.element_at(s["steps"], -1) + F.exp(s["log"] + F.log(rate) - F.log(k.cast("double"))))
        .alias("steps")), lambda s: s["steps"])


def smoothed_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                     exponent: float = 0.5) -> DataFrame:
    """Weights (source, weight) in proportion to each source's characters to the power ``exponent``.

    An exponent of 1 keeps the sources' shares, 0 gives all the same share.
    """
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)))
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size.cast("double"), exponent).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", *, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of all characters follow ``weights``.

    ``weights`` has (source, weight); the weights of the sources present are
    scaled to sum to 1.  The output holds about ``epochs`` times the
    characters of ``docs``.  Each document of a source appears as often as a
    Poisson draw with the source's mean repetition says; the draw inverts the
    distribution at a hash of id, text and seed, so it is the same in every run
    and on every partitioning.  The copies are shuffled over the whole output.

    Returns the columns of ``docs``.  A source without a weight, or with a
    weight of 0, null or less, is left out; a null source is a source like any
    other.  Sources of only empty texts are left out, since no repetition gives
    them a share.  Equal rows share a draw.  An empty table stays empty.
    """
    space = Workspace(docs.sparkSession)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.length(text_col)).alias("size")).where("size > 0")
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    both = space.keep(sizes.alias("s").join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                      .select("s.source", "size", "weight"))
    totals = sizes.agg(F.sum("size")).first()[0], both.agg(F.sum("weight")).first()[0]
    rate = epochs * F.col("weight") / F.lit(totals[1] or 1.0) * F.lit(float(totals[0] or 0)) / F.col("size")
    # Stored, so that the planner sees its true size when it joins it with the documents.
    rates = space.keep(both.select(F.struct("source").alias("_source"), poisson_steps(rate).alias("_steps")))

    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    draw = F.shiftrightunsigned(key, 11) * F.lit(2.0 ** -53)
    drawn = (docs.select(F.struct(*columns).alias("_doc"), F.struct(F.col(source_col).alias("source")).alias("_source"),
                         draw.alias("_draw"), key.alias("_key"))
             .join(rates, "_source")
             .withColumn("_times", F.size(F.filter("_steps", lambda p: p <= F.col("_draw")))).where("_times > 0"))
    copies = drawn.select("_doc", "_key", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
    placed = copies.select("_doc", F.xxhash64("_key", "_copy").alias("_place"))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_doc.*")
