"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import Workspace


def _settled(edges: DataFrame) -> bool:
    """Whether no larger end has a second edge or is itself the smaller end of one."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 0 and up + down > 1").isEmpty()


def _with_lowest(edges: DataFrame, space: Workspace, own: bool) -> DataFrame:
    """``edges`` (a, b) with ``low``, the smallest b of their a, or a itself if that is smaller and ``own`` is set.

    An a with over a thousandth of all edges is joined where its edges are, so
    that they don't meet in one task.  There are fewer than a thousand of
    those, however large the graph is.
    """
    many = edges.count() // 1000
    lowest = space.keep(edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
                        .select("a", F.least("a", "low").alias("low") if own else "low", "n"))
    if not many:
        return edges.join(lowest.drop("n"), "a")
    busy = F.broadcast(lowest.where(F.col("n") > many).drop("n"))
    others = edges.join(busy, "a", "left_anti").join(lowest.where(F.col("n") <= many).drop("n"), "a")
    return edges.join(busy, "a").union(others)


def components(edges: DataFrame, space: Workspace) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) can reach.

    In each round every node hands the smallest node it knows first to its
    larger neighbours, then to its smaller ones, until all are tied to their
    component's smallest.  The rounds grow with the logarithm of the longest
    path, no step gathers a node's neighbours, and each round's edges are
    stored.  Nulls and loops are left out; no edges give no rows.
    """
    current = space.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    while not _settled(current):
        with Workspace(space.spark) as step:
            both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
            larger = step.keep(_with_lowest(both, step, own=True).where("b > a")
                               .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
            tied = _with_lowest(larger, step, own=False).select(F.inline(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            after = space.keep(tied.where("a <> b").distinct())
        space.drop(current)
        current = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
