"""Exact top-k search by integer inner product, one term of the query at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates and queries that one scoring task holds.
CANDIDATE_ROWS, QUERY_ROWS = 16_000, 2_000


def integer_weights(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null for vectors that hold null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _postings(weights: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For every term, the positions of the rows that hold it and their weights there."""
    lengths = weights.map(len).to_numpy()
    rows = np.repeat(np.arange(len(weights)), lengths)
    terms = np.concatenate([np.arange(n) for n in lengths])
    values = np.concatenate(list(weights)).astype(np.int64)
    used = np.flatnonzero(values)
    order = used[np.argsort(terms[used], kind="stable")]
    starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
    return {int(terms[p[0]]): (rows[p], values[p]) for p in np.split(order, starts[1:]) if len(p)}


def _best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Every query's k best candidates of one block; equal scores go to the smaller id."""
    candidates = candidates.sort_values("id", kind="stable")
    ids, postings = candidates["id"].to_numpy(), _postings(candidates["weights"])
    out = []
    for row, query, weights in zip(queries["row"], queries["id"], queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(weights):
            if int(term) in postings:
                rows, values = postings[int(term)]
                scores[rows] += int(weights[term]) * values
        allowed = np.arange(len(ids))
        own = [i for i in np.flatnonzero(ids == query) if np.array_equal(candidates["weights"].iat[i], weights)]
        allowed = np.delete(allowed, own[:1])
        if len(allowed) > k:
            cut = -np.partition(-scores[allowed], k - 1)[k - 1]
            above, level = allowed[scores[allowed] > cut], allowed[scores[allowed] == cut]
            allowed = np.concatenate([above, level[:k - len(above)]])
        out.append(pd.DataFrame({"row": row, "query_id": query, "id": ids[allowed], "score": scores[allowed]}))
    return pd.concat(out)


def top_k(queries: DataFrame, candidates: DataFrame, id_col: str = "vec_id", weights_col: str = "weights", *,
          k: int = 10, candidate_rows: int = CANDIDATE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query, all of them scored.

    ``weights_col`` holds arrays of integers in both tables; an array's
    positions are its terms, zeros and missing positions weigh nothing.
    Returns (query_id, rank from 1, id, score); equal scores go to the smaller
    id.  The query's own row, known by its id and weights, is no candidate; of equal rows one is left
    out.  With ``k`` or fewer candidates all are returned.

    Both tables are dealt into blocks by a hash of their rows, and every block
    of queries meets every block of candidates in a task of its own.  There,
    each term of a query adds its weighted postings to a dense array of scores;
    the k best of each block are merged at the end.

    Rows whose weights or id are null take no part.  Rows that repeat an id are
    separate candidates and separate queries.  Other columns
    are not read.  An empty table on either side gives an empty result.
    """
    def side(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(weights_col).alias("weights")).dropna()

    queries, candidates = side(queries).withColumn("row", F.monotonically_increasing_id()), side(candidates)
    nq = max(1, -(-queries.count() // query_rows))
    nc = max(1, -(-candidates.count() // candidate_rows))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", "weights"), F.lit(n)).cast("int")
    left = queries.select("*", dealt(nq).alias("q"), spread(nc).alias("c"))
    right = candidates.select("*", dealt(nc).alias("c"), spread(nq).alias("q"))

    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []})
        return _best(q, c, k)

    id_type = queries.schema["id"].dataType.simpleString()
    best = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        score, f"row long, query_id {id_type}, id {id_type}, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
