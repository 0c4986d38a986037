"""Scoring texts with a backed-off n-gram automaton whose counts stay distributed."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import WordHasher, mix
from tillsight.session import Workspace

# Tokens whose n-grams are looked up together, and n-grams of all orders that share a shard of keys.
BLOCK_TOKENS, SHARD_GRAMS = 1_500_000, 6_000_000
# How much the shorter context counts after one, two and three words.
STRENGTHS = (400.0, 2.0, 2.0)
# Every text ends with this token; no word is empty.
_END = b""


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses better than number by number."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class _Grams:
    """The n-grams of a block of texts: for each of the ``orders`` their sorted keys, and where they stand.

    ``at[n][i]`` is the place in ``keys[n]`` of the n-gram that ends at token i,
    or -1 where the text has fewer tokens before it.
    """

    def __init__(self, words: np.ndarray, vocabulary: np.ndarray, lengths: np.ndarray, orders: Sequence[int]):
        offset = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.keys, self.at = {1: vocabulary}, {1: words}
        own = ending = vocabulary[words]
        for n in range(2, max(orders) + 1):
            # Those that begin in the text before are left out below.
            ending = np.concatenate([own[:1], mix(ending[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:])])
            if n in orders:
                ends = np.flatnonzero(offset >= n - 1)
                self.keys[n], place = np.unique(ending[ends], return_inverse=True)
                self.at[n] = np.full(len(words), -1, np.int64)
                self.at[n][ends] = place


def _read(batches: Iterator[pd.DataFrame], block_tokens: int) -> Iterator[pd.DataFrame]:
    """Blocks of tokens: the hashes of a block's words, and for every token the place of its word among them."""
    hasher, blocks = WordHasher(), 0
    partition = TaskContext.get().partitionId()
    end = np.array([hasher[_END]], np.uint64)

    def packed(rows: list) -> pd.DataFrame:
        nonlocal blocks
        block, blocks = (partition << 32) + blocks, blocks + 1
        vocabulary, words = np.unique(np.concatenate([h for _, _, h in rows]), return_inverse=True)
        return pd.DataFrame([{
            "block": block, "id": [i for i, _, _ in rows], "held_out": [h for _, h, _ in rows], "lengths": [len(h) for _, _, h in rows],
            "words": _packed(words.astype(np.int32)), "keys": _packed(vocabulary)}])

    waiting, total = [], 0
    for batch in batches:
        for doc, held, text in zip(batch["id"], batch["held_out"], batch["text"]):
            waiting.append((doc, held, np.concatenate([hasher.words(text), end])))
            total += len(waiting[-1][2])
            if total >= block_tokens:
                yield packed(waiting)
                waiting, total = [], 0
    if waiting:
        yield packed(waiting)


def _block_grams(row, orders: Sequence[int]) -> tuple[_Grams, np.ndarray, np.ndarray]:
    """The n-grams of a stored block, its words and the lengths of its texts."""
    lengths = np.asarray(row.lengths, np.int64)
    words = _unpacked(row.words, np.int32).astype(np.int64)
    return _Grams(words, _unpacked(row.keys, np.uint64), lengths, orders), words, lengths


def _ask(batches: Iterator[pd.DataFrame], n: int, shards: int) -> Iterator[pd.DataFrame]:
    """For each shard of keys the n-grams of one order that a block holds, with their training counts."""
    starts = _shard_starts(shards)
    for batch in batches:
        for row in batch.itertuples(index=False):
            grams, _, lengths = _block_grams(row, [n])
            keys, at = grams.keys[n], grams.at[n]
            learned = np.repeat(~np.asarray(row.held_out, bool), lengths)
            counts = np.bincount(at[learned & (at >= 0)], minlength=len(keys)).astype(np.uint32)
            cuts = np.searchsorted(keys, starts)
            yield pd.DataFrame([(row.block, s, n, _packed(keys[a:b]), _packed(counts[a:b]))
                                for s, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if b > a],
                               columns=["block", "shard", "n", "keys", "counts"])


def _shard_starts(shards: int) -> np.ndarray:
    return np.array([(s << 64) // shards for s in range(shards)], np.uint64)


def _sum(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard's n-grams counted over all blocks; each block gets the sums of the n-grams that it holds."""
    out = []
    for n, own in rows.groupby("n"):
        keys = [_unpacked(k, np.uint64) for k in own["keys"]]
        counts = np.concatenate([_unpacked(c, np.uint32) for c in own["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        replies = [sums[p] for p in np.split(place, ends[:-1])]
        small = all(r.max() < 2**32 for r in replies)
        out.append(pd.DataFrame({
            "block": own["block"], "shard": own["shard"], "n": n, "wide": not small,
            "counts": [_packed(r.astype(np.uint32 if small else np.int64)) for r in replies],
            "tokens": 0, "distinct": 0}))
        if n == 1:
            out.append(pd.DataFrame({"block": [-1], "shard": own["shard"].iloc[:1].to_numpy(), "n": n, "wide": False,
                                     "counts": None, "tokens": sums.sum(), "distinct": np.count_nonzero(sums)}))
    return pd.concat(out)


class Automaton:
    """States are the contexts seen in training; each has arcs for the words seen after it and one for failure.

    Taking a word's arc adds the logarithm of its smoothed probability and
    leads to the longest context that ends in that word.  Without such an arc
    the failure arc adds its weight and leads to the context without its first
    word.
    """

    def __init__(self, grams: _Grams, counts: list, floor: np.ndarray, strengths: Sequence[float]):
        self.arcs, self.falls = [None, np.log10(floor)[grams.at[1]]], [None, None]
        self.known = [None, counts[1][grams.at[1]] > 0]
        probability = floor
        for n, strength in zip(range(2, len(counts)), strengths, strict=True):
            at = grams.at[n]
            there = np.flatnonzero(at >= 0)
            example = np.empty(len(counts[n]), np.int64)
            example[at[there]] = there
            seen = counts[n - 1][grams.at[n - 1][example - 1]]
            probability = (counts[n] + strength * probability[grams.at[n - 1][example]]) / (seen + strength)
            fall = np.log10(strength / (seen + strength))
            self.arcs.append(np.where(at >= 0, np.log10(probability)[at], 0.0))
            self.falls.append(np.where(at >= 0, fall[at], 0.0))
            self.known.append((at >= 0) & (counts[n][at] > 0))

    def scores(self, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of every text, read from left to right.

        The parts of an n-gram seen in training were seen too, so the longest one known at a token
        is the arc that was taken there, and its end the state before the next token.
        """
        starts, longest = np.cumsum(lengths) - lengths, len(self.arcs) - 2
        state = np.concatenate([[0], np.minimum(np.sum(self.known[1:], axis=0), longest)[:-1]])
        state[starts] = 0
        total = self.arcs[1]
        for n in range(2, len(self.arcs)):
            total = np.where(self.known[n], self.arcs[n], total + np.where(state >= n - 1, self.falls[n], 0.0))
        return np.add.reduceat(total, starts)


def _score(texts: pd.DataFrame, replies: pd.DataFrame, order: int, tokens: int, distinct: int,
           strengths: Sequence[float]) -> pd.DataFrame:
    row = next(texts.itertuples(index=False))
    grams, words, lengths = _block_grams(row, range(1, order + 1))
    counts: list = [None]
    for n in range(1, order + 1):
        own = replies[replies["n"] == n].sort_values("shard")
        counts.append(np.concatenate([_unpacked(c, np.int64 if wide else np.uint32) for c, wide in
                                      zip(own["counts"], own["wide"])] or [np.empty(0)]).astype(np.float64))
    floor = (counts[1] + 0.1) / (tokens + 0.1 * (distinct + 1))
    starts = np.cumsum(lengths) - lengths
    return pd.DataFrame({
        "id": list(row.id), "held_out": list(row.held_out), "n_tokens": lengths,
        "n_known": np.add.reduceat((counts[1] > 0)[words].astype(np.int64), starts), "train_tokens": tokens,
        "base_score": np.add.reduceat(np.log10(floor)[words], starts),
        "score": Automaton(grams, counts, floor, strengths).scores(lengths)})


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", *, order: int = 4,
                strength: float | Sequence[float] = STRENGTHS, block_tokens: int = BLOCK_TOKENS, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """log10 probability of every whole text under an n-gram model of the texts not held out.

    Tokens are the words between ASCII white space with A-Z lower-cased, then
    one end token.  An n-gram's probability is its training count, plus
    ``strength`` times the probability after the context without its first word,
    over the context's count plus ``strength``: one number, or one for each
    length of context from a single word to ``order`` - 1 words.  Single tokens get a count of 0.1
    more than seen, unknown ones together one such share.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (all tokens in training), ``base_score`` (by single
    tokens alone) and ``score``.

    No task or driver holds the model: texts are read into blocks, a block asks
    the shards of the count table for the n-grams that it holds, and the
    answers make the part of the automaton that its texts run through.

    Null and empty texts consist of the end token.  A null ``held_out`` counts as
    false.  Rows that repeat an id are scored each.  Other columns are not
    read.  An empty table gives an empty result.
    """
    strengths = tuple(strength) if isinstance(strength, Sequence) else (strength,) * (order - 1)
    if len(strengths) != order - 1:
        raise ValueError(f"order {order} needs {order - 1} strengths, not {len(strengths)}")
    space = Workspace(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col(text_col).alias("text"))
    # A word has six bytes or so with the space behind it.
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-order * chars // (6 * shard_grams)))
    array = T.ArrayType
    texts = space.keep(source.mapInPandas(lambda b: _read(b, block_tokens), T.StructType([
        T.StructField("block", T.LongType()), T.StructField("id", array(id_type)), T.StructField("held_out", array(T.BooleanType())),
        T.StructField("lengths", array(T.LongType())), T.StructField("words", T.BinaryType()), T.StructField("keys", T.BinaryType())])))

    def counted(n: int) -> DataFrame:
        asked = texts.select("block", "held_out", "lengths", "words", "keys").mapInPandas(
            lambda b: _ask(b, n, shards), "block long, shard int, n int, keys binary, counts binary")
        return space.keep(asked.groupBy("shard").applyInPandas(
            _sum, "block long, shard int, n int, wide boolean, counts binary, tokens long, distinct long"))

    # One order after the other, so that the disk holds the keys of one at a time.
    replies = functools.reduce(DataFrame.union, [counted(n) for n in range(1, order + 1)])
    tokens, distinct = replies.agg(F.sum("tokens"), F.sum("distinct")).first()
    answers = replies.where("block >= 0").select("block", "shard", "n", "wide", "counts")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        lambda t, r: _score(t, r, order, tokens, distinct, strengths),
        T.StructType([T.StructField("id", id_type), T.StructField("held_out", T.BooleanType()),
                      T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                      T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
                      T.StructField("score", T.DoubleType())]))
    result = space.keep(scored.withColumnRenamed("id", id_col))
    space.keep_only(result)
    return result
