"""Frequent phrases whose words occur together more often than apart, found with Misra-Gries summaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsight.llm.words import mix
from tillsight.session import Workspace

# Words that a task counts together, and occurrences of n-grams that one summary stands for.
BLOCK_WORDS, SLICE_GRAMS = 700_000, 8_000_000
# The filter of likely phrases has at most so many bits (16 MB), however many phrases there are.
FILTER_BITS = 27

_STOPS = b".,;:!?\n\v\f\r"
# Marks the ends of pieces; no UTF-8 text holds this byte.
_END = b"\xff"
_TO_END = bytes.maketrans(_STOPS, _END * len(_STOPS))


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


@dataclass
class _Block:
    """Numbered words of some texts; 0 stands between the pieces."""

    words: np.ndarray
    langs: np.ndarray
    names: list[bytes]
    lang_names: list[str]

    def grams(self, longest: int, likely: Callable[[np.ndarray], np.ndarray] | None = None):
        """For n = 1 to ``longest``: n, hashes of the distinct n-grams, their counts and a place where each starts.

        With ``likely``, n-grams that it refuses are left out, and longer ones
        that begin with them.
        """
        size = len(self.names)
        named = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, size)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.lang_names), np.uint64, len(self.lang_names))
        words = np.concatenate([self.words, np.zeros(longest, np.int64)])
        starts = np.flatnonzero(self.words)
        gram = self.langs[starts]
        for n in range(1, longest + 1):
            last = words[starts + n - 1]
            starts, gram, last = starts[last > 0], gram[last > 0], last[last > 0]
            distinct, first, gram, counts = np.unique(gram * size + last, return_index=True, return_inverse=True,
                                                      return_counts=True)
            before, last = np.divmod(distinct, size)
            hashes = mix(hashes[before] * np.uint64(0x9E3779B97F4A7C15) + named[last])
            places = starts[first]
            if likely:
                stay = likely(hashes)
                starts, gram = starts[stay[gram]], (np.cumsum(stay) - 1)[gram[stay[gram]]]
                hashes, counts, places = hashes[stay], counts[stay], places[stay]
            yield n, hashes, counts, places


def _blocks(batches: Iterator[pd.DataFrame], block_words: int) -> Iterator[_Block]:
    def start():
        return _Numbers({_END: 0}), _Numbers(), [], [], 0

    names, lang_names, words, langs, total = start()
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = text.encode("utf-8", "replace").lower().translate(_TO_END).replace(_END, b" \xff ").split()
            found.append(_END)
            words.append(np.fromiter(map(names.__getitem__, found), np.int64, len(found)))
            langs.append(np.full(len(found), lang_names[lang]))
            total += len(found)
            if total >= block_words:
                yield _Block(np.concatenate(words), np.concatenate(langs), list(names), list(lang_names))
                names, lang_names, words, langs, total = start()
    if total:
        yield _Block(np.concatenate(words), np.concatenate(langs), list(names), list(lang_names))


def _summarize(block: _Block, longest: int, slice_bits: int) -> pd.DataFrame:
    """The block's counts of all n-grams, cut by the first bits of their hashes.

    Keys are the next 32 bits, sorted and stored as differences.  N-grams that
    share a key are counted as one, so none is counted too low.
    """
    found = [(hashes, counts) for _, hashes, counts, _ in block.grams(longest)]
    hashes = np.concatenate([h for h, _ in found])
    order = np.argsort(hashes)
    hashes, counts = hashes[order], np.concatenate([c for _, c in found])[order].astype(np.uint32)
    # Two shifts, because shifting 64-bit numbers by 64 is undefined.
    slices = (hashes >> np.uint64(32)) >> np.uint64(32 - slice_bits)
    keys = ((hashes << np.uint64(slice_bits)) >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(slices, prepend=slices[:1] + np.uint64(1)))
    return pd.DataFrame({
        "slice": slices[cuts].astype(np.int64),
        "keys": [np.diff(k, prepend=np.uint32(0)).tobytes() for k in np.split(keys, cuts[1:])],
        "counts": [c.tobytes() for c in np.split(counts, cuts[1:])]})


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters that can be merged with others.

    Making room lowers all counters alike, and ``taken`` is the sum of these
    cuts: no true count exceeds its counter plus ``taken``.  A capacity above the counted
    mass divided by ``least`` keeps ``taken`` below ``least``; should it be too
    small, the summary grows instead.  So every key counted ``least`` times or
    more is among the ``frequent`` ones.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.taken = capacity, least, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.keys, place = np.unique(np.concatenate([self.keys, *keys]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, *counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            at = len(self.keys) - self.capacity - 1
            cut = int(np.partition(self.counts, at)[at])
            if self.taken + cut < self.least:
                self.taken += cut
                stay = self.counts > cut
                self.keys, self.counts = self.keys[stay], self.counts[stay] - cut

    def frequent(self) -> np.ndarray:
        return self.keys[self.counts + self.taken >= self.least]


def _likely_bits(rows: pd.DataFrame, capacity: int, least: int, bits: int) -> pd.DataFrame:
    """Merge a slice's summaries; returns the slice's part of the filter, with a bit set for every frequent key."""
    summary, keys, counts = Summary(capacity, least), [], []
    for own, times in zip(rows["keys"], rows["counts"]):
        keys.append(np.cumsum(np.frombuffer(own, np.uint32), dtype=np.uint32))
        counts.append(np.frombuffer(times, np.uint32))
        if sum(map(len, keys)) > 3 * capacity:
            summary.merge(keys, counts)
            keys, counts = [], []
    summary.merge(keys, counts)
    flags = np.zeros(1 << bits, bool)
    flags[summary.frequent() >> np.uint32(32 - bits)] = True
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [np.packbits(flags).tobytes()]})


def frequent_phrases(docs: DataFrame, space: Workspace, lang_col: str = "lang", text_col: str = "text", *, longest: int = 4,
                     least: int = 30, block_words: int = BLOCK_WORDS, slice_grams: int = SLICE_GRAMS) -> DataFrame:
    """Count the phrases of 1 to ``longest`` words that occur ``least`` times or more in a language.

    Returns lang, phrase (words joined by spaces) and f, exactly counted, and for
    each language a row with a null phrase that counts all its words.

    Every block of texts sums its n-grams by hash slice.  A slice's summaries are
    merged into one, whose frequent keys set bits of a filter.  A second
    reading counts the n-grams that pass it.  A filter that is too full lets
    more pass, and never fewer.
    """
    source = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    # A word has six bytes or so with the space behind it.
    mass = longest * (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6 + 1
    slice_bits = max(0, (mass // slice_grams).bit_length())
    # By the threshold, there are at most mass / least frequent phrases.
    bits = max(slice_bits + 3, min(FILTER_BITS, (16 * mass // least).bit_length()))
    capacity = 2 * slice_grams // least + 1

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_summarize(b, longest, slice_bits) for b in _blocks(batches, block_words))

    parts = (source.mapInPandas(summarize, "slice long, keys binary, counts binary").groupBy("slice")
             .applyInPandas(lambda rows: _likely_bits(rows, capacity, least, bits - slice_bits), "slice long, bits binary")
             .collect())
    table = np.zeros((1 << slice_bits, (1 << (bits - slice_bits)) // 8), np.uint8)
    for part in parts:
        table[part["slice"]] = np.frombuffer(part["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def likely(hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - bits)
        return (shared.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, block_words):
            langs = np.array(block.lang_names, object)
            totals = np.bincount(block.langs[block.words > 0], minlength=len(block.lang_names))
            yield pd.DataFrame({"lang": pd.Series(langs, dtype=object), "phrase": None, "f": totals})
            for n, _, counts, places in block.grams(longest, likely):
                names = [[block.names[w] for w in block.words[places + i].tolist()] for i in range(n)]
                own = pd.Series(langs[block.langs[places]], dtype=object)
                yield pd.DataFrame({"lang": own, "phrase": list(map(b" ".join, zip(*names))), "f": counts})

    counted = source.mapInPandas(count, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return space.keep(counted.where(F.col("phrase").isNull() | (F.col("f") >= least))
                      .select("lang", F.col("phrase").cast("string").alias("phrase"), "f"))


def _part(start, length) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, longest: int = 4, least: int = 30,
                 absorbed: int = 80, top: int = 2000, block_words: int = BLOCK_WORDS, slice_grams: int = SLICE_GRAMS) -> DataFrame:
    """The phrases of each language that hold together best.

    A-Z are lower-cased, texts are cut at ``.,;:!?`` and line ends, and the
    pieces at spaces and tabs.  Candidates are the phrases of 2 to ``longest`` words that occur
    ``least`` times or more (a).  Cut in two, a phrase scores
    2,000,000 * a / (l + r), rounded down, where l and r count its parts; the
    cut with the lowest score counts, the earliest of equal ones.  A candidate
    is dropped if a longer one contains it and occurs at least ``absorbed`` % as often.

    Returns the first ``top`` phrases of each language: lang, rank, phrase, a, l,
    r, n (all words of the language) and score.  Ties go to the more frequent
    phrase, then to the first in byte order.

    A null language is called ``und``, null texts count as empty, and repeated rows
    count each.  Other columns are not read.  An empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    counted = frequent_phrases(docs, space, lang_col, text_col, longest=longest, least=least, block_words=block_words,
                               slice_grams=slice_grams)
    known = counted.where("phrase is not null")
    found = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.size("words")).alias("rest"))
    halves = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    # Decimals hold products beyond 64 bits.
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    scored = (halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Every place and length of a shorter phrase of two words or more.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: _part(start, length))))
    within = (found.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    left = scored.join(within, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * {int(absorbed)}"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are first thinned out in parts, so that no task ranks them all.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top))
    totals = counted.where("phrase is null").select("lang", F.col("f").alias("n"))
    result = space.keep(ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
    space.keep_only(result)
    return result
