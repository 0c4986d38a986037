"""Licence scans: MinHash bands over overlapping windows retrieve notices, shingle containment confirms them."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.notices import license_notices

SHINGLE_WORDS = 5
# Shorter wordings must stand word for word: a single word tells one licence or version from another.
WHOLE_WORDS = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty string may follow the last."""
    return F.split(F.regexp_replace(F.lower(text), r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words, in order; empty for fewer words."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - size + 1)
        return F.when(F.size(words) >= size, F.transform(
            starts, lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(size)])))

    return F.coalesce(_let(words, runs), F.array().cast("array<bigint>"))


def _wordings(spark: SparkSession, notices: Mapping[str, Sequence[str]], size: int) -> DataFrame:
    """(license, n_words, length, shingles) of every wording; one with fewer than ``size`` words is one shingle of that ``length``."""
    rows = json.dumps([{"license": name, "text": text} for name, texts in notices.items() for text in texts])
    listed = spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<license:string,text:string>>")))
    read = listed.select("license", F.array_remove(_words(F.col("text")), "").alias("words")).where("size(words) > 0").distinct()
    length = F.least(F.size("words"), F.lit(size))
    by_length = F.coalesce(*[F.when(length == n, _shingles(F.col("words"), n)) for n in range(1, size + 1)])
    return read.select("license", F.size("words").alias("n_words"), length.alias("length"), by_length.alias("shingles"))


def _windows(shingles: Column, places: Column, step: int, width: int) -> Column:
    """The windows of ``width`` shingles that hold one of the places, as an array of (start, window).

    Windows start at multiples of ``step``, so those around place p start (counted from 0) in p - width .. p - 1.
    """
    first = lambda p: F.greatest(F.ceil((p - width) / step), F.lit(0))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(first(p), F.floor((p - 1) / step)))))
    return F.transform(starts, lambda n: F.struct((n * step).cast("int").alias("start"),
                                                  F.slice(shingles, (n * step + 1).cast("int"), width).alias("window")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Mapping[str, Sequence[str]] | None = None, *, containment: float = 0.8,
                  shingle_words: int = SHINGLE_WORDS, whole_words: int = WHOLE_WORDS, bands: int = 10, seed: int = 5) -> DataFrame:
    """Find licence notices anywhere in whole texts.

    Returns one row per notice and place: the id, ``license``, ``first_word`` (the
    place where the notice begins, counted from 0 over runs of letters and
    digits) and ``containment`` (the share of the wording's shingles found there,
    ``containment`` or more; 1 for wordings of up to ``whole_words`` words).  A notice
    within a longer one is left out ("GNU GPL" in "GNU GPL version 3"), and
    overlapping wordings of one licence are one notice.

    ``notices`` maps licences to their wordings, by default those of
    :func:`license_notices`.  People keep that list, so it is small enough to be
    sent to every task.  Wordings of similar length share windows; one that
    holds a whole wording has at least 0.4 of its shingles in common with it, so
    that one of 10 bands brings them together with a probability of 0.994 or
    more.  A window can share a band only where it holds the shingle that is
    some wording's lowest, so only the windows around those are made.

    Null and empty texts, and an empty table, give no rows.  Rows that repeat an
    id are scanned each.  Other columns are not read.
    """
    masks = [random.Random(seed + k).getrandbits(63) for k in range(bands)]
    wordings = _wordings(docs.sparkSession, license_notices() if notices is None else notices, shingle_words)
    wordings = wordings.withColumn("kind", F.struct("length", F.floor(F.log2(F.size("shingles"))).alias("scale")))
    lowest = wordings.select("*", F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.array_min(
        F.transform("shingles", lambda h: h.bitwiseXOR(m))))).alias("band", "low"))
    telling = F.element_at(F.array(*map(F.lit, masks)), F.col("band") + 1).bitwiseXOR(F.col("low"))
    kinds = (lowest.groupBy("kind").agg(F.min(F.size("shingles")).alias("shortest"), F.max(F.size("shingles")).alias("longest"),
                                        F.collect_set(telling).alias("telling")).orderBy("kind").collect())

    row = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    lengths = sorted({k.kind.length for k in kinds})
    read = row.select("row", "id", *[_shingles(F.col("words"), n).alias(f"s{n}") for n in lengths])
    found = [F.array().cast("array<struct<kind:struct<length:int,scale:bigint>,start:int,window:array<bigint>>>")]
    for k in kinds:
        shingles, step = F.col(f"s{k.kind.length}"), max(1, k.shortest // 2)
        places = F.filter(F.sequence(F.lit(1), F.size(shingles)), lambda i: F.get(shingles, i - 1).isin(k.telling))
        kind = F.struct(F.lit(k.kind.length).alias("length"), F.lit(k.kind.scale).cast("long").alias("scale"))
        windows = F.transform(_windows(shingles, places, step, k.longest + step - 1),
                              lambda w: F.struct(kind.alias("kind"), w["start"].alias("start"), w["window"].alias("window")))
        found.append(F.when(F.exists(shingles, lambda h: h.isin(k.telling)), windows).otherwise(found[0]))
    # An inner explode would have the planner test the array first, below the projection that computes the shingles.
    windows = read.select("row", "id", F.explode_outer(F.concat(*found)).alias("w")).where("w is not null").select("row", "id", "w.*")
    banded = windows.select("*", F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.array_min(
        F.transform("window", lambda h: h.bitwiseXOR(m))))).alias("band", "low"))

    near = banded.join(F.broadcast(lowest), ["kind", "band", "low"])
    share = F.size(F.array_intersect("window", "shingles")) / F.size(F.array_distinct("shingles"))
    lead = lambda shingles: F.array_position(shingles, telling)
    near = near.select("row", "id", "license", "n_words", share.alias("containment"),
                       F.greatest(F.col("start") + lead(F.col("window")) - lead(F.col("shingles")), F.lit(0)).cast("int").alias("first_word"))
    hits = (near.where(F.col("containment") >= F.when(F.col("n_words") <= whole_words, 1.0).otherwise(containment))
            .withColumn("last_word", F.col("first_word") + F.col("n_words") - 1))

    before = Window.partitionBy("row").orderBy("first_word", F.desc("last_word"), F.desc("containment"), "license")
    reach = F.max("last_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    outer = hits.withColumn("reach", reach).where("reach is null or last_word > reach")
    own = Window.partitionBy("row", "license").orderBy("first_word")
    begins = F.coalesce(F.col("first_word") > F.lag("last_word").over(own), F.lit(True)).cast("int")
    return (outer.withColumn("begins", begins).withColumn("notice", F.sum("begins").over(own))
            .groupBy("row", "license", "notice").agg(F.first("id").alias(id_col), F.min("first_word").alias("first_word"),
                                                     F.max("containment").alias("containment"))
            .select(id_col, "license", "first_word", "containment"))
