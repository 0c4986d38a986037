"""Line deduplication by an exact set-similarity join over all lines of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import WordHasher, mix
from tillsight.session import Workspace

# Counters that tell common words from rare ones; their number is fixed, however many words there are.
COUNTERS, SLICES = 1 << 20, 64


def _words(line: Column) -> Column:
    """Distinct words of a line: A-Z lower-cased, split at ASCII white space."""
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.array_distinct(F.split(lower, r"[ \t-\r]+")), "")


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher, counts = WordHasher(), np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, (hasher.words(text) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
    yield pd.DataFrame({"slice": range(SLICES), "counts": [c.tobytes() for c in np.split(counts, SLICES)]})


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.tobytes()]})


def word_counters(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall to each of a fixed number of counters."""
    slices = texts.mapInPandas(_count, "slice int, counts binary").groupBy("slice").applyInPandas(
        _add, "slice int, counts binary").collect()
    found = {r["slice"]: np.frombuffer(bytes(r["counts"]), np.int64) for r in slices}
    return np.concatenate([found[s] for s in sorted(found)]) if found else np.zeros(COUNTERS, np.int64)


def _sign(batches: Iterator[pd.DataFrame], counters: np.ndarray, percent: int) -> Iterator[pd.DataFrame]:
    """For every line with words: how many differ, two hashes of their set, and the rarest ones, rarest first.

    ``p0`` and ``p1`` hold 128 bits, each the parity of the words that fall to it.
    """
    hasher = WordHasher()
    for batch in batches:
        doc, line, lengths, found = [], [], [], []
        for d, text in enumerate(batch["text"]):
            for number, content in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
                words = content.split()
                if words:
                    doc.append(d)
                    line.append(number)
                    lengths.append(len(words))
                    found.append(np.fromiter(map(hasher.__getitem__, words), np.uint64, len(words)))
        if not found:
            continue
        words, owner = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
        order = np.lexsort((words, counters[(words & np.uint64(COUNTERS - 1)).astype(np.int64)], owner))
        words, owner = words[order], owner[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        words, owner = words[new], owner[new]
        sizes = np.bincount(owner, minlength=len(found))
        starts = np.cumsum(sizes) - sizes
        mixed = mix(words)
        sets, sets_too = (np.add.reduceat(m, starts).astype(np.int64) for m in (mixed, mix(mixed + np.uint64(1))))
        bit = np.uint64(1) << ((words >> np.uint64(20)) & np.uint64(63))
        upper = ((words >> np.uint64(26)) & np.uint64(1)).astype(bool)
        parity = [np.bitwise_xor.reduceat(np.where(own, bit, np.uint64(0)), starts).astype(np.int64) for own in (upper, ~upper)]
        prefixes = sizes - -(-sizes * percent // 100) + 1
        # Shared words only lead to candidates, for which 48 bits are enough.
        words = (words >> np.uint64(16)).astype(np.int64)
        yield pd.DataFrame({
            "id": batch["id"].to_numpy()[doc], "hash": batch["hash"].to_numpy()[doc], "line": line, "n": sizes, "set": sets, "set_too": sets_too, "p0": parity[0], "p1": parity[1],
            "prefix": [words[a:a + p] for a, p in zip(starts.tolist(), prefixes.tolist())]})


def _identified(docs: DataFrame, id_col: str, text_col: str, space: Workspace) -> DataFrame:
    """Add ``_doc``, which tells documents apart: the id, and where texts share one also the text's hash, else 0.

    The ids with several texts are stored, so that Spark knows how few they are and joins them without moving the texts.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    ids = texts.groupBy("_id").agg(F.min("_hash").alias("_low"), F.max("_hash").alias("_high")).where("_low <> _high")
    ids = space.keep(ids.select("_id", F.lit(True).alias("_several")))
    hashed = F.when(F.col("_several"), F.xxhash64(text_col)).otherwise(F.lit(0).cast("long"))
    return (docs.join(ids, F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .withColumn("_doc", F.struct(F.col(id_col).alias("id"), hashed.alias("hash"))).drop("_id", "_several"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80) -> DataFrame:
    """Lines whose word set is equal or similar to that of an earlier line.

    Returns (doc, line): ``doc`` is a struct of the document's id and, where several
    texts share the id, a hash of the text (else 0), ``line`` counts from 0.  Earlier means a smaller id, then a smaller
    line number.  Two lines are similar when the Jaccard similarity of their
    sets of lower-cased words is ``percent`` % or more.  Lines without words are
    never returned.

    Equal sets are found by grouping.  For the others, every line's words are
    put in order of rarity.  Similar lines share a word among their first few
    (the fewer the higher ``percent``), have similar lengths, the shared word's
    places leave enough words to agree on, and few parities of their words
    differ.  A word's lines are first
    compared with the earliest of them, and only those that stay are compared
    with the rest.
    """
    share = percent / 100
    space = Workspace(docs.sparkSession)
    source = _identified(docs.select(id_col, text_col), id_col, text_col, space).select(
        F.col("_doc").alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    counters = source.sparkSession.sparkContext.broadcast(word_counters(source.select("text")))
    id_type = docs.schema[id_col].dataType
    signed = source.select("doc.id", "doc.hash", "text").mapInPandas(
        lambda b: _sign(b, counters.value, percent),
        T.StructType([T.StructField("id", id_type), T.StructField("hash", T.LongType()), T.StructField("line", T.IntegerType()),
                      T.StructField("n", T.IntegerType()), T.StructField("set", T.LongType()), T.StructField("set_too", T.LongType()),
                      T.StructField("p0", T.LongType()), T.StructField("p1", T.LongType()),
                      T.StructField("prefix", T.ArrayType(T.LongType()))]))
    signed = space.keep(signed.select(F.struct(F.struct("id", "hash").alias("doc"), "line").alias("place"), F.struct("set", "set_too").alias("set"),
                                      F.struct("n", "p0", "p1", "prefix").alias("line")))
    firsts = signed.groupBy("set").agg(F.min("place").alias("place"), F.first("line").alias("line"), F.count("*").alias("copies"))
    firsts = space.keep(firsts.select("set", "place", "line.*", "copies"))
    equal = signed.join(firsts.where("copies > 1").select("set", F.col("place").alias("first")), "set").where("place > first")
    equal = space.keep(equal.select("place"))
    space.drop(signed)

    own = F.struct("place", "n", "at", "p0", "p1")
    # Lines of fewer than share / (1 - share) words are similar only to equal ones.
    probes = firsts.where(F.col("n") >= share / (1 - share) - 1e-9).select("place", "n", "p0", "p1", F.posexplode("prefix").alias("at", "word"))
    shared = probes.groupBy("word").agg(F.min(own).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    probes = space.keep(probes.join(shared, "word"))
    space.drop(firsts)

    def possible(a: Column, b: Column) -> Column:
        agree = F.least(a["at"], b["at"]) + F.least(a["n"] - a["at"], b["n"] - b["at"])
        differ = F.bit_count(a["p0"].bitwiseXOR(b["p0"])) + F.bit_count(a["p1"].bitwiseXOR(b["p1"]))
        return ((differ * (100 + percent) <= (a["n"] + b["n"]) * (100 - percent))
                & (F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent)
                & (agree * (100 + percent) >= (a["n"] + b["n"]) * percent))

    def similar(pairs: DataFrame) -> DataFrame:
        """The later places of the pairs (later, earlier) that the lines' words confirm."""
        pairs = space.keep(pairs.distinct())
        wanted = pairs.select(F.explode(F.array("later", "earlier")).alias("place")).distinct()
        texts = source.join(wanted.select("place.doc").distinct(), "doc", "left_semi")
        content = (texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
                   .select(F.struct("doc", "line").alias("place"), "content").join(wanted, "place", "left_semi").distinct()
                   .select("place", _words(F.col("content")).alias("words")))
        content = space.keep(content)
        both = (pairs.join(content.select(F.col("place").alias("later"), F.col("words").alias("a")), "later")
                .join(content.select(F.col("place").alias("earlier"), F.col("words").alias("b")), "earlier"))
        common = F.size(F.array_intersect("a", "b"))
        found = space.keep(both.where(common * 100 >= (F.size("a") + F.size("b") - common) * percent)
                           .select(F.col("later").alias("place")).distinct())
        space.drop(pairs, content)
        return found

    with_first = probes.where(F.col("place") > F.col("first.place")).where(possible(own, F.col("first")))
    gone = similar(with_first.select(F.col("place").alias("later"), F.col("first.place").alias("earlier")))
    # A word of two lines has no pair left, and the first line of each word has been compared with all others.
    others = probes.where("lines > 2 and place <> first.place").select("word", "place", own.alias("line"))
    left = others.join(gone, "place", "left_anti").select("word", F.col("line").alias("b"))
    rest = (left.join(others.select("word", F.col("line").alias("a")), "word")
            .where("a.place < b.place").where(possible(F.col("a"), F.col("b"))))
    gone = gone.union(similar(rest.select(F.col("b.place").alias("later"), F.col("a.place").alias("earlier"))))
    result = space.keep(equal.union(gone).distinct().select("place.doc", "place.line"))
    space.keep_only(result)
    return result


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80) -> DataFrame:
    """Remove every line that repeats an earlier one of the corpus, exactly or nearly.

    Returns the columns of ``docs`` with the shortened text, and ``lines_removed``.
    See :func:`repeated_lines` for what counts as a repeat.  Lines without
    words stay.  Null texts stay null.  Rows with equal id and text count as one
    document, and keep the same lines.  A column of ``docs`` named
    ``lines_removed`` is replaced.  An empty table stays empty.
    """
    removed = (repeated_lines(docs, id_col, text_col, percent=percent)
               .groupBy("doc").agg(F.collect_list("line").alias("_removed")))
    columns = [c for c in docs.columns if c != "lines_removed"]
    joined = (_identified(docs, id_col, text_col, Workspace(docs.sparkSession)).select(F.col("_doc").alias("doc"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
              .join(removed, "doc", "left"))
    text = F.col("_row").getField(text_col)

    def without(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    shortened = F.when(F.col("_removed").isNull(), text).otherwise(
        F.element_at(F.transform(F.array(F.split(text, "\n")), without), 1))
    return joined.select(*[shortened.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in columns],
                         F.greatest(F.size("_removed"), F.lit(0)).alias("lines_removed"))
