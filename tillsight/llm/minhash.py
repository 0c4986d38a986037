"""Near-duplicate documents: circulant MinHash bands find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import WordHasher, mix, shingles
from tillsight.operators.components import components
from tillsight.session import Workspace

SHINGLE_WORDS = 5
# 20 bands of 6 coordinates: a pair of similarity 0.85 shares a band with probability 0.9999, one of 0.8 with 0.997.
BANDS, BAND_ROWS = 20, 6
# Bytes of text that one confirming task compares with each other or with as many from another block.
BLOCK_BYTES = 8_000_000


def _scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def circulant_signatures(sets: list[np.ndarray], size: int, chunk: int = 32_768) -> np.ndarray:
    """MinHash signatures of non-empty shingle sets, one row each.

    The first permutation places every shingle on a ring of 2**32 positions.
    Coordinate k is the minimum of the second permutation shifted by k along
    that ring, so two permutations serve for all coordinates.
    """
    out = np.empty((len(sets), size), np.uint32)
    start = 0
    while start < len(sets):
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= chunk):
            total += len(sets[end])
            end += 1
        ring = (mix(np.concatenate(sets[start:end])) >> np.uint64(32)).astype(np.uint32)
        at = np.concatenate([[0], np.cumsum([len(s) for s in sets[start:end - 1]], dtype=np.int64)])
        for k in range(size):
            out[start:end, k] = np.minimum.reduceat(_scramble(ring - np.uint32(k)), at)
        start = end
    return out


def _digest(shingle_set: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingle_set.tobytes()) if len(shingle_set) else None


def _band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    signatures = circulant_signatures(sets, bands * rows).reshape(len(sets), bands, rows).astype(np.uint64)
    keys = np.zeros((len(sets), bands), np.uint64)
    for r in range(rows):
        keys = mix(keys ^ signatures[:, :, r])
    return keys.astype(np.int64)


def _sign(batches: Iterator[pd.DataFrame], size: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        sets = [shingles(hasher.words(t), size) for t in batch["text"]]
        full = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        if full:
            for i, k in zip(full, _band_keys([sets[i] for i in full], bands, rows)):
                keys[i] = k
        yield pd.DataFrame({
            "id": batch["id"], "n_shingles": [len(s) for s in sets],
            "digest": [_digest(s) for s in sets],
            "n_bytes": [len(t or "") for t in batch["text"]], "bands": keys})


def confirmed_links(nodes: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect everything the rows' exact similarities connect.

    Rows are compared unless both are marked ``across`` and stand in one block;
    rows that are connected already need no comparison.  Neighbours in the bands' order are
    compared first, which connects most copies.  Then each row outside
    the largest group counts the shingles that it shares with every other row at once.
    """
    sets, links = list(nodes["set"]), []
    group = np.arange(len(sets))
    across, block = nodes["across"].to_numpy(bool), nodes["block"].to_numpy()

    def connect(i: int, j: int) -> None:
        group[group == group[j]] = group[i]

    labels: dict = {}
    for i, label in enumerate(nodes["label"]):
        if label is not None:
            connect(labels.setdefault(label, i), i)
    bands = np.stack(nodes["bands"].to_numpy())
    for b in range(bands.shape[1]):
        order = np.argsort(bands[:, b], kind="stable")
        i, j = order[:-1], order[1:]
        near = (bands[i, b] == bands[j, b]) & ~(across[i] & across[j] & (block[i] == block[j]))
        for i, j in zip(i[near].tolist(), j[near].tolist()):
            if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                connect(i, j)
                links.append((i, j))

    names, sizes = np.unique(group, return_counts=True)
    if len(names) == 1:
        return links
    lengths = np.array([len(s) for s in sets])
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), lengths)[np.argsort(token, kind="stable")]
    ends, own = np.cumsum(holders), np.split(token, np.cumsum(lengths)[:-1])
    for i in np.flatnonzero(group != names[np.argmax(sizes)]).tolist():
        # A similar row lacks at most this many of the row's shingles, so it holds one of any larger number of them.
        lacking = lengths[i] - -(-percent * lengths[i] // 100)
        if np.partition(holders[own[i]], lacking)[lacking] == 1:
            continue
        shared = np.bincount(np.concatenate([rows[ends[t] - holders[t]:ends[t]] for t in own[i]]), minlength=len(sets))
        similar = 100 * shared >= percent * (lengths[i] + lengths - shared)
        similar &= (group != group[i]) & ~(across[i] & across & (block == block[i]))
        found = np.flatnonzero(similar)
        for j in found[np.unique(group[found], return_index=True)[1]].tolist():
            connect(i, j)
            links.append((i, j))
    return links


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirm(candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between the texts of every task's bin."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, hasher = [], WordHasher()
        rows["set"] = [shingles(hasher.words(t), size) for t in rows.pop("text")]
        # Another text under a repeated id has another digest.
        rows = rows[[_digest(s) == d for s, d in zip(rows["set"], rows["digest"])]]
        for _, nodes in rows.groupby(["component", "first", "second"], sort=False):
            digests = nodes["digest"].to_numpy()
            found += [(digests[i], digests[j]) for i, j in confirmed_links(nodes, percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    return candidates.groupBy("bin").applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80,
                    shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (true where the two ids are equal).

    Documents with equal sets count as one from the start, however many there
    are.  The rest meet in MinHash bands; each band's members are tied to one
    of them, which gives groups of possible duplicates with as many rows as
    documents.  A group's texts are compared in blocks of ``block_bytes``: first
    every block with the first one, then the block pairs that are not yet
    connected.  Only connecting links leave a task, never all pairs.

    Null and empty texts have no shingles and are linked with nothing.  A text
    shorter than a shingle counts as one.  Rows that repeat an id are separate
    documents and share the group when their texts do.  Other columns are not
    read.  An empty table gives an empty result.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    space = Workspace(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    signatures = space.keep(source.mapInPandas(lambda b: _sign(b, shingle_words, bands, band_rows), signed))
    classes = (signatures.where("digest is not null").groupBy("digest")
               .agg(F.min("id").alias("id"), F.first("n_bytes").alias("n_bytes"), F.first("bands").alias("bands")))
    classes = space.keep(classes)

    buckets = classes.select("digest", F.posexplode("bands").alias("band", "value"))
    hubs = buckets.groupBy("band", "value").agg(F.min("digest").alias("hub"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(hubs, ["band", "value"]).select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    groups = components(ties, space)
    members = space.keep(groups.withColumnRenamed("node", "digest").join(classes, "digest"))

    sizes = members.groupBy("component").agg(F.sum("n_bytes").alias("group_bytes"))
    total = sizes.agg(F.sum("group_bytes")).first()[0] or 0
    bins = max(1, -(-total // block_bytes))
    placed = (members.join(sizes, "component")
              .withColumn("blocks", F.ceil(F.col("group_bytes") / block_bytes).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")))

    def compared(rows: DataFrame, pairs, label, across) -> DataFrame:
        """Links found for the given pairs of blocks; small groups share a bin."""
        tasks = (rows.withColumn("pair", F.explode(pairs)).withColumn("label", label)
                 .withColumn("first", F.col("pair.first")).withColumn("second", F.col("pair.second"))
                 .withColumn("across", across)
                 .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
                             .otherwise(F.xxhash64("component", "first", "second"))))
        tasks = tasks.select(F.col("id").alias("of"), "digest", "bands", "component", "block", "label", "first",
                             "second", "across", "bin")
        texts = source.join(tasks, F.col("id").eqNullSafe(F.col("of"))).drop("id", "of")
        return _confirm(texts, shingle_words, percent)

    pair = lambda a, b: F.struct(F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    zero, last = F.lit(0), F.col("blocks") - 1
    with_first = (F.when(F.col("block") > 0, F.array(pair(zero, F.col("block"))))
                  .otherwise(F.transform(F.sequence(zero, last), lambda j: pair(zero, j))))
    links = space.keep(compared(placed, with_first, F.lit(None).cast("binary"), (F.col("block") == 0) & (F.col("second") > 0)))
    linked = space.keep(components(links, space))

    split = placed.where("blocks > 2").join(linked.withColumnRenamed("node", "digest")
                                            .withColumnRenamed("component", "found"), "digest", "left")
    split = split.withColumn("found", F.coalesce("found", "digest"))
    open_groups = split.groupBy("component").agg(F.min("found").alias("lo"), F.max("found").alias("hi")).where("lo <> hi")
    rest = space.keep(split.join(open_groups.select("component"), "component", "left_semi"))
    if not rest.isEmpty():
        others = F.transform(F.filter(F.sequence(F.lit(1), last), lambda j: j != F.col("block")),
                             lambda j: pair(F.col("block"), j))
        more = compared(rest.where("block > 0"), others, F.col("found"), F.lit(True))
        linked = space.keep(components(links.union(more), space))

    lowest = (classes.select("digest", "id").join(linked.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("component", F.coalesce("component", "digest")))
    lowest = lowest.join(lowest.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    result = space.keep(signatures.join(lowest.select("digest", "component_id"), "digest", "left")
                        .withColumn("component_id", F.coalesce("component_id", "id"))
                        .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                                F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
    space.keep_only(result)
    return result
