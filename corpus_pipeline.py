"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes (spark, docs, base) and returns a DataFrame, which is stored
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, lines, minhash, mixing, quality
from tillsight.llm.queries import ranks, table
from tillsight.session import Workspace

# Documents that score less are taken for junk; the bar is low, so that clean ones stay.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.fit_quality(docs, table(spark, base, "labels"))
    scored = quality.score_quality(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and the documents of which nothing is left."""
    found = lines.deduplicate_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]")
    return found.where(F.coalesce(left, F.lit(True))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also where ids are null or repeat."""
    row = "_".join(["row", *docs.columns])  # no column has this name
    # The numbers are stored, so that both readings see the same ones.
    numbered = Workspace(spark).keep(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = minhash.near_duplicates(numbered, id_col=row)
    return numbered.join(groups.where(~F.col("kept")).select(row), row, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace the texts by token ids, with the number of bytes that they decode to."""
    vocabulary = ranks()
    decoded = bpe.encode(docs, vocabulary, bytes_col="decoded")
    return decoded.withColumn("n_bytes", F.octet_length("decoded")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``; returns the tokenized corpus."""
    space, docs = Workspace(spark), table(spark, base, "documents")
    for _, stage in STAGES:
        docs = space.keep(stage(spark, docs, base))
        space.keep_only(docs)
    return docs
