"""Jobs of (spark, base) that run the corpus operators over whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (bpe, embeddings, language_model, licenses, lines, minhash, mixing, phrases, quality, rules, topk, urls,
                           whitening)

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"

# (host, path, verdict)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path and the verdict of the url rules."""
    table_of_rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return urls.judge_urls(table(spark, base, "pages").select("page_id", "url"), table_of_rules).select(
        "page_id", "host", "path", "rule", "verdict")


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = ranks()
    decoded = bpe.encode(table(spark, base, "documents").select("doc_id", "text"), vocabulary, bytes_col="decoded")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents mixed so that large sources weigh less: shares follow the square root of the sources' sizes."""
    docs = table(spark, base, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.scan_licenses(table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, base, "embeddings").select("vec_id", topk.integer_weights(F.col("embedding")).alias("weights"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return minhash.near_duplicates(table(spark, base, "documents"), percent=85)


def duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's near duplicates of the same label and whether it is the one to keep."""
    return embeddings.near_duplicate_vectors(table(spark, base, "embeddings"), threshold=0.98)


def hash_fold(id_col: str, folds: int):
    """True for the rows of fold 0: those whose id, as text, has a CRC-32 divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four folds in five."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").where(~hash_fold("doc_id", 5))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", hash_fold("doc_id", 5).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under an n-gram model learned from nine folds in ten."""
    return language_model.score_texts(table(spark, base, "documents"), hash_fold("doc_id", 10))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return lines.deduplicate_lines(table(spark, base, "documents"))


def ruled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measurements, the rules that it fails as bits, and whether the strict policy keeps it."""
    ledger = rules.quality_ledger(table(spark, base, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rules.passes(rules.BASE)).alias("base_failed"), rules.passes(rules.STRICT).alias("kept"), "failures")


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(table(spark, base, "documents"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's 16 leading whitened components, on a grid of 1/64, one row each."""
    sound = table(spark, base, "embeddings").where(whitening.is_finite(F.col("embedding")))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = sound.select("vec_id", on_grid.alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    away = F.zip_with("x", sums, lambda x, total: x * model.n - total)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model, "x").withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))
