"""The operators applied to whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import contamination, exact_copies, language, likelihood, mixing, packing, passages, quality, repeats, similar, urls

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in 13-word benchmark passages and the items found."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _table(spark, tables_dir, "benchmark"), into="found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated("found").alias("contaminated"),
    )


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the row that stays for its text and how many rows share that text."""
    return exact_copies.copy_groups(_table(spark, tables_dir, "documents")).drop("text_key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    return mixing.schedule(_table(spark, tables_dir, "documents")).drop("copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that a reader would call it good; fold 1 of 3 is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality.quality_scorer(docs, _table(spark, tables_dir, "labels").filter(_fold(3) != 1))
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its most likely language; fold 2 of 4 is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    identify = language.language_identifier(docs.filter(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.fits")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the smallest document that it is linked with by similar word shingles."""
    return similar.similar_groups(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed: by the longest rule that fits, else by what the rules teach."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model of the other folds; fold 1 of 5 is held out."""
    held = _fold(5) == 1
    scores = likelihood.text_likelihoods(_table(spark, tables_dir, "documents"), ~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 100-byte strings met earlier, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fuzzy_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, small changes included."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of a document with its place in a training sequence of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
