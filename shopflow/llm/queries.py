"""Jobs over a folder of corpus tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import mixture as mixing
from shopflow.llm import piece_tokens, quality, toxicity, vector_search
from shopflow.llm.benchmark_overlap import benchmark_overlap
from shopflow.llm.exact_duplicates import exact_duplicates
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.repeated_lines import drop_repeated_lines
from shopflow.llm.repeated_passages import drop_repeated_passages
from shopflow.llm.token_counts import token_count
from shopflow.sources.tables import table_path


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with SentencePiece and decode it again: token count and digests of the ids and of the text."""
    texts = documents(spark, folder).select("doc_id", "text")
    return piece_tokens.encode_and_decode(texts, tokenizer("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates(documents(spark, folder), width=2, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.top_inner_products(spark.read.parquet(table_path(folder, "embeddings")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those beyond a context of 2048."""
    text = F.coalesce("text", F.lit(""))
    counted = documents(spark, folder).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document has too; the digest is of the text left."""
    kept = drop_repeated_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Drop passages of 50 words or more that an earlier document has too; the digest is of the words left."""
    kept = drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents by how much more likely they are among good texts than among all."""
    return quality.resample(documents(spark, folder), labels(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a classifier learnt from the labels not held out."""
    return toxicity.score_toxicity(documents(spark, folder), labels(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to 150% of the corpus by their weights and report what each document contributes."""
    return mixing.mixture_report(mixing.mix(documents(spark, folder)))


def exact_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Find for each document the equal one that stays."""
    return exact_duplicates(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = benchmark_overlap(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
