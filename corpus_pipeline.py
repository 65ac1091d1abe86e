"""From raw documents to training tokens.

Toxic documents go, then copies, then near copies; what is left is mixed to the sources' target weights and tokenised.
Each stage reads what its predecessor wrote, so a run that stops can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import mixture, piece_tokens, toxicity
from shopflow.llm.case import lower_ascii
from shopflow.llm.exact_duplicates import exact_duplicates
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.queries import documents, labels, tokenizer
from shopflow.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole as ``row``, its ``text``, and a number of its own as ``doc_id``.

    Stored, so that a row keeps its number.  Thus rows without an id, or with another's, are told apart, and no column of
    the user's can clash with those of an operator.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return materialize(numbered, "numbered").withColumn("text", F.col("row.text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic.

    Null and empty texts score as texts without words; repeated rows score alike.  Without toxic labels none go.
    """
    model = toxicity.train(docs, labels(spark, sf_dir))
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with equal texts; null and empty texts are equal."""
    kept = materialize(
        exact_duplicates(docs).filter("kept").groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("times")), "copies"
    )
    # each row travels as one value, so that its columns may have any names
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
        F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("digest"),
    )
    staying = rows.join(kept, (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("doc_id")))
    if kept.filter("times > 1").limit(1).count():  # rows that repeat an id and its text, too
        staying = staying.filter("times = 1").union(staying.filter("times > 1").dropDuplicates(["digest"]))
    return staying.select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates; texts without words stay."""
    rows = _numbered(docs)
    kept = near_duplicates(rows.select("doc_id", "text")).filter("kept").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows as often as the mixture takes them, shuffled; texts without words count as size 0."""
    return mixture.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their number and the text that they decode to; none for a null text."""
    encoded = piece_tokens.encode_and_decode(docs.select("doc_id", "source", "text"), tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
