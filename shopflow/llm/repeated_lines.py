"""Removal of lines that repeat across documents.

Lines are range-partitioned by the hash of their key and sorted by document and position behind it, so that the first
document with a line is met first and all later ones are marked.  A line that very many documents share is dealt over
many ranges by document; the first of each range then meet once more.  What comes back is a bitmap for each document,
not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.case import lower_ascii
from shopflow.session import default_parallelism, materialize

#: Characters that do not count at either end of a line.
SPACES = " \t\n\x0b\f\r"
#: Lines in each number of a bitmap.
BLOCK = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _first_documents(lines: DataFrame, *key: str) -> DataFrame:
    """Adds ``first_id``, the smallest document among the lines of equal ``key``."""
    in_order = Window.partitionBy(*key).orderBy("doc_id", "position")
    ranged = lines.repartitionByRange(default_parallelism(lines.sparkSession), *key)
    return ranged.withColumn("first_id", F.first("doc_id").over(in_order))


def keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """``doc_id`` and ``keep`` for each document that loses lines.

    ``keep`` maps a block of 64 lines to a number whose bit i says whether line i of the block stays; blocks that stay
    whole are left out.  A line's key is the line without white space at its ends and with A-Z lower-cased.  A key of at
    least ``min_length`` characters stays only in the smallest ``doc_id`` that has it.
    """
    line = lower_ascii(F.btrim("line", F.lit(SPACES)))
    slices = default_parallelism(documents.sparkSession)
    keys = materialize(
        documents.filter("doc_id is not null")
        .select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "position", line.alias("line"))
        .filter(F.length("line") >= min_length)
        .select(
            "doc_id", "position", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"),
        ),
        "line-keys",
    )
    marked = materialize(_first_documents(keys, "hash", "check", "slice"), "marked-lines")
    firsts = marked.filter("first_id = doc_id").drop("first_id")
    repeated = marked.filter("first_id < doc_id").union(
        _first_documents(firsts, "hash", "check").filter("first_id < doc_id").select(marked.columns)
    )
    dropped = F.bit_or(F.expr(f"shiftleft(1L, position % {BLOCK})"))
    return (
        repeated.groupBy("doc_id", F.expr(f"position div {BLOCK}").alias("block"))
        .agg(F.bitwise_not(dropped).alias("bits"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))
    )


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Each document without the lines that a document with a smaller id has too.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.  A null or empty text is one empty line, and a
    document may lose all its lines and end up empty.  Rows with a null ``doc_id`` stay whole and do not count as
    holders of a line.  A repeated ``doc_id`` stands for one document and must repeat its text.  Other columns are
    ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    blocks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.expr(f"(size(lines) - 1) div {BLOCK}")),
        lambda block: F.filter(
            F.slice("lines", (block * BLOCK + 1).cast("int"), F.lit(BLOCK)),
            lambda line, i: F.getbit(F.coalesce(F.try_element_at("keep", block), F.lit(-1).cast("long")), i) == 1,
        ),
    )
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.flatten(blocks))
    return (
        documents.join(keep_bitmaps(documents, min_length), "doc_id", "left")
        .select("doc_id", "keep", _lines(F.col("text")).alias("lines"))
        .select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
        .select(
            "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )
