"""Choosing good texts by importance resampling.

Two generative models of hashed words and word pairs are counted: one of texts known to be good, one of all texts.  A
text's importance is the ratio of its likelihoods under the two.  Adding Gumbel noise to the logarithm and taking the
largest draws texts without replacement, each with a chance in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm import words
from shopflow.session import materialize

#: Words and word pairs are told apart by their hash's remainder by this number.
BUCKETS = 10_000
#: Parts of the range of scores that are counted to find where the drawn ones begin.
BINS = 20_000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the text of each."""
    found = words.words_of(texts, fold_case=True)
    owner = found.owners()
    paired = owner[1:] == owner[:-1]
    pairs = words.scramble(found.codes[:-1] * np.uint64(3) + found.codes[1:])[paired]
    buckets = np.r_[found.codes, pairs] % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.r_[owner, owner[:-1][paired]]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = np.asarray(batch.column("good").to_numpy(zero_copy_only=False), bool)
        for start, texts in words.chunks(batch.column("text")):
            buckets, owner = _grams(texts)
            counts[0] += np.bincount(buckets[good[start + owner]], minlength=BUCKETS)
            counts[1] += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], ["bucket", "good", "all"])


def log_ratios(documents: DataFrame, labels: DataFrame, max_good: int = 20_000) -> np.ndarray:
    """For each bucket the logarithm of its share in good texts over its share in all texts.

    Good texts are at most ``max_good`` of those labelled so, by the hash of their id; all texts are counted.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_good).withColumn("good", F.lit(True))
    # the limit above bounds what is broadcast
    marked = documents.join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = (
        marked.mapInArrow(_tally, "bucket long, good long, all long")
        .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("all").alias("all")).toPandas()
    )
    out = np.zeros((2, BUCKETS))
    out[:, counts["bucket"]] = counts[["good", "all"]].to_numpy().T
    shares = (out + 1) / (out + 1).sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1]) if out[0].any() else np.zeros(BUCKETS)


def importance(text: Column, ratios: np.ndarray) -> Column:
    """The logarithm of the importance of ``text`` (double); 0 without words."""

    def weights(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, part in words.chunks(texts):
            buckets, owner = _grams(part)
            out.append(np.bincount(owner, ratios[buckets], len(part)))
        return pa.array(np.concatenate(out))

    weights.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(weights, "double")(text)


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, max_good: int = 20_000) -> DataFrame:
    """Draws ``share`` of the documents by importance; by default the share of good ones among the labels.

    Returns ``doc_id``, ``log_importance``, ``draw`` (the same with Gumbel noise, which depends on ``doc_id`` only) and
    ``kept``.  ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Null and empty texts have importance 1.  Repeated rows
    are drawn each for itself, ties by the smaller ``doc_id``.  Without labels every document is kept.
    ``max_good`` bounds the labelled texts that the model of good ones is counted on.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    if share is None:
        share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        share = 1.0 if share is None else share
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = materialize(
        documents.select("doc_id", importance(F.col("text"), log_ratios(documents, labels, max_good)).alias("log_importance"))
        .withColumn("draw", F.col("log_importance") - F.log(-F.log(uniform))),
        "importance",
    )
    # bins are narrow near zero, where most scores lie
    bin_number = F.floor((F.col("draw") / (F.abs("draw") + 100) + 1) * (BINS / 2)).alias("bin")
    counts = sorted(scored.groupBy(bin_number).count().collect(), reverse=True)
    wanted, edge = round(share * sum(n for _, n in counts)), -1
    for number, n in counts:
        if wanted < n:
            edge = number
            break
        wanted -= n
    binned = scored.withColumn("bin", bin_number)
    at_edge = Window.partitionBy("bin").orderBy(F.desc("draw"), "doc_id")
    return (
        binned.filter(F.col("bin") != edge).withColumn("kept", F.col("bin") > edge)
        .union(binned.filter(F.col("bin") == edge).withColumn("kept", F.row_number().over(at_edge) <= wanted))
        .drop("bin")
    )
