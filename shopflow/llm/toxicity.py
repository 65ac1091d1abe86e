"""Scoring texts for toxicity with a classifier learnt from confirmed toxic and unlabelled texts.

Toxic texts that nobody has labelled are many, so unlabelled texts are not taken as clean.  Non-negative
positive-unlabelled learning estimates the risk on clean texts as the risk on unlabelled ones less the share that toxic
ones have in it, and never lets that estimate fall below zero.  The share is the class prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words

#: Words are told apart by this many bits of their codes.
BITS = 18
#: A word gets a weight if its shares of confirmed toxic and of unlabelled texts differ by so many standard errors.
LEAST_DEVIATION = 5.0
EPOCHS, BATCHES, STEP, DECAY = 60, 20, 0.05, 1e-3


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of all texts as numbers below 2**BITS; text i has those from ``first[i]``."""
    found = words.words_of(texts, fold_case=True, bare=True)
    numbers = (found.codes >> np.uint64(64 - BITS)).astype(np.int64)
    both = np.unique(found.owners() << BITS | numbers)
    return both & (1 << BITS) - 1, np.searchsorted(both >> BITS, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(values)]
    return total[first[1:]] - total[first[:-1]]


def _telling(numbers: np.ndarray, first: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Which words are much more or less frequent among the positive texts."""
    toxic = np.repeat(positive, np.diff(first))
    n, m = positive.sum(), (~positive).sum()
    among, beside = (np.bincount(numbers[x], minlength=1 << BITS) for x in (toxic, ~toxic))
    share = (among + beside + 1) / (n + m + 2)
    return np.abs(among / n - beside / m) >= LEAST_DEVIATION * np.sqrt(share * (1 - share) * (1 / n + 1 / m))


def fit(numbers: np.ndarray, first: np.ndarray, positive: np.ndarray, prior: float) -> Model:
    """A logistic classifier from texts that are ``positive`` or unlabelled, by the non-negative risk estimator."""
    if not positive.any() or positive.all():
        return Model(np.zeros(1 << BITS), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    keep = _telling(numbers, first, positive)[numbers]
    first = np.r_[0, np.cumsum(keep)][first]
    numbers = numbers[keep]
    lengths = np.diff(first)
    random = np.random.default_rng(0)
    # one more weight is the bias
    weights, mean, square = (np.zeros((1 << BITS) + 1) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    step = 0
    for _ in range(EPOCHS):
        shares = [np.array_split(random.permutation(np.flatnonzero(x)), BATCHES) for x in (positive, ~positive)]
        for marked, unlabelled in zip(*shares):
            if not len(marked) or not len(unlabelled):
                continue
            step += 1
            rows = np.r_[marked, unlabelled]
            counts = lengths[rows]
            begin = np.cumsum(counts) - counts
            chosen = numbers[np.repeat(first[rows] - begin, counts) + np.arange(counts.sum())]
            z = _sums(weights[chosen], np.r_[0, np.cumsum(counts)]) + weights[-1]
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            n = len(marked)
            as_clean = np.logaddexp(0, z)
            clean_risk = as_clean[n:].mean() - prior * as_clean[:n].mean()
            slope = np.r_[-prior * p[:n] / n, p[n:] / len(unlabelled)]
            if clean_risk < 0:
                slope = -slope
            else:
                slope[:n] -= prior * (1 - p[:n]) / n
            gradient = np.bincount(chosen, np.repeat(slope, counts), len(weights)) + DECAY * weights / BATCHES
            gradient[-1] = slope.sum()
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(weights[:-1].astype(np.float32), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: the checksum of its id is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in words.chunks(batch.column("text")):
            numbers, first = features(texts)
            lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(numbers.astype(np.int32)))
            ids, positive = (batch.column(k).slice(start, len(texts)) for k in ("doc_id", "positive"))
            yield pa.RecordBatch.from_arrays([ids, positive, lists], ["doc_id", "positive", "numbers"])


def train(documents: DataFrame, labels: DataFrame, max_positive: int = 10_000, max_unlabelled: int = 20_000) -> Model:
    """Learn from the labels that are not held out.

    The model has a fixed number of weights, which a bounded sample settles: at most ``max_positive`` texts labelled toxic
    and ``max_unlabelled`` of all texts that are not held out, both by the hash of their id.  The prior is the share of toxic ones among all labels not held out.
    """
    learnt = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior = learnt.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    by_hash = F.xxhash64("doc_id")
    positive = learnt.filter("toxic = 1").select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(max_positive)
    others = documents.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    others = others.orderBy(by_hash, "doc_id").limit(max_unlabelled)
    chosen = positive.withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))
    # the limits above bound what is broadcast
    sample = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(_samples, "doc_id long, positive boolean, numbers array<int>")
        .toArrow().sort_by([("doc_id", "ascending"), ("positive", "ascending")]).combine_chunks()
    )
    lengths = np.asarray(sample["numbers"].combine_chunks().value_lengths(), np.int64)
    numbers = np.asarray(sample["numbers"].combine_chunks().flatten(), np.int64)
    return fit(numbers, np.r_[0, np.cumsum(lengths)], np.asarray(sample["positive"], bool), min(prior, 0.999))


def score(text: Column, model: Model) -> Column:
    """The probability (double) that ``text`` is toxic; null and empty texts get that of a text without words."""

    def scores(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in words.chunks(texts):
            numbers, first = features(part)
            out.append(_sums(model.weights[numbers].astype(float), first) + model.bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*out, np.zeros(0)]), -30, 30))))

    scores.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scores, "double")(text)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, max_positive: int = 10_000, max_unlabelled: int = 20_000
) -> DataFrame:
    """Each document's toxicity: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out, and labels without a
    document are no harm.  Without any toxic label all texts score the same.  Repeated rows are scored each time.
    ``max_positive`` and ``max_unlabelled`` bound the texts that the classifier is fitted on; every text is scored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    model = train(documents, labels, max_positive, max_unlabelled)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
