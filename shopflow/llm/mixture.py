"""Mixing the sources of a corpus to target weights.

Each source's documents are dealt at random into blocks.  A source gives whole passes over its blocks and, for what is
left of its target, some of its blocks and part of one more.  The blocks drawn from each source are its quota.  A tree of
splits deals the quotas to output shards: at every node a multivariate hypergeometric draw decides how many blocks of
each source go left, so shards get the exact quotas in total and differ only as much as chance has it.  Each shard then
takes its own blocks, which no other shard has, and shuffles them locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words
from shopflow.session import materialize

#: Words in a block on average, unless that would make more than ``MAX_BLOCKS`` blocks.
BLOCK_WORDS, MAX_BLOCKS = 100_000, 50_000


class Mixture(NamedTuple):
    """``documents``: ``doc_id``, ``source``, ``size`` in words, ``source_size`` and ``target`` of the source.

    ``drawn``: ``doc_id``, ``size``, ``pass`` (0 for the first copy, 1 for the second) and output ``shard``.
    """

    documents: DataFrame
    drawn: DataFrame


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares ``total`` by weight; what a source would get beyond ``most`` times its size goes to the others."""
    limits, out = sizes * most, np.zeros(len(sizes))
    open_ = limits > 0
    left = min(total, limits.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share >= limits)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = limits[over]
        left -= limits[over].sum()
        open_ &= ~over
    return out


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deals each source's blocks to shards: one row for each shard, with equal sums as far as they divide."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, random), split_quotas(quotas - taken, shards - left, random)])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in words.chunks(batch.column("text")):
            ids, sources = (batch.column(k).slice(start, len(texts)) for k in ("doc_id", "source"))
            yield pa.RecordBatch.from_arrays([ids, sources, pa.array(words.word_counts(texts))], ["doc_id", "source", "size"])


def _fill(block: pa.Table) -> pa.Table:
    """Of a block in random order, the documents that still fit into what is left of the target."""
    block = block.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    left, chosen = block["rest"][0].as_py(), []
    for size in block["size"].to_pylist():
        chosen.append(size <= left)
        left -= size * chosen[-1]
    return block.filter(pa.array(chosen)).select(["doc_id", "size", "pass", "shard"])


def mix(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
    shards: int = 64, seed: int = 0,
) -> Mixture:
    """Mixes all sources to ``total`` times the words of the corpus.

    Sources in code point order, null last, have ``weights`` in turn; none is taken more than ``most`` (2 at most) times
    in full.  A document's size is its number of words, 0 for null and empty texts.  Whole documents are taken, so a
    source misses its target by less than its smallest document left out.  The same rows and ``seed`` give the same
    mixture.  Repeated rows count each time.  The driver holds a row for each source and each block.
    """
    spark = documents.sparkSession
    sized = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
        .mapInArrow(_sizes, "doc_id long, source string, size long"),
        "sizes",
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = np.array([row["size"] for row in found], float)
    wanted = targets(sizes, np.resize(np.array(weights, float), len(found)), total * sizes.sum(), most)
    block_words = max(BLOCK_WORDS, sizes.sum() / MAX_BLOCKS)
    # local tables have a known size, by which Spark decides whether to broadcast them
    sources = spark.createDataFrame(
        pa.table({
            "name": pa.array([row["source"] for row in found], pa.string()),
            "number": np.arange(len(found), dtype=np.int32),
            "source_size": sizes.astype(np.int64),
            "target": wanted,
            "blocks": (sizes // block_words).astype(np.int64) + 1,
        })
    )
    place = F.xxhash64("doc_id", F.lit(seed))
    known = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("place", place).withColumn("block", F.expr("pmod(place, blocks)"))
    )

    blocks: list[list[tuple[int, int]]] = [[] for _ in found]
    for number, block, size in known.groupBy("number", "block").agg(F.sum("size")).collect():
        blocks[number].append((block, size))
    random = np.random.default_rng(seed)
    draws: list[list[tuple]] = [[] for _ in found]  # of each source: block, pass, words of it to take if not all
    for number, own in enumerate(blocks):
        own.sort()
        rest = wanted[number]
        for turn in range(2):
            for k in random.permutation(len(own)).tolist():
                block, size = own[k]
                if rest <= 0:
                    break
                draws[number].append((block, turn, None if size <= rest else float(rest)))
                rest -= size
    quotas = np.array([len(own) for own in draws], np.int64)
    drawn_blocks = []
    if len(found):
        dealt = split_quotas(quotas, shards, random)
        for number, own in enumerate(draws):
            shard_of = np.repeat(np.arange(shards), dealt[:, number])[random.permutation(len(own))]
            drawn_blocks += [(number, *draw, shard) for draw, shard in zip(own, shard_of.tolist())]
    types = {"number": pa.int32(), "block": pa.int64(), "pass": pa.int32(), "rest": pa.float64(), "shard": pa.int32()}
    columns = list(zip(*drawn_blocks)) or [[]] * len(types)
    plan = spark.createDataFrame(pa.table({k: pa.array(c, t) for (k, t), c in zip(types.items(), columns)}))
    taken = known.select("number", "block", "place", "doc_id", "size").join(plan, ["number", "block"])
    columns = ["doc_id", "size", "pass", "shard"]
    partly = taken.filter("rest is not null").groupBy("number").applyInArrow(_fill, "doc_id long, size long, pass int, shard int")
    return Mixture(
        known.select("doc_id", "source", "size", "source_size", "target"),
        taken.filter("rest is null").select(columns).union(partly),
    )


def mixture_report(mixture: Mixture) -> DataFrame:
    """Each document with the words that the mixture takes of it, repeats counted, and the ``shards`` that they go to."""
    taken = mixture.drawn.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")
    )
    return mixture.documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` as often as their mixture takes them, each shard in a random order.

    Rows are told apart by their content, so those without a ``doc_id`` or with a repeated one are taken like all others.
    """
    key = F.xxhash64("doc_id", F.isnull("source"), "source", "text")
    mixture = mix(documents.select(key.alias("doc_id"), "source", "text"), seed=seed)
    # identical rows share a key, and each of them is to come once in a pass
    drawn = mixture.drawn.select(F.col("doc_id").alias("key"), "pass", "shard").distinct()
    # each row travels as one value, so that its columns may have any names
    rows = documents.select(key.alias("key"), F.struct(*documents.columns).alias("row"))
    order = F.xxhash64("key", "pass", F.lit(seed + 1))
    return rows.join(drawn, "key").repartition("shard").sortWithinPartitions("shard", order).select("row.*")
