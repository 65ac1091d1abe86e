"""Finding texts of a benchmark inside documents.

A benchmark item is cut into windows of consecutive words.  Each window is a set of shingles, and a document can hold the
window only if it has all of them, so it is enough to look for the rarest one.

One pass over the documents keeps the stretches whose shingles all occur in the benchmark, as far as a bitmap of fixed
size can tell; equal stretches are then one passage, however many documents have it.  Passages meet windows on each
window's rarest shingle.  A pair is dropped if the window would begin before the passage or end after it, and the words
of the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words
from shopflow.session import materialize

#: Words of a shingle; windows with fewer are one shingle.
SHINGLE = 5
#: Bits of the map of known shingles, which every task holds.  With more shingles than a hundredth of that it lets more
#: stretches through that no window is in, and the result is the same.
BITS = 1 << 26
#: Bits of a row of ``bitmap_construct_agg``.
_ROW_BITS = 32768
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STRETCH = "array<struct<size:int,begin:int,codes:array<long>,shingles:array<long>>>"


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """The code of the ``size`` words from each word on, for all but the last ones."""
    n = max(len(codes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _MIX + codes[k : k + n]
    return words.scramble(out)


def _lists(values: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """For each entry the ``counts`` values from ``begin`` on."""
    ends = np.r_[0, np.cumsum(counts)]
    at = np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[at].view(np.int64)))


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in words.chunks(batch.column("text")):
                found = words.words_of(texts, fold_case=True, bare=True)
                counts, owner = found.counts(), found.owners()
                sizes = np.minimum(counts, length)[owner]
                begin = np.flatnonzero(np.arange(len(owner)) + sizes <= found.first[1:][owner])
                for size in range(1, SHINGLE + 1):
                    at = begin[np.minimum(sizes[begin], SHINGLE) == size]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("item_id").slice(start, len(texts)).take(pa.array(owner[at])),
                                pa.array(np.full(len(at), size, np.int32)),
                                _lists(found.codes, at, sizes[at]),
                                _lists(_shingles(found.codes, size), at, sizes[at] - size + 1),
                            ],
                            ["item_id", "size", "codes", "shingles"],
                        )

    return windows


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A map in which two bits stand for each ``shingle``."""
    bits = F.explode(F.array(F.expr(f"pmod(shingle, {BITS}) + 1"), F.expr(f"pmod(shiftright(shingle, 32), {BITS}) + 1")))
    rows = (
        shingles.select(bits.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = np.zeros((BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row, found in rows.collect():  # at most one for each row of the map
        out[row - 1] = np.frombuffer(found, np.uint8)
    return out.ravel()


def _known(shingles: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Places of the shingles that the map has."""
    at = np.arange(len(shingles))
    for shift in (0, 32):
        bit = (shingles[at] >> np.uint64(shift)) & np.uint64(8 * len(bitmap) - 1)
        at = at[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def _stretches(found: words.Words, size: int, shortest: int, bitmap: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
    """Stretches of at least ``shortest`` words whose shingles are all known, and the text of each."""
    shingles, owner = _shingles(found.codes, size), found.owners()
    at = _known(shingles, bitmap)
    at = at[at + size <= found.first[1:][owner[at]]]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])][: len(at)])
    begin, counts = at[new], np.diff(np.r_[new, len(at)])
    begin, counts = begin[counts > shortest - size], counts[counts > shortest - size]
    return owner[begin], pa.StructArray.from_arrays(
        [
            pa.array(np.full(len(begin), size, np.int32)),
            pa.array((begin - found.first[owner[begin]]).astype(np.int32)),
            _lists(found.codes, begin, counts + size - 1),
            _lists(shingles, begin, counts),
        ],
        ["size", "begin", "codes", "shingles"],
    )


def _scan(shortest: dict[int, int], bitmap: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in words.chunks(batch.column("text")):
                found = words.words_of(texts, fold_case=True, bare=True)
                owners, stretches = zip(*(_stretches(found, size, n, bitmap) for size, n in shortest.items()))
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                edges = pa.array(np.searchsorted(owner[order], np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(found.counts(), pa.int64()),
                        pa.ListArray.from_arrays(edges, pa.concat_arrays(stretches).take(pa.array(order))),
                    ],
                    ["doc_id", "n_words", "stretches"],
                )

    return scan


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document stand in passages that the benchmark has too.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.  A window is
    ``window`` consecutive words of an item; an item with fewer words, but some, is one window.  Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of the items with such windows, as
    strings in order) and ``spans`` (``begin`` and ``end`` of each occurrence in words).

    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts have no words.  Repeated rows of ``documents``, and
    rows without an id, are each judged for themselves; repeated items count once.  Words of an item without an id are
    hit, but no id is listed.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    windows = materialize(
        items.mapInArrow(_windows(window), "item_id string, size int, codes array<long>, shingles array<long>")
        .groupBy("size", "codes", "shingles").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window", F.monotonically_increasing_id()),
        "windows",
    )
    shortest = {row[0]: row[1] for row in windows.groupBy("size").agg(F.min(F.size("codes"))).collect()} or {1: 1}
    bitmap = _bitmap(windows.select(F.explode("shingles").alias("shingle")))
    scanned = materialize(
        documents.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))
        .mapInArrow(
            _scan(shortest, bitmap), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, stretches {_STRETCH}"
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "scanned",
    )
    stretches = scanned.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    passages = materialize(stretches.groupBy("size", "codes", "shingles").agg(F.count(F.lit(1)).alias("copies")), "passages")

    # a window with a shingle that no document has drops out here
    copies = passages.select("size", "copies", F.explode("shingles").alias("shingle"))
    frequency = copies.groupBy("size", "shingle").agg(F.sum("copies").alias("frequency"))
    rarest = (
        windows.select("window", "size", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
        .join(frequency, ["size", "shingle"])
        .groupBy("window", "n").agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("frequency", "shingle", "offset")).alias("rarest"))
        .filter("present = n").select("window", "rarest.shingle", "rarest.offset")
    )
    sought = windows.join(rarest, "window").select("size", "shingle", "offset", "items", F.col("codes").alias("wanted"))
    begin, length = F.col("at") - F.col("offset"), F.size("wanted")
    found = (
        passages.select("size", "codes", F.posexplode("shingles").alias("at", "shingle")).join(sought, ["size", "shingle"])
        .filter((begin >= 0) & (begin + length <= F.size("codes")))
        .filter(F.slice("codes", F.greatest(begin, F.lit(0)) + 1, length) == F.col("wanted"))
        .groupBy("size", "codes")
        .agg(
            F.collect_set(F.struct(begin.alias("begin"), (begin + length).alias("end"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    moved = F.transform("spans", lambda s: F.struct((s["begin"] + F.col("begin")).alias("begin"), (s["end"] + F.col("begin")).alias("end")))
    hits = (
        stretches.select("row", "size", "begin", "codes").join(found, ["size", "codes"])
        .select("row", moved.alias("spans"), "items")
        .groupBy("row")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0 as reach), (a, s) -> "
        "struct(a.n + greatest(s.end - greatest(s.begin, a.reach), 0) as n, greatest(s.end, a.reach) as reach), a -> a.n)"
    )
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<begin:int,end:int>>")).alias("spans"),
    )
