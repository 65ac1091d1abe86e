"""Removal of passages that repeat across documents.

A window of 50 words is repeated if a document with a smaller id holds the same 50 words in a row.  Comparing all windows
would cost many times the corpus, so each window is filed under an anchor, the smallest hash among its short word runs;
equal windows have equal anchors.  Neighbouring windows of one anchor make a piece.  Pieces whose anchor occurs in one
document only are settled, and so are pieces that equal one of an earlier document.

What is left are pieces that may agree in part.  They are dealt by anchor to reference shards of bounded size.  Each
shard reads its pieces in document order against a suffix automaton of all earlier ones: where the longest match ending
at a word has 50 words or more, the whole match is a repeated span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words
from shopflow.session import materialize, release

#: Words of a run whose hash can be an anchor.
ANCHOR_WORDS = 10
#: Pieces in a reference shard on average, and of one anchor at most; an anchor with more is settled window by window.
SHARD_PIECES, ANCHOR_PIECES = 4000, 4000
_KEY = ["anchor", "windows", "content"]
_CODES = pa.schema({
    "doc_id": pa.int64(), "anchor": pa.int64(), "windows": pa.int32(), "content": pa.int64(), "common": pa.bool_(),
    "codes": pa.list_(pa.int64()),
})
_SPANS = pa.schema({
    "anchor": pa.int64(), "windows": pa.int32(), "content": pa.int64(), "begin": pa.int32(), "end": pa.int32(),
})


def _spans(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of the ``length`` words from each word on, for all but the last ones."""
    powers, inverses = words.power_tables(len(codes) + 1)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)])]
    starts = len(codes) - length + 1
    return words.scramble((sums[length:] - sums[:starts]) * inverses[:starts])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima in both directions within blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _pieces(window: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for start, texts in words.chunks(batch.column("text")):
                found = words.words_of(texts)
                if len(found.codes) < window:
                    continue
                anchors = _smallest(_spans(found.codes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)
                owner = found.owners()[: len(anchors)]
                at = np.flatnonzero(np.arange(len(anchors)) + window <= found.first[1:][owner])
                if not len(at):
                    continue
                new = np.r_[True, (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]])]
                begin = at[new]
                count = np.diff(np.r_[np.flatnonzero(new), len(at)])
                powers, inverses = words.power_tables(len(found.codes) + 1)
                sums = np.r_[np.zeros(1, np.uint64), np.cumsum(found.codes * powers[: len(found.codes)])]
                content = words.scramble((sums[begin + count + window - 1] - sums[begin]) * inverses[begin])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, len(texts)).take(pa.array(owner[begin])),
                        pa.array((begin - found.first[owner[begin]]).astype(np.int32)),
                        pa.array(anchors[begin].view(np.int64)),
                        pa.array(count.astype(np.int32)),
                        pa.array(content.view(np.int64)),
                    ],
                    ["doc_id", "start", *_KEY],
                )

    return pieces


def _codes(window: int):
    """The word codes of wanted pieces; for pieces of common anchors the codes of their windows."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted").to_pylist()
            for start, texts in words.chunks(batch.column("text")):
                found = words.words_of(texts)
                rows = []
                for i, doc_id in enumerate(batch.column("doc_id").slice(start, len(texts)).to_pylist()):
                    own = found.codes[found.first[i] : found.first[i + 1]]
                    for piece in wanted[start + i]:
                        part = own[piece["start"] : piece["start"] + piece["windows"] + window - 1]
                        part = _spans(part, window) if piece["common"] else part
                        rows.append({**piece, "doc_id": doc_id, "codes": part.view(np.int64)})
                if rows:
                    yield pa.RecordBatch.from_pydict({k: [r[k] for r in rows] for k in _CODES.names}, schema=_CODES)

    return codes


class SuffixAutomaton:
    """All runs of words of the sequences added so far."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def _state(self, length: int, following: dict[int, int], suffix: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.suffix.append(suffix)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs that ``word`` makes of those in ``state``."""
        target = self.following[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        exact = self._state(self.length[state] + 1, dict(self.following[target]), self.suffix[target])
        self.suffix[target] = exact
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = exact
            state = self.suffix[state]
        return exact

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            if word in self.following[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            while last >= 0 and word not in self.following[last]:
                self.following[last][word] = new
                last = self.suffix[last]
            if last >= 0:
                self.suffix[new] = self._split(last, word)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each word, how many words up to it make the longest run that was added."""
        state = length = 0
        out = []
        for word in sequence:
            while state and word not in self.following[state]:
                state = self.suffix[state]
                length = self.length[state]
            if word in self.following[state]:
                state = self.following[state][word]
                length += 1
            else:
                length = 0
            out.append(length)
        return out


def _match(window: int):
    def match(shard: pa.Table) -> pa.Table:
        earlier = SuffixAutomaton()
        spans = []
        for _, pieces in groupby(shard.sort_by("doc_id").to_pylist(), lambda row: row["doc_id"]):
            new = []
            for piece in pieces:
                lengths = earlier.matches(piece["codes"])
                ends = [i for i, length in enumerate(lengths) if length >= window]
                spans += [{**piece, "begin": i + 1 - lengths[i], "end": i + 1} for i in ends]
                if len(ends) < piece["windows"]:
                    new.append(piece["codes"])
            for codes in new:
                earlier.add(codes)
        return pa.Table.from_pydict({k: [s[k] for s in spans] for k in _SPANS.names}, schema=_SPANS)

    return match


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            found = (text or "").encode().split()
            counts.append(len(found))
            if spans:
                stay = np.ones(len(found), bool)
                for span in spans:
                    stay[span["begin"] : span["end"]] = False
                found = [found[i] for i in np.flatnonzero(stay).tolist()]
            removed.append(counts[-1] - len(found))
            kept.append(b" ".join(found).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def drop_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id has too.

    Words are runs of characters other than ASCII white space, compared as they are.  Every word goes that is covered by
    a window of ``window`` words (more than ``ANCHOR_WORDS``) found in a smaller ``doc_id``; windows are judged on the
    texts as given.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one
    space.  Null, empty and short texts lose nothing.  Rows with a null ``doc_id`` stay whole and count for no other.  A
    repeated ``doc_id`` stands for one document and must repeat its text.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    named = documents.filter("doc_id is not null")
    pieces = materialize(
        named.mapInArrow(_pieces(window), "doc_id long, start int, anchor long, windows int, content long"), "pieces"
    )
    ranges = pieces.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = materialize(pieces.join(ranges.filter("low < high").select("anchor"), "anchor"), "shared-pieces")
    release(pieces)
    firsts = materialize(
        shared.groupBy(_KEY).agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select(*_KEY, F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("start")),
        "first-pieces",
    )
    variants = firsts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("pieces"), F.min("first_id").alias("low"), F.max("first_id").alias("high")
    )
    common = (F.col("pieces") > ANCHOR_PIECES).alias("common")
    wanted = (
        firsts.join(variants.filter("low < high"), "anchor")
        .groupBy(F.col("first_id").alias("doc_id"))
        .agg(F.collect_list(F.struct(*_KEY, "start", common)).alias("wanted"))
    )
    codes = materialize(
        named.join(wanted, "doc_id").mapInArrow(
            _codes(window), "doc_id long, anchor long, windows int, content long, common boolean, codes array<long>"
        ),
        "piece-codes",
    )
    shards = codes.count() // SHARD_PIECES + 1
    partly = (
        codes.filter("not common").withColumn("shard", F.expr(f"pmod(xxhash64(anchor), {shards})"))
        .groupBy("shard").applyInArrow(_match(window), "anchor long, windows int, content long, begin int, end int")
    )
    single = codes.filter("common").select("doc_id", *_KEY, F.posexplode("codes").alias("begin", "code"))
    holders = single.groupBy("code").agg(F.min("doc_id").alias("holder"))
    windowed = single.join(holders, "code").filter("holder < doc_id").select(
        *_KEY, "begin", (F.col("begin") + window).alias("end")
    )
    inside = materialize(partly.union(windowed), "piece-spans")

    own = shared.join(firsts.drop("start"), _KEY)
    copied = own.filter("first_id < doc_id").select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    partial = own.filter("first_id = doc_id").join(inside, _KEY).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end")
    )
    spans = copied.union(partial).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return documents.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )
