"""Grouping words that differ by one letter under the form that is written most.

The vocabulary is an acceptor, a graph whose paths spell the words.  Composing it with a transducer that makes one edit,
and with the acceptor again, accepts exactly the pairs of words one edit apart.

No task sees the whole vocabulary.  Of two words one edit apart either the first halves or the last halves are equal, so
words meet under each of their halves: the half names the state from which the acceptor is read, forwards or, for last
halves, backwards.  Each such part of the vocabulary is minimised and composed for itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize, release

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Words in a task on average, and under one half at most; where there are more, they meet under three quarters instead.
PART_WORDS = 20_000


class Acceptor:
    """The smallest acyclic acceptor of some words: states with equal continuations are one."""

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[tuple[tuple[str, int], ...]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        open_: list[tuple[list[tuple[str, int]], bool]] = [([], False)]  # the states of the latest word, not yet numbered
        latest = ""
        for word in sorted(set(words)):
            common = next((i for i, (a, b) in enumerate(zip(latest, word)) if a != b), min(len(latest), len(word)))
            self._close(open_, latest, common)
            open_ += [([], False) for _ in word[common:]]
            open_[-1] = (open_[-1][0], True)
            latest = word
        self._close(open_, latest, 0)
        self.start = self._number(*open_[0])
        self._shared: dict[tuple[int, int], list[str]] = {}

    def _number(self, arcs: list[tuple[str, int]], final: bool) -> int:
        key = (tuple(arcs), final)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(key[0])
            self.final.append(final)
        return self._known[key]

    def _close(self, open_: list, latest: str, keep: int) -> None:
        while len(open_) > keep + 1:
            state = self._number(*open_.pop())
            open_[-1][0].append((latest[len(open_) - 1], state))

    def shared(self, one: int, other: int) -> list[str]:
        """All strings that lead from both states to an end: what follows an edit."""
        if (one, other) not in self._shared:
            found, open_ = [], [("", one, other)]
            while open_:
                path, one_, other_ = open_.pop()
                if self.final[one_] and self.final[other_]:
                    found.append(path)
                arcs = dict(self.arcs[other_])
                open_ += [(path + letter, after, arcs[letter]) for letter, after in self.arcs[one_] if letter in arcs]
            self._shared[one, other] = found
        return self._shared[one, other]

    def one_edit_apart(self) -> set[tuple[str, str]]:
        """All pairs of words of which one becomes the other by one replaced, or one inserted, letter."""
        found: set[tuple[str, str]] = set()
        edits: dict[int, list[tuple[str, str]]] = {}
        paths = [("", self.start)]
        while paths:
            path, state = paths.pop()
            if state not in edits:
                arcs = self.arcs[state]
                edits[state] = [
                    (a + rest, b + rest)
                    for i, (a, one) in enumerate(arcs) for b, other in arcs[:i] for rest in self.shared(one, other)
                ] + [(rest, a + rest) for a, after in arcs for rest in self.shared(state, after)]
            found.update((path + one, path + other) for one, other in edits[state])
            paths += [(path + letter, after) for letter, after in self.arcs[state]]
        return found


def _count(shortest: int):
    # a run shorter than that is no word, and a longer one is taken whole
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # as bytes, lower() changes A-Z alone
                counts.update(runs((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return count


def word_counts(documents: DataFrame, shortest: int = 1, least: int = 1) -> DataFrame:
    """``word`` and ``n`` of all words with ``shortest`` letters and ``least`` occurrences or more.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z lower-cased.  Null texts have none.
    """
    counts = documents.select(F.col("text").alias("text")).mapInArrow(_count(shortest), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _pairs(bucket: pa.Table) -> pa.Table:
    """The pairs within each part of the vocabulary that the bucket has."""
    counts, parts = {}, {}
    for part, backwards, word, n in zip(*(bucket[name].to_pylist() for name in ("part", "backwards", "word", "n"))):
        counts[word] = n
        parts.setdefault((part, backwards), []).append(word)
    pairs = set()
    for (_, backwards), words in parts.items():
        if backwards:
            pairs.update((a[::-1], b[::-1]) for a, b in Acceptor([w[::-1] for w in words]).one_edit_apart())
        else:
            pairs |= Acceptor(words).one_edit_apart()
    both = pairs | {(b, a) for a, b in pairs}
    return pa.table({
        "word": pa.array([a for a, _ in both], pa.string()), "near": pa.array([b for _, b in both], pa.string()),
        "near_n": pa.array([counts[b] for _, b in both], pa.int64()),
    })


def near_words(counts: DataFrame) -> DataFrame:
    """Every two words one inserted, deleted or replaced letter apart, both ways: ``word``, ``near`` and ``near_n``.

    ``counts`` has each ``word`` once, with its ``n``.
    """
    # words of n and n + 1 letters meet in class n, under the first n / 2 letters and under the others' last ones
    classes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("class")
    sides = lambda name: F.explode(F.array(F.lit(False), F.lit(True))).alias(name)
    halves = (
        counts.select("word", "n", classes).select("*", sides("backwards"))
        .withColumn("known", F.expr("if(backwards, class - class div 2, class div 2)"))
        .withColumn("half", F.expr("if(backwards, right(word, known), left(word, known))"))
    )
    key = ["class", "backwards", "half"]
    sizes = halves.groupBy(key).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = materialize(halves.join(sizes, key), "word-parts")
    # words that share a half share the first or the last half of what is left, too
    quarter = F.expr("if(last, (class - known) - (class - known) div 2, (class - known) div 2)")
    rest = F.expr("if(backwards, left(word, length(word) - known), substring(word, known + 1))")
    split = (
        parts.filter(F.col("size") > PART_WORDS).select("*", sides("last")).withColumn("rest", rest).withColumn("quarter", quarter)
        .withColumn("more", F.expr("concat(last, ' ', if(last, right(rest, quarter), left(rest, quarter)))"))
    )
    whole = parts.filter(F.col("size") <= PART_WORDS).withColumn("more", F.lit(""))
    buckets = parts.count() // PART_WORDS + 1
    part = F.concat_ws(" ", *key, "more").alias("part")
    columns = [F.expr(f"pmod(xxhash64(class, half, more), {buckets})").alias("bucket"), part, "backwards", "word", "n"]
    # a number of partitions given here stands, while others are merged by the size of their rows, not by the work on them
    pairs = whole.select(columns).union(split.select(columns)).repartition(buckets, "bucket").groupBy("bucket")
    return pairs.applyInArrow(_pairs, "word string, near string, near_n long").distinct()


def spelling_variants(documents: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Each word with the form that it is probably a misspelling or variant of.

    Takes words of ``shortest`` (2 or more) letters and ``least`` occurrences or more, as ``word_counts`` does.  Returns
    ``word``, ``n``, ``n_near`` (words one edit apart), ``form``, ``form_n`` and ``root``.  ``form`` is the most frequent
    word one edit apart, the first in code point order among equals, if it has ``times`` (2 or more) times the word's
    occurrences; else it is null.  ``root`` follows forms to the last one and is the word itself without a form.
    Repeated rows count each time.  Columns other than ``text`` are ignored.
    """
    counts = materialize(word_counts(documents, shortest, least), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= times * F.col("n")
    words = materialize(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n"),
        ),
        "words",
    )
    release(counts)
    # every step doubles the way that a root has followed; forms grow by a factor, so the ways are short
    roots = materialize(words.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.filter("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(
            roots.join(onward, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        release(roots)
        roots = stepped
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
