"""Stretches of a text that repeat with a period, as a looping generator or a pasted list leaves them.

The Lyndon word of a position is the longest word starting there that is smaller than all its own suffixes.  Every
periodic run holds its root as the Lyndon word of some position, under one order of the alphabet or its reverse.  The
first phase of Baier's suffix sorting gives these words without sorting the suffixes: positions are grouped by their
first letter, groups are taken from the largest down, and each position before a group's member takes that member's word
to the end of its own.  Roots are then extended to both sides as far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words

#: Words compared one by one, for all roots at once, before longer matches are followed each for itself.
_SINGLE_STEPS = 24
_OWNER = np.uint64(0xA0761D6478BD642F)


def lyndon_roots(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``copies`` of the Lyndon words of all positions, equal neighbours as one entry.

    ``letters`` are numbers from 0 on; -1 stands between sequences, and before the first and after the last.
    """
    order = np.argsort(letters, kind="stable")
    sizes = np.bincount(letters + 1)
    members = [part.tolist() for part in np.split(order, np.cumsum(sizes)[:-1])][1:]
    group = letters.tolist()
    before, after = list(range(-1, len(group) - 1)), list(range(1, len(group) + 1))
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    roots = []
    current = len(members) - 1
    while current >= 0:
        longer: dict[tuple[int, int], list[int]] = {}
        for start in members[current]:
            previous = before[start]
            if group[start] != current or group[previous] == current:
                continue  # it has moved to a larger group, or belongs to the row of copies that an earlier member starts
            following, copies = after[start], 1
            length = following - start
            while group[following] == current:
                following, copies = after[following], copies + 1
            roots.append((start, length, copies))
            after[previous], before[following] = following, previous
            if group[previous] >= 0:
                longer.setdefault((copies, group[previous]), []).append(previous)
        members[current] = []
        # of one group's members, those with more copies appended are larger; all stay below what was appended before
        for copies, smaller in sorted(longer, reverse=True) if len(longer) > 1 else longer:
            new, larger = len(members), above[smaller]
            moved = longer[copies, smaller]
            for position in moved:
                group[position] = new
            members.append(moved)
            below.append(smaller)
            above.append(larger)
            above[smaller] = new
            if larger < len(below):
                below[larger] = new
        current = below[current]
    return roots


def _agreeing(letters: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many letters from ``left`` on equal those from ``right`` on.  No two borders are equal."""
    out = np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    for _ in range(_SINGLE_STEPS):
        open_ = open_[letters[left[open_] + out[open_]] == letters[right[open_] + out[open_]]]
        out[open_] += 1
    for i in open_.tolist():
        a, b, length, step = int(left[i]), int(right[i]), int(out[i]), 64
        while True:
            step = min(2 * step, len(letters) - max(a, b) - length)
            differ = letters[a + length : a + length + step] != letters[b + length : b + length + step]
            if differ.any():
                out[i] = length + int(differ.argmax())
                break
            length += step
    return out


def runs_of(letters: np.ndarray, shortest: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs with two periods and ``shortest`` letters at least, in order."""
    top = letters.max(initial=0)
    flipped = np.where(letters < 0, -1, top - letters)
    roots = np.array(lyndon_roots(letters) + lyndon_roots(flipped), np.int64).reshape(-1, 3)
    start, period, copies = roots.T
    distinct = np.where(letters < 0, -1 - np.arange(len(letters)), letters)
    last = start + (copies - 1) * period
    end = last + period + _agreeing(distinct, last, last + period)
    backwards = len(letters) - start
    start = start - _agreeing(distinct[::-1], backwards, backwards - period)
    keep = end - start >= np.maximum(2 * period, shortest)
    found = np.unique(np.stack([start, period, end - start], axis=1)[keep], axis=0)
    return found[:, [0, 2, 1]]


def _recurring(found: words.Words, width: int) -> np.ndarray:
    """Which words lie in ``width`` words in a row that the same text has twice.

    Words one period apart agree for at least half of a run, so all of a run's words do.
    """
    owner, n = found.owners(), max(len(found.codes) - width + 1, 0)
    spans = np.zeros(n, np.uint64)
    for k in range(width):
        spans = (spans + found.codes[k : k + n]) * _OWNER
    at = np.flatnonzero(np.arange(n) + width <= found.first[1:][owner[:n]])
    spans = words.scramble(spans[at]) + owner[at].astype(np.uint64) * _OWNER
    order = np.argsort(spans)
    same = spans[order[1:]] == spans[order[:-1]]
    twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    marks = np.zeros(len(found.codes) + 1, np.int64)
    np.add.at(marks, twice, 1)
    np.add.at(marks, twice + width, -1)
    return np.cumsum(marks[:-1]) > 0


def text_runs(found: words.Words, shortest: int) -> np.ndarray:
    """The runs of all texts, ``start`` counted over the words of all of them."""
    places = np.flatnonzero(_recurring(found, (shortest + 1) // 2))
    if not len(places):
        return np.zeros((0, 3), np.int64)
    owner = found.owners()[places]
    new = np.r_[True, (places[1:] != places[:-1] + 1) | (owner[1:] != owner[:-1])]
    at = np.arange(len(places)) + np.cumsum(new)  # one place free before each stretch
    letters = np.full(at[-1] + 2, -1, np.int64)
    letters[at] = np.unique(found.codes[places], return_inverse=True)[1]
    word = np.zeros(len(letters), np.int64)
    word[at] = places
    runs = runs_of(letters, shortest)
    runs[:, 0] = word[runs[:, 0]]
    return runs


def _collapse(shortest: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in words.chunks(batch.column("text")):
                found = words.words_of(texts)
                runs = text_runs(found, shortest)
                begin, length, period = runs.T
                marks = np.zeros(len(found.codes) + 1, np.int64)
                np.add.at(marks, begin + period, 1)
                np.add.at(marks, begin + length, -1)
                dropped = np.cumsum(marks) > 0
                owner = found.owners()[begin]
                kept = []
                changed = set(owner.tolist())
                for i, text in enumerate(texts.to_pylist()):
                    own = (text or "").encode().split()
                    if i in changed:
                        first = found.first[i]
                        own = [own[k] for k in np.flatnonzero(~dropped[first : first + len(own)]).tolist()]
                    kept.append(b" ".join(own).decode())
                rows = pa.StructArray.from_arrays(
                    [pa.array(begin - found.first[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]
                )
                edges = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.ListArray.from_arrays(edges, rows), pa.array(kept, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return collapse


def collapse_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Each document's periodic runs, and its text with every run cut down to one period.

    Words are runs of characters other than ASCII white space.  A run is a stretch of ``shortest`` words or more in which
    words ``period`` apart are equal, at least two periods long and extensible to neither side; ``period`` is its
    smallest.  Returns ``doc_id``, ``runs`` (``start`` from 0, ``length`` and ``period`` in words, ordered by start and
    period) and ``collapsed``, the words left joined by one space.  A word goes if any run has it after its first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Rows are judged one by one, so repeated rows and
    ids make no difference.  Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        _collapse(shortest), f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in the run, times 1000) are null without runs; of
    equally long runs the first with the smallest period counts.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
