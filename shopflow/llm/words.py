"""Words of a batch of texts as 64-bit codes, computed over the whole batch at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.  Equal
words have equal codes on every machine and in every run, so codes can be shuffled and compared between tasks.  Two
different words share a code with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, unless one text alone is longer.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers whose output bits all depend on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACES.copy()
_MARKS[[b for b in range(128) if not chr(b).isalnum()]] = True
_BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_tables = {"powers": _powers(_BASE, 2), "inverses": _powers(_BASE_INVERSE, 2)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base of all codes, and of its inverse."""
    if n > len(_tables["powers"]):
        size = 1 << max(20, n.bit_length())
        _tables.update(powers=_powers(_BASE, size), inverses=_powers(_BASE_INVERSE, size))
    return _tables["powers"], _tables["inverses"]


class Words(NamedTuple):
    """``codes`` of all words in order; text i has those from ``first[i]`` to ``first[i + 1]``.

    ``begins`` and ``ends`` are the words' byte positions in ``data``.
    """

    codes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in UTF-8, and where each text starts and the last ends.  Null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[edges[0] : edges[-1]], edges - edges[0]


def _borders(data: np.ndarray, edges: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, given which bytes stand between words."""
    n = len(data)
    inside = ~between[data]
    border = np.zeros(n + 1, bool)
    border[edges] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:n]
    ends = inside
    ends[:-1] &= ~inside[1:] | border[1:n]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words_of(texts: pa.Array, fold_case: bool = False, bare: bool = False) -> Words:
    """The words of each text.

    ``fold_case`` gives A-Z the codes of a-z; ``bare`` also splits at every ASCII character but letters and digits.
    """
    data, edges = text_bytes(texts)
    n = len(data)
    powers, inverses = power_tables(n + 1)
    begins, ends = _borders(data, edges, _MARKS if bare else _SPACES)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers[:n], out=sums[1:])
    codes = scramble((sums[ends] - sums[begins]) * inverses[begins])
    return Words(codes, np.searchsorted(begins, edges), begins, ends, data)


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    data, edges = text_bytes(texts)
    return np.diff(np.searchsorted(_borders(data, edges, _SPACES)[0], edges))


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``limit`` bytes, one text at least, each with the number of its first text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    _, edges = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(edges, edges[start] + limit, "right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` consecutive words of one text, and the text of each.

    A text with fewer words, but some, has one run: all its words.
    """
    counts, owners = words.counts(), words.owners()
    codes = np.zeros(len(words.codes), np.uint64)
    whole = np.arange(len(owners)) + width <= words.first[1:][owners]
    for k in range(width):
        codes[: len(codes) - k] = codes[: len(codes) - k] * np.uint64(_BASE) + words.codes[k:]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        code = int(counts[i])
        for word in words.codes[words.first[i] : words.first[i + 1]].tolist():
            code = (code * _BASE + word) % 2**64
        codes[words.first[i]] = code
    whole[words.first[short]] = True
    return scramble(codes[whole]), owners[whole]
