"""How many tokens texts have under a byte-level BPE tokenizer with word ends, without making the tokens.

A word starts as one symbol for each byte.  Merging takes the adjacent pair of lowest rank from a heap, again and again,
over a linked list of the symbols.  Each merge makes one token of two, so the count is the symbols less the merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct words whose count a worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000
#: Characters at which Python splits words though they are no white space to the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the tokenizers library does for the file at ``path``.

    The file must describe a BPE model over bytes with a word end, white space dropped between words, and texts in NFC
    and lower case.  Special tokens written out in a text count as one token.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.bytes = [vocabulary[letters[b]] for b in range(256)]
        self.last_bytes = [vocabulary[letters[b] + end] for b in range(256)]
        #: For a pair of symbols, as one number, the merge's rank and the symbol it makes.
        self.merges = {
            vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b]
            for rank, (a, b) in enumerate(model["merges"])
        }
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))).split if self.special else None
        self.known: dict[str, int] = {}
        self.part = functools.lru_cache(REMEMBERED_WORDS)(self._part)

    def _part(self, part: str) -> int:
        """Tokens of one pre-token."""
        data = part.encode()
        symbols = [*map(self.bytes.__getitem__, data[:-1]), self.last_bytes[data[-1]]]
        count = end = len(symbols)
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        symbols.append(-1)  # merges with nothing
        merge = self.merges.get
        # a heap's entry is a rank and the place of the pair's left symbol
        heap = [m >> 32 << 32 | i for i in range(end - 1) if (m := merge(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i = entry & 0xFFFFFFFF
            j = following[i]
            merged = merge(symbols[i] << 32 | symbols[j]) if symbols[i] >= 0 and j < end else None
            if merged is None or merged >> 32 != entry >> 32:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = merged & 0xFFFFFFFF, -1
            count -= 1
            following[i] = k = following[j]
            if k < end:
                before[k] = i
                if (m := merge(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, m >> 32 << 32 | i)
            if (h := before[i]) >= 0 and (m := merge(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, m >> 32 << 32 | h)
        return count

    def word(self, word: str) -> int:
        """Tokens of a stretch of text without white space."""
        if self.at_special and any(s in word for s in self.special):
            pieces = self.at_special(word)
            return len(pieces) - 1 + sum(map(self.word, pieces))
        # lower case letter by letter: a sigma has one form, wherever it stands
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return sum(map(self.part, self.parts(word)))

    def text(self, text: str) -> int:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        words = regex.split(r"\s+", text) if any(c in text for c in _SEPARATORS) else text.split()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return sum(map(known.__getitem__, words))


@functools.lru_cache(2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text`` (bigint), without begin and end tokens; 0 for null or empty texts.

    The tokenizer file must be readable under that path by all executors.
    """

    def counts(texts: pa.Array) -> pa.Array:
        count = _counter(tokenizer_path).text
        return pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    counts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(counts, "bigint")(text)
