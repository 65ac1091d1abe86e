"""SentencePiece byte-pair encoding and decoding of text columns, computed for many words at a time.

A model's merges never cross from one word to the next, so a text is cut into words and each distinct word is encoded
once.  New words are merged together in rounds over flat arrays: every round finds the best pair of each word, merges
its leftmost occurrence in all words at once, and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shopflow.llm import words

SPACE = "▁"
#: Distinct words, and letters in them, whose encoding a worker remembers before it starts anew.
REMEMBERED_WORDS, REMEMBERED_LETTERS = 200_000, 4_000_000
#: Words merged together, few enough for their arrays to stay in a processor's cache.
MERGED_WORDS = 4096
#: Ids decoded together, unless one text alone has more.
DECODED_IDS = 500_000
_NEVER = np.iinfo(np.int32).max


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of runs of ``counts`` entries from ``starts``, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class PieceModel:
    """A SentencePiece BPE model with byte fallback.

    Texts get the ids that the library gives them, without begin or end ids, if the model's normalisation is the
    identity with a space put in front of the text.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        silent = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        ids = {name: i for i, name in enumerate(names) if not silent[i]}
        # numbers of symbols: the pieces, then letters that occur only within pieces, then all other letters
        symbols = dict(ids)
        for letter in sorted(set(chain.from_iterable(ids)) - set(ids)):
            symbols[letter] = size + len(symbols) - len(ids)
        self.size, self.letters = size, size + len(symbols) - len(ids)
        self.of_letter = np.arange(0x110000, dtype=np.int64) + self.letters
        for name, number in symbols.items():
            if len(name) == 1:
                self.of_letter[ord(name)] = number
        self.inner_letters = {v: k for k, v in symbols.items() if v >= size}

        scores = sorted({model.get_score(i) for i in ids.values()}, reverse=True)
        ranks = {score: k for k, score in enumerate(scores)}
        rank = {name: ranks[model.get_score(i)] for name, i in ids.items()}
        pairs, repeatable = {}, {name: True for name in ids}
        for name, i in ids.items():
            for k in range(1, len(name)):
                left, right = name[:k], name[k:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] * self.letters + symbols[right]] = (rank[name], i)
                for part in (left, right):
                    if part in repeatable and rank[name] <= rank[part]:
                        repeatable[part] = False
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in self.pair_keys.tolist()], np.int32)
        self.pair_ids = np.array([pairs[k][1] for k in self.pair_keys.tolist()], np.int64)
        # pieces that only take part in later merges: all their occurrences in a word can be merged in one round
        self.repeatable = np.zeros(size, bool)
        self.repeatable[[ids[name] for name, good in repeatable.items() if good]] = True

        crossing = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in ids)
        alone = "" if any("\n" in name and len(name) > 1 for name in ids) else "\n"
        pattern = ".+" if crossing else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}" if alone else "")
        self.words = re.compile(pattern, re.DOTALL).findall

        pieces = [
            b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
            else bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.piece_lengths = np.array([len(p) for p in pieces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.spaced = np.array([name.startswith(SPACE) for name in names])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_letters = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the merged piece of each pair; rank ``_NEVER`` if they don't merge."""
        keys = np.where((left < self.letters) & (right < self.letters), left * self.letters + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER), self.pair_ids[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        lengths = np.array([len(w) for w in words])
        symbols = self.of_letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owner = [], []
        ranks, merged = np.full(len(symbols), _NEVER, np.int32), np.zeros(len(symbols), np.int64)
        changed = np.flatnonzero(owner[:-1] == owner[1:])
        while len(symbols):
            ranks[changed], merged[changed] = self._pairs(symbols[changed], symbols[changed + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            best = np.minimum.reduceat(ranks, starts)
            if not (best < _NEVER).all():
                over = np.repeat(best == _NEVER, sizes)
                done_symbols.append(symbols[over])
                done_owner.append(owner[over])
                symbols, owner, ranks, merged = symbols[~over], owner[~over], ranks[~over], merged[~over]
                sizes, best = sizes[best < _NEVER], best[best < _NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            # of occurrences that overlap, as in a run of one letter, every other one merges
            fresh = np.r_[True, at[1:] != at[:-1] + 1]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[first | self.repeatable[merged[at]] & ((np.arange(len(at)) - run) % 2 == 0)]
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, ranks, merged = symbols[stay], owner[stay], ranks[stay], merged[stay]
            ranks[at] = _NEVER
            beside = np.zeros(len(symbols), bool)
            beside[at] = beside[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(beside[:-1] & (owner[:-1] == owner[1:]))
        symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return self._spelled(symbols[order], owner[order], len(words))

    def _spelled(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Puts the ids of its bytes for each letter that is no piece."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            distinct, which = np.unique(symbols[unknown], return_inverse=True)
            spelled = [
                self.byte_ids[list((self.inner_letters.get(s) or chr(s - self.letters)).encode())]
                for s in distinct.tolist()
            ]
            counts = np.ones(len(symbols), np.int64)
            counts[unknown] = np.array([len(x) for x in spelled])[which]
            first = (np.cumsum(counts) - counts)[unknown]
            symbols, owner = np.repeat(symbols, counts), np.repeat(owner, counts)
            symbols[_gather(first, counts[unknown])] = np.concatenate([spelled[k] for k in which.tolist()])
        return symbols.astype(np.int32), np.bincount(owner, minlength=n)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; none for a null or empty one."""
        numbers, lengths = [], []
        if len(self.known) > REMEMBERED_WORDS or self.known_letters > REMEMBERED_LETTERS:
            self._forget()
        known = self.known
        for text in texts.to_pylist():
            found = self.words(SPACE + text.replace(" ", SPACE)) if text else []
            for word in set(found).difference(known):
                known[word] = len(known)  # its ids follow below
            numbers.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
            lengths.append(len(found))
        if len(known) > len(self.counts):
            new = list(known)[len(self.counts) :]
            self.known_letters += sum(map(len, new))
            merged = [self.merge(new[k : k + MERGED_WORDS]) for k in range(0, len(new), MERGED_WORDS)]
            ids, counts = (np.concatenate(x) for x in zip(*merged))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
            self.ids, self.counts = np.r_[self.ids, ids], np.r_[self.counts, counts]
        at = np.concatenate([*numbers, np.zeros(0, np.int64)])
        tokens = np.r_[0, np.cumsum(self.counts[at])]
        offsets = tokens[np.r_[0, np.cumsum(lengths, dtype=np.int64)]].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(self.ids[_gather(self.starts[at], self.counts[at])]))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; null lists count as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        starts, counts = self.piece_starts[ids], self.piece_lengths[ids]
        # the space that encoding put in front goes from the first piece that is text
        shown = np.flatnonzero(~self.control[ids])
        first = shown[np.r_[True, owner[shown[1:]] != owner[shown[:-1]]]] if len(shown) else shown
        first = first[self.spaced[ids[first]]]
        starts[first] += 1
        counts[first] -= 1
        data = self.piece_bytes[_gather(starts, counts)]
        ends = np.r_[0, np.cumsum(counts)]
        offsets = ends[np.r_[0, np.cumsum(lengths)]]
        out = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        try:
            out.validate(full=True)
        except pa.ArrowInvalid:  # ids that no text has
            whole = data.tobytes()
            out = pa.array(whole[a:b].decode("utf-8", "each_byte") for a, b in zip(offsets.tolist(), offsets[1:].tolist()))
        return out.cast(pa.string())


codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


@functools.lru_cache(2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(text: Column, model_path: str) -> Column:
    """Ids of ``text`` (array<int>) under the SentencePiece BPE model at ``model_path``; none for null or empty texts.

    The model file must be readable under that path by all executors.
    """

    def ids(texts: pa.Array) -> pa.Array:
        model = _model(model_path)
        parts = [model.encode(part) for _, part in words.chunks(texts)]
        return pa.concat_arrays(parts) if parts else model.encode(texts)

    ids.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that ``ids`` (array<int>) spell; an empty text for none."""

    def text(lists: pa.Array) -> pa.Array:
        model = _model(model_path)
        # few enough lists at a time that working memory stays small, one at least
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // DECODED_IDS)) + 1 if len(ends) else []
        edges = [0, *map(int, cuts), len(lists)]
        return pa.concat_arrays([model.decode(lists.slice(a, b - a)) for a, b in zip(edges, edges[1:])])

    text.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(text, "string")(ids)


def encode_and_decode(texts: DataFrame, model_path: str) -> DataFrame:
    """``texts`` with the ``ids`` of each ``text`` (array<int>), and in ``text`` what these ids spell.

    Every text is encoded once, and rows pass in slices of about a megabyte, so that memory does not grow with their
    number.  A null or empty text has no ids and spells an empty text.  A column ``ids`` is replaced.
    """
    texts = texts.drop("ids")
    others = [name for name in texts.columns if name != "text"]

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for start, part in words.chunks(batch.column("text")):
                ids = model.encode(part)
                beside = batch.select(others).slice(start, len(part))
                yield pa.RecordBatch.from_arrays([*beside.columns, model.decode(ids), ids], [*others, "text", "ids"])

    schema = StructType(
        [texts.schema[name] for name in others] + [StructField("text", StringType()), StructField("ids", ArrayType(IntegerType()))]
    )
    return texts.select(*others, "text").mapInArrow(pass_on, schema)
