"""Spelling variants against a comparison of all words, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from shopflow.llm import spelling_variants as spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts, shortest, least, times):
    counts = Counter()
    for text in texts:
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, found in around.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(around[word]), counts.get(form[word])))
    return rows


def test_pairs_of_an_acceptor_match_all_pairs():
    chance = random.Random(1)
    for _ in range(300):
        words = {"".join(chance.choice("abc") for _ in range(chance.randint(1, 6))) for _ in range(chance.randint(0, 40))}
        found = spelling.Acceptor(list(words)).one_edit_apart()
        assert {frozenset(p) for p in found} == {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 1])
def test_variants_match_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)  # with 1, all parts of the vocabulary are split once more
    chance = random.Random(2)
    words = ["".join(chance.choice("abcé") for _ in range(chance.randint(5, 9))) for _ in range(150)]
    for word in words[:100]:
        i = chance.randrange(len(word))
        words += [word[:i] + word[i + 1 :], word[:i] + chance.choice("aÉ") + word[i:], word[:i] + "x" + word[i + 1 :]]
    texts = [None, "", "12 ?!", "Short Words", "b" * 3000 + "a " + "b" * 3000, *["q" * 2000 + " " + "q" * 1999 + "z"] * 5]
    for i, word in enumerate(words):
        texts.append(f"{word}, {word.upper()}-" * chance.choice([1, 3, 40, 300]) + words[i // 2])
    texts.append("chainaa " * 5 + "chainab " * 40 + "chainbb " * 300)  # the root is two forms away
    table = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    found = spelling.spelling_variants(table).collect()
    expected = brute(texts, 6, 5, 5)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert spelling.spelling_variants(table.limit(0)).collect() == []
