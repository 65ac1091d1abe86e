"""Deduplication against brute force, on small texts made up for the tests and on the copy with odd rows."""

import hashlib
import itertools
import random
import string

import pytest
from pyspark.sql import functions as F

from shopflow.llm import near_duplicates as near
from shopflow.llm import repeated_passages as passages
from shopflow.llm.exact_duplicates import exact_duplicates
from shopflow.llm.repeated_lines import SPACES, drop_repeated_lines

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, kept string, component_id string"


def made_up_texts():
    """Texts with copies, near copies, shared passages and odd rows."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choice("abcdé") for _ in range(chance.randint(1, 6)))
    texts = [None, "", " \n\t", "One", "one", "ÉCOLE", "école", "a b", "a b a b a b", "x\n\nx\n", "long line here\nlong line here"]
    passage = [word() for _ in range(70)]
    base = [word() for _ in range(120)]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 12):
            copy[chance.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(30)] + passage[i % 9 :] + [word() for _ in range(20)]))
        texts.append("A Line That Many Have \n" + " ".join(word() for _ in range(8)) + "\n a line that many have")
    texts += texts[-6:]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def brute_groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] or [tuple(words)] * bool(words)
        sets[i] = set(runs)
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("group_cost", [near.GROUP_COST, 3000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, group_cost):
    monkeypatch.setattr(near, "GROUP_COST", group_cost)  # the smaller deals one group over several cells
    rows = made_up_texts()
    found = {r[0]: tuple(r)[1:] for r in near.near_duplicates(rows_of(spark, rows), 2, 80).collect()}
    assert found == brute_groups(rows, 2, 80)


def test_texts_from_one_template_are_compared_in_small_cells(spark, monkeypatch):
    chance = random.Random(7)
    template = [f"t{k}" for k in range(100)]
    rows = []  # made up: alike in the template only, but for some that copy another's own words too
    for i in range(160):
        own = rows[i // 2][1].split()[100:] if i % 9 == 8 else [f"w{chance.randrange(10**9)}" for _ in range(25)]
        rows.append((i, " ".join(template + own[:-1] + [f"x{i}"])))
    sizes, compare = [], near._compare

    def measured(documents, sketches, placed, *rest):
        cell = [name for name in placed.columns if name not in ("doc_id", "side", "part")]
        sizes.append(placed.distinct().groupBy(cell).count().agg(F.max("count")).first()[0])
        return compare(documents, sketches, placed, *rest)

    monkeypatch.setattr(near, "_compare", measured)
    monkeypatch.setattr(near, "GROUP_COST", 6000)  # about 18 of these documents
    found = {r[0]: tuple(r)[1:] for r in near.near_duplicates(rows_of(spark, rows), 2, 80).collect()}
    assert found == brute_groups(rows, 2, 80)
    assert len(sizes) == 2 and sizes[1] < 80


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = made_up_texts()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    for files in (1, 1000):  # the cut into batches makes no difference
        assert {r[0]: tuple(r)[1:] for r in exact_duplicates(rows_of(spark, rows), files).collect()} == expected


def test_a_repeated_id_may_have_different_texts(spark):
    rows = [(5, "a"), (5, "b"), (7, "a")]
    found = sorted(tuple(r)[:4] for r in exact_duplicates(rows_of(spark, rows)).collect())
    assert found == [(5, 5, 1, True), (5, 7, 2, False), (7, 7, 2, True)]


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = made_up_texts()
    key = lambda line: line.strip(SPACES).translate(FOLD)
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    found = {r[0]: tuple(r)[1:] for r in drop_repeated_lines(rows_of(spark, rows)).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        assert found[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("anchor_pieces", [passages.ANCHOR_PIECES, 1])
def test_repeated_passages_match_all_windows(spark, monkeypatch, anchor_pieces):
    monkeypatch.setattr(passages, "ANCHOR_PIECES", anchor_pieces)  # with 1, anchors are settled window by window
    rows = made_up_texts()
    found = {r[0]: tuple(r)[1:] for r in passages.drop_repeated_passages(rows_of(spark, rows)).collect()}
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert found[i] == (len(words), len(gone), kept)


@pytest.mark.parametrize(
    "operator", [near.near_duplicates, exact_duplicates, drop_repeated_lines, passages.drop_repeated_passages]
)
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(rows_of(spark, [])).count() == 0
    rows = rows_of(spark, [(None, "some words that repeat"), (None, None), (4, "some words that repeat"), (4, "some words that repeat")])
    assert operator(rows).filter(F.col("doc_id").isNull()).count() == 2
    assert operator(rows).count() == 4
