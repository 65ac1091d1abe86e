"""Periodic runs against a comparison at every distance, on sequences made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import words
from shopflow.llm.periodic_runs import collapse_runs, lyndon_roots, run_report, text_runs


def brute(found, shortest):
    runs = []
    for period in range(1, len(found) // 2 + 1):
        i = 0
        while i + period < len(found):
            end = i
            while end + period < len(found) and found[end] == found[end + period]:
                end += 1
            length = end - i + period
            run = found[i : i + length]
            smallest = not any(run[d:] == run[:-d] for d in range(1, period))
            if end > i and length >= max(2 * period, shortest) and smallest:
                runs.append((i, length, period))
            i = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_up_text(chance, letters, size):
    found = [chance.choice(letters) for _ in range(size)]
    if size and chance.random() < 0.6:
        a = chance.randrange(size)
        p = chance.randint(1, max(1, (size - a) // 2))
        found = [found[i] if i < a else found[a + (i - a) % p] for i in range(size)]
    return found


@pytest.mark.parametrize("shortest", [1, 2, 7, 12])
def test_runs_match_brute_force(shortest):
    chance = random.Random(shortest)
    for _ in range(500):
        texts = [made_up_text(chance, "abcde"[: chance.randint(1, 5)], chance.randint(0, 60)) for _ in range(3)]
        found = words.words_of(pa.array([" ".join(t) for t in texts]))
        expected = [(first + s, n, p) for first, t in zip(found.first.tolist(), texts) for s, n, p in brute(t, shortest)]
        assert [tuple(r) for r in text_runs(found, shortest).tolist()] == expected


def test_lyndon_roots_of_a_word():
    roots = lyndon_roots(np.array([-1, 1, 0, 1, 0, 1, 1, -1]))
    assert sorted(roots) == [(1, 1, 1), (2, 5, 1), (3, 1, 1), (4, 3, 1), (5, 1, 2)]


def test_texts_lose_all_but_the_first_period(spark):
    loop = " ".join("one two three".split() * 5)
    rows = [
        (1, f"start  {loop}\nend"), (1, "a b"), (None, "x " * 40), (3, None), (4, ""), (5, " \n"), (6, "w " * 300_000), (7, loop + " four " + loop),
    ]
    table = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, runs string")
    found = {(r["doc_id"], r["collapsed"]): [tuple(run) for run in r["runs"]] for r in collapse_runs(table).collect()}
    assert found == {
        (1, "start one two three end"): [(1, 15, 3)], (1, "a b"): [], (None, "x"): [(0, 40, 1)], (3, ""): [], (4, ""): [], (5, ""): [],
        (6, "w"): [(0, 300_000, 1)], (7, "one two three four one two three"): [(0, 15, 3), (16, 15, 3)],
    }
    assert collapse_runs(table.limit(0)).collect() == []


def test_the_report_names_the_longest_run(spark):
    table = spark.createDataFrame([(1, "a b " * 7 + "c " * 14 + "c"), (2, None)], "doc_id long, text string")
    first, second = (tuple(r)[:6] for r in run_report(table).orderBy("doc_id").collect())
    assert first == (1, 2, 14, 15, 1, 15_000) and second == (2, 0, None, None, None, None)
