"""Benchmark passages in documents, against a search for every window, on texts made up for the test."""

import hashlib
import os
import random
import re

import pytest

from shopflow.llm import benchmark_overlap as overlap
from shopflow.llm.queries import benchmark_contamination

words_of = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute(documents, items, length=10):
    windows = {}
    for item_id, text in items:
        found = words_of(text)
        for k in range(max(len(found) - length + 1, min(len(found), 1))):
            windows.setdefault(tuple(found[k : k + length]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in documents:
        found, hit, ids = words_of(text), set(), set()
        for size in sizes:
            for k in range(len(found) - size + 1):
                own = windows.get(tuple(found[k : k + size]))
                if own:
                    hit.update(range(k, k + size))
                    ids |= {str(i) for i in own if i is not None}
        out.append((doc_id, len(found), len(hit), sorted(ids)))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [overlap.BITS, overlap._ROW_BITS])
def test_overlap_matches_all_windows(spark, monkeypatch, bits):
    monkeypatch.setattr(overlap, "BITS", bits)  # the smaller map lets many unknown shingles through
    chance = random.Random(3)
    text = lambda n: " ".join(chance.choice("abcdefgé") * chance.randint(1, 2) for _ in range(n))
    items = [(i, text(chance.choice([3, 7, 9, 10, 11, 30, 60]))) for i in range(40)]
    items += [items[5], (None, text(20)), (100, None), (101, ""), (102, " .,;"), (103, items[9][1].upper()), (104, "Café-42 à"), (105, "zz")]
    documents = [(i, text(chance.randint(0, 80))) for i in range(150)]
    for i in range(120):
        own = chance.choice(items)[1] or ""
        part = own.split(" ")[chance.randint(0, 4) :]
        documents.append((1000 + i, ", ".join([text(5), " ".join(part).title(), text(4), *part[:12]])))
    documents += [documents[-1], (None, items[3][1]), (7, items[4][1]), (2000, None), (2001, ""), (2002, "...\n"), (2003, "x " * 5000 + items[6][1])]
    tables = (
        spark.createDataFrame([(i, t, "mine") for i, t in documents], "doc_id long, text string, items string"),
        spark.createDataFrame([(i, t, "mine") for i, t in items], "item_id int, text string, doc_id string"),
    )
    found = overlap.benchmark_overlap(*tables).drop("spans").collect()
    assert sorted((tuple(r) for r in found), key=str) == brute(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [tuple(r) for r in overlap.benchmark_overlap(documents, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
    assert overlap.benchmark_overlap(documents.limit(0), items).collect() == []


def test_the_report_over_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    expected = [
        (i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
        for i, n, hit, ids in brute(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    ]
    assert any(row[-1] for row in expected)
    assert sorted((tuple(r) for r in benchmark_contamination(spark, folder).collect()), key=str) == expected
