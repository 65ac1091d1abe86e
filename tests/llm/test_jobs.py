"""The jobs as they run over a folder, column by column, against plain Python and the tokenizer libraries."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from shopflow.llm import mixture, quality, queries
from shopflow.llm.repeated_lines import SPACES

from .test_deduplication import FOLD, brute_groups, made_up_texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """Made-up documents with labels, sources and a benchmark."""
    path = tmp_path_factory.mktemp("corpus")
    documents = [(i, text, ("b", "a", None)[i % 3], "x") for i, text in rows]
    spark.createDataFrame(documents, "doc_id long, text string, source string, kept string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("one", "One"), ("none", None), ("page", " ".join((rows[12][1] or "").split()[32:50]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def found(frame, *columns):
    return {row[0]: tuple(row)[1:] for row in frame.select("doc_id", *columns).collect()}


def test_tokens_and_their_digests(spark, rows, folder):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {i: pieces.encode(text or "") for i, text in rows}
    assert found(queries.token_round_trip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(own), digest(",".join(map(str, own))), digest(pieces.decode(own))) for i, own in ids.items()
    }


def test_token_counts_and_limit(spark, rows, folder):
    words = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = {i: len(words.encode(text or "", add_special_tokens=False).ids) for i, text in rows}
    assert found(queries.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == {
        i: (len((text or "").encode()), counts[i], counts[i] > 2048) for i, text in rows
    }


def test_deduplication_digests(spark, rows, folder):
    near = found(queries.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert near == brute_groups(rows, 2, 80)

    key = lambda line: line.strip(SPACES).translate(FOLD)
    first_line, first_window, lines, passages, equal = {}, {}, {}, {}, {}
    for i, text in rows:
        whole = (text or "").split("\n")
        kept = [line for line in whole if len(key(line)) < 10 or first_line.setdefault(key(line), i) == i]
        lines[i] = (len(whole), len(whole) - len(kept), digest("\n".join(kept)))
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 49):
            if first_window.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        left = b" ".join(word for k, word in enumerate(words) if k not in gone)
        passages[i] = (len(words), len(gone), hashlib.sha256(left).hexdigest())
        equal.setdefault((text or "").translate(FOLD), []).append(i)
    assert found(queries.line_deduplication(spark, folder), "n_lines", "n_dropped", "kept_sha256") == lines
    assert found(queries.passage_deduplication(spark, folder), "n_words", "n_removed", "kept_sha256") == passages
    assert found(queries.exact_deduplication(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == {
        i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in equal.items() for i in ids
    }


def test_toxicity_columns(spark, rows, folder):
    scored = found(queries.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert set(scored) == {i for i, _ in rows}
    for i, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_every_source_comes_near_its_target(spark, rows, folder):
    sizes, report = {i: len((text or "").encode().split()) for i, text in rows}, queries.source_mixture(spark, folder)
    per_source = [sum(sizes[i] for i, _ in rows if i % 3 == k) for k in (1, 0, 2)]  # a, b, null
    wanted = mixture.targets(np.array(per_source, float), np.array([5.0, 2, 1]), 1.5 * sum(per_source), 2)
    got = found(report, "size", "source_size", "target", "taken", "shards")
    for place, k in enumerate((1, 0, 2)):
        own = {i: row for i, row in got.items() if i % 3 == k}
        assert {row[:2] for row in own.values()} == {(sizes[i], per_source[place]) for i in own}
        assert all(row[2] == pytest.approx(wanted[place]) for row in own.values())
        assert sum(row[3] for row in own.values()) == pytest.approx(wanted[place], abs=max(sizes.values()))
    for size, _, _, taken, shards in got.values():
        assert taken in (0, size, 2 * size) and len(shards) <= 2 and (shards or not taken)


def test_benchmark_columns(spark, rows, folder):
    hit = found(queries.benchmark_contamination(spark, folder), "n_items", "items_sha256", "contaminated")
    assert set(hit) == {i for i, _ in rows}
    assert hit[rows[3][0]] == hit[rows[4][0]] == (1, digest("one"), True)
    assert hit[rows[12][0]] == (1, digest("page"), True)
    assert hit[rows[0][0]] == hit[rows[1][0]] == (0, digest(""), False)


def test_resampling_takes_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "good words"), (3, "good words"), (4, "other words"), (None, "good words")]
    documents = spark.createDataFrame([(i, text, "mine") for i, text in texts], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int")
    drawn = quality.resample(documents, labels, share=0.5).collect()
    assert len(drawn) == 6 and sum(row.kept for row in drawn) == 3
    importance = {(row.doc_id, row.log_importance) for row in drawn}
    assert {(1, 0.0), (2, 0.0)} <= importance and len(importance) == 5  # repeated rows are alike
    assert all(row.kept for row in quality.resample(documents, labels.limit(0)).collect())
    assert quality.resample(documents.limit(0), labels).count() == 0
