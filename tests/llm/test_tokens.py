"""Tokenising against the libraries, on odd texts made up for the tests."""

import os
import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from shopflow.llm.piece_tokens import decode, encode, encode_and_decode
from shopflow.llm.token_counts import token_count

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(2)
    odd = [
        None, "", " ", "  a   b ", "\n\n x", "a" * 5000, "x" + " " * 300 + "y", "▁▁ a▁b", "日本語 テスト", "😀 é́ ΑΣ Σας", "<s> </s> <0x0A>",
        "a<|endoftext|>b <|ENDOFTEXT|>", "don't I'LL 1234", "\x1ca\x1d b\x85c\xa0d", "İstanbul ǅ ẞ", "\x00a", "word " * 20_000,
    ]
    return odd + ["".join(chance.choice("abcdethn .,'\n   ▁éß中😀") for _ in range(chance.randint(0, 60))) for _ in range(500)]


def test_encoding_equals_the_library_and_decodes_back(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", encode(F.col("text"), PIECES).alias("ids"))
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for i, ids, text in table.select("i", "ids", decode(F.col("ids"), PIECES)).collect():
        assert ids == library.encode(texts[i] or "")
        assert text == library.decode(ids)


def test_each_text_is_encoded_once_on_the_way_there_and_back(spark, texts):
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "i int, text string, ids string")
    found = encode_and_decode(table, PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = found.select("i", "ids", "text").collect()
    assert len(rows) == len(texts)
    for i, ids, text in rows:
        assert ids == library.encode(texts[i] or "") and text == library.decode(ids)
    assert encode_and_decode(table.limit(0), PIECES).collect() == []
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_decoding_any_ids_equals_the_library(spark):
    chance = random.Random(4)
    lists = [[chance.choice([chance.randrange(32_000), chance.randrange(259)]) for _ in range(8)] for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    table = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    assert [tuple(r) for r in table.select("ids", decode(F.col("ids"), PIECES)).collect()] == [(x, library.decode(x)) for x in lists]


def test_counts_equal_the_library(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", token_count(F.col("text"), WORDS))
    library = tokenizers.Tokenizer.from_file(WORDS)
    for i, count in table.collect():
        assert count == len(library.encode(texts[i] or "", add_special_tokens=False).ids)
