"""Search against brute force, classifiers on held-out labels, and the mixture's totals."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import mixture, quality, toxicity
from shopflow.llm.vector_search import top_inner_products


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_search_finds_the_highest_scores(spark):
    chance = np.random.default_rng(1)
    points = np.repeat(chance.normal(size=(150, 8)), 2, axis=0)  # every vector twice, for ties
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1050, [float("nan")] * 8), (None, [9.0] * 8)]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    whole, expected = np.floor(points * 256), []
    for i in range(0, 300, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_search_gives_repeated_rows_one_rank(spark):
    points = np.random.default_rng(2).normal(size=(60, 4))
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    search = lambda rows: sorted(map(tuple, top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()))
    expected = search(rows)
    assert len(expected) == 10
    assert search(rows + rows[:1] + rows) == expected


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = table(spark, folder, "labels")
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), labels).join(labels, "doc_id").filter("held_out").toPandas()
    ranks, toxic = scored["score"].rank(), scored["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.93
    assert (scored["predicted"] == 1)[~toxic].mean() < 0.01


def test_resampling_draws_good_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    drawn = quality.resample(documents, labels, share=0.5)
    assert drawn.filter("kept").count() == documents.count() // 2
    shares = dict(drawn.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 3 * shares[0]


def test_targets_reshare_what_is_over_the_limit():
    wanted = mixture.targets(np.array([10.0, 100, 100]), np.array([5.0, 2, 1]), 210, 2)
    np.testing.assert_allclose(wanted, [20, 380 / 3, 190 / 3])


def test_split_quotas_deals_every_block_once():
    dealt = mixture.split_quotas(np.array([100, 7, 0, 33]), 6, np.random.default_rng(0))
    assert dealt.sum(axis=0).tolist() == [100, 7, 0, 33]
    assert set(dealt.sum(axis=1)) <= {23, 24}


def test_mixture_comes_near_its_targets(spark):
    documents = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents")
    first, second = (mixture.mixture_report(mixture.mix(documents)).toPandas().sort_values("doc_id") for _ in range(2))
    pd.testing.assert_frame_equal(first.reset_index(drop=True), second.reset_index(drop=True))
    assert (first["taken"] <= 2 * first["size"]).all()
    assert first["taken"].sum() == pytest.approx(1.5 * first["size"].sum(), rel=0.01)


def test_one_row_of_each_text_stays(spark):
    rows = [(5, "same"), (5, "same"), (5, "SAME"), (None, "alone"), (None, "alone"), (None, "same"), (7, "other"), (3, "other"), (4, "third")]
    documents = spark.createDataFrame([(i, "a", text) for i, text in rows], "doc_id long, source string, text string")
    kept = corpus_pipeline.drop_copies(spark, documents, "").collect()
    assert sorted(row["text"].lower() for row in kept) == ["alone", "other", "same", "third"]


def test_mixture_takes_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, f"without id {i}") for i in range(5)] + [(1, "three times")] * 3 + [(2, "one text"), (2, "another text")]
    documents = spark.createDataFrame([(i, "a", text) for i, text in rows], "doc_id long, source string, text string")
    taken = Counter(row["text"] for row in corpus_pipeline.mix_sources(spark, documents, "").collect())
    for text, times in Counter(text for _, text in rows).items():
        assert taken[text] in (times, 2 * times)


def test_texts_that_share_an_id_with_a_near_copy_stay(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (2, long + " more"), (2, "nothing like the others")]
    documents = spark.createDataFrame([(i, "a", text) for i, text in rows], "doc_id long, source string, text string")
    kept = [row["text"] for row in corpus_pipeline.drop_near_copies(spark, documents, "").collect()]
    assert len(kept) == 2 and "nothing like the others" in kept


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_users_own_columns(spark, name):
    own = ["_text", "_id", "_key", "_pass", "_shard", "_toxicity", "row", "number", "kept", "digest", "pass", "shard", "key"]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = table(spark, folder, "documents").limit(40).select("*", *(F.lit(f"my {c}").alias(c) for c in own))
    found = dict(corpus_pipeline.STAGES)[name](spark, documents, folder)
    assert found.columns == documents.columns
    assert {tuple(r) for r in found.select(own).distinct().collect()} == {tuple(f"my {c}" for c in own)}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_takes_odd_and_empty_tables(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = table(spark, folder, "documents").limit(200)
    assert stage(spark, documents, folder).count() > 0
    assert stage(spark, documents.limit(0), folder).count() == 0
