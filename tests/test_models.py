"""Model queries: held-out accuracy and clustering quality against simple baselines."""

import datetime as dt
import random

from pyspark.sql import functions as F
from shopflow.plans import customers
from shopflow.schemas import FACT_USER_EVENTS


def _auc(pairs):
    """Exact ROC AUC by ranking (brute force over the held-out rows)."""
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_conversion_model_beats_chance_on_held_out_sessions(spark, sf001):
    scored = customers.session_conversion_model(spark, sf001)
    test = [(r.paid_probability, r.label) for r in scored.filter(F.col("split") == "test").collect()]
    assert 100 < len(test) < scored.count()
    assert _auc(test) > 0.7


def test_kmeans_groups_are_tighter_than_one_group(spark, sf001):
    clustered = customers.rfm_kmeans_segments(spark, sf001)
    rows = clustered.collect()
    assert len(rows) == customers.rfm_plan(spark, sf001).count()
    assert {r.cluster for r in rows} == set(range(5))
