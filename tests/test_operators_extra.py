"""Session expansion, dense rank, quantile bins, CSV column scan and SQL over stored tables."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import events as event_ops, funnel
from shopflow.operators.scoring import add_quantile_bins, dense_rank_values
from shopflow.plans import warehouse

from . import plain_funnel
from .conftest import assert_same_rows


def test_expanding_then_flagging_recovers_reach(spark):
    rows = []
    for i in range(40):
        rows.append((f"s{i}", f"u{i % 7}", dt.datetime(2025, 3, 1, 8, 0) + dt.timedelta(hours=i), Decimal("12.50") + i,
                     i % 4, i % 3 == 0))
    sessions = spark.createDataFrame(
        rows, "session_id string, user_id string, base_ts timestamp_ntz, cart_value decimal(12,2), reach_stage int, non_linear boolean"
    )
    ev = event_ops.expand_session_events(sessions)
    flags = {r.session_id: r for r in funnel.session_stage_flags(ev).collect()}
    for sid, _, _, value, reach, loop in rows:
        f = flags[sid]
        got = f.visited_product + f.added_to_cart + f.initiated_checkout + f.completed_payment - 1
        assert got == reach
        assert f.final_cart_value == (Decimal("0.00") if reach == 0 else value)
    counts = {r.session_id: r["count"] for r in ev.groupBy("session_id").count().collect()}
    for sid, _, _, _, reach, loop in rows:
        assert counts[sid] == reach + 1 + (1 if loop and reach >= 2 else 0)


def test_dense_rank_matches_pandas(spark):
    rng = random.Random(11)
    values = [rng.choice([None, 1, 2, 2, 3, 7, 7, 7, 10, 11]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    got = {r.i: r.dense_rank for r in dense_rank_values(df, "v").collect()}
    want = pd.Series(values, dtype="float").rank(method="dense")
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else int(want[i]))


def _bins_by_definition(values, q):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    if len(set(xs)) <= 1:
        return [None for _ in values]
    keys = set()
    for k in range(q + 1):
        i, r = divmod(k * (n - 1), q)
        keys.add((xs[i], r) if r > 0 and xs[i + 1] > xs[i] else (xs[i], 0))
    edges = [x for x, _ in sorted(keys)]
    return [None if v is None else max(sum(e < v for e in edges), 1) - 1 for v in values]


def test_quantile_bins_match_definition(spark):
    rng = random.Random(5)
    for trial in range(4):
        values = [rng.choice([None] + list(range(rng.randint(2, 12)))) for _ in range(rng.randint(5, 60))]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
        got = [r.b for r in add_quantile_bins(df, "v", "b").orderBy("i").collect()]
        assert got == _bins_by_definition(values, 5), (trial, values)


def test_sql_over_the_warehouse_table(spark, sf001):
    warehouse.publish_event_fact(spark, sf001)
    assert_same_rows(warehouse.warehouse_funnel_summary(spark).collect(), plain_funnel.funnel_summary(sf001))
