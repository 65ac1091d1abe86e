"""Global positions and quantile scores against brute force, with ties, nulls and a hot key."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from shopflow.operators import ordering
from shopflow.operators.events import sequence_events
from shopflow.operators.ordering import nulls_last_key, with_global_position, with_ranges
from shopflow.operators.scoring import add_quantile_score

from .test_operators_extra import _bins_by_definition


def _scores_by_definition(values, q, ascending=True):
    xs = [v for v in values if v is not None]
    bins = _bins_by_definition(values, q)
    if len(set(xs)) <= 1:
        return [None if v is None else (q + 1) // 2 for v in values]
    # number of bins B = distinct edge keys - 1
    n = len(xs)
    s = sorted(xs)
    keys = set()
    for k in range(q + 1):
        i, r = divmod(k * (n - 1), q)
        keys.add((s[i], r) if r > 0 and s[i + 1] > s[i] else (s[i], 0))
    b_count = len(keys) - 1
    out = []
    for v, b in zip(values, bins):
        if v is None:
            out.append(None)
        elif b_count <= 1:
            out.append((q + 1) // 2)
        else:
            score = int((1 + Decimal(b * (q - 1)) / Decimal(b_count - 1)).quantize(Decimal(1), ROUND_HALF_EVEN))
            out.append(score if ascending else q + 1 - score)
    return out


def test_random_scores_match_definition(spark):
    rng = random.Random(23)
    for trial in range(5):
        q = rng.choice([3, 4, 5])
        values = [rng.choice([None] + list(range(rng.randint(1, 15)))) for _ in range(rng.randint(3, 80))]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
        for asc in (True, False):
            got = [r.s for r in add_quantile_score(df, "v", "s", q=q, ascending=asc).orderBy("i").collect()]
            assert got == _scores_by_definition(values, q, asc), (trial, q, asc, values)


def test_positions_exact_with_weights_nulls_and_a_hot_key(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        session = "hot" if hot else rng.choice([None, *[f"s{j:03d}" for j in range(200)]])
        ts = rng.choice([None, *range(50)])
        rows.append((f"e{i:05d}", session, ts, rng.randint(1, 4)))
    df = spark.createDataFrame(rows, "event_id string, session_id string, ts long, w long")
    got = {r.event_id: r.position for r in with_global_position(df, ["session_id", "ts", "event_id"], weight="w", num_ranges=8).collect()}

    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in (r[1], r[2], r[0]))

    running = 0
    for r in sorted(rows, key=key):
        assert got[r[0]] == running
        running += r[3]
    ranged, n, counts = with_ranges(df, nulls_last_key(["session_id", "ts", "event_id"]), 8)
    assert n >= 4 and max(counts) < 0.5 * len(rows)
    sizes = [r["count"] for r in ranged.groupBy("_order_range").count().collect()]
    assert sorted(sizes) == sorted(c for c in counts if c)


def test_renumbering_a_huge_group_of_copies(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from shopflow.operators.events import COPY_CHUNK, sequence_events, sessionize

    # made-up feed for the test: one event redelivered 250,000 times among ordinary events
    copies = 250_000
    base = dt.datetime(2025, 6, 1, 12, 0)
    hot = spark.range(copies).select(
        F.lit("EVT_HOT").alias("event_id"),
        F.lit("u-hot").alias("user_id"),
        F.lit("SES_2").alias("session_id"),
        F.lit(base).cast("timestamp_ntz").alias("event_timestamp"),
        F.lit("Product View").alias("event_type"),
        F.lit(5).cast("decimal(12,2)").alias("cart_value_inr"),
    )
    others = spark.createDataFrame(
        [(f"EVT_{i}", "u1", f"SES_{i % 3}", base + dt.timedelta(minutes=i), "Add to Cart", None) for i in range(20)],
        "event_id string, user_id string, session_id string, event_timestamp timestamp_ntz, event_type string, "
        "cart_value_inr decimal(12,2)",
    )
    out = sequence_events(hot.unionByName(others))
    ids = sorted(int(r.event_id[4:]) for r in out.select("event_id").collect())
    assert ids == list(range(900000, 900000 + copies + 20))
    hot_ids = [int(r.event_id[4:]) for r in out.filter("old_event_id = 'EVT_HOT'").select("event_id").collect()]
    assert max(hot_ids) - min(hot_ids) == copies - 1 and copies > 2 * COPY_CHUNK
    sessions = sessionize(hot.unionByName(others)).collect()
    assert len(sessions) == 21


def test_stored_events_are_renumbered_from_sampled_ranges(spark, monkeypatch):
    """Made-up events: one has 50,000 copies, which several ranges share."""
    monkeypatch.setattr(ordering, "SAMPLE_BYTES", 1000)
    copied = spark.range(50_000).select(F.lit("e").alias("event_id"), F.lit("m").alias("session_id"))
    others = spark.range(20_000).select(
        F.concat(F.lit("x"), "id").alias("event_id"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("z"), "id")).alias("session_id")
    )
    events = copied.union(others).select(
        "event_id", F.lit("u").alias("user_id"), "session_id", F.lit("2026-01-01").cast("timestamp_ntz").alias("event_timestamp"),
        F.lit("Product View").alias("event_type"), F.lit(1).cast("decimal(12,2)").alias("cart_value_inr"),
    )
    renumbered = sequence_events(events, materialize_input=True)
    rows = sorted((int(r.event_id[4:]), r.session_id, r.old_event_id) for r in renumbered.collect())
    assert [r[0] for r in rows] == list(range(900000, 970000))
    in_order = sorted(((r.session_id is None, r.session_id or "", r.event_id) for r in events.collect()))
    assert [(s is None, s or "", e) for _, s, e in rows] == in_order


def test_sampled_ranges_have_exact_totals(spark):
    ranged, n, counts = with_ranges(spark.range(50_000), nulls_last_key(["id"]), 8, sample=0.02)
    sizes = {r["_order_range"]: r["count"] for r in ranged.groupBy("_order_range").count().collect()}
    assert n == 8 and counts == [sizes[i] for i in range(n)] and max(counts) < 15_000
