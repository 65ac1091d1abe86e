"""Approximate statistics against exact counts, and identity groups against a
brute-force union-find over the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans import clickstream
from shopflow.operators import approx, identity
from shopflow.schemas import FACT_USER_EVENTS

from .conftest import data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_distinct_within_five_percent(spark, scale):
    base = os.path.join(data_root(), scale)
    est = {r.event_date: (r.sessions, r.users) for r in clickstream.approx_daily_distinct_sessions(spark, base).collect()}
    exact = duck(base).execute(clickstream.APPROX_DAILY_DISTINCT_SESSIONS_EXACT_SQL).fetchall()
    assert set(est) == {d for d, _, _ in exact}
    for d, s, u in exact:
        assert abs(est[d][0] - s) <= 0.05 * s
        assert abs(est[d][1] - u) <= 0.05 * u


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_users_bounds(spark, scale):
    base = os.path.join(data_root(), scale)
    got = {r.user_id: r.approx_rows for r in clickstream.approx_top_users_by_events(spark, base).collect()}
    counts = duck(base).execute(clickstream.USER_ROW_COUNTS_SQL).fetchall()
    total = counts[0][2]
    for user, n, _ in counts:
        if n >= 0.01 * total:
            assert user in got and abs(got[user] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert user not in got


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = {}
    for s, u in pairs:
        find(u)
        if s is not None:
            by_session.setdefault(s, []).append(u)
    for users in by_session.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_identity_components_chain_and_brute_force(spark, odd):
    # made-up rows for the test: a chain a-b-c through two sessions, a loner d, nulls
    rows = [
        ("e1", "c", "s2", None, "Product View", None),
        ("e2", "b", "s2", None, "Product View", None),
        ("e3", "b", "s1", None, "Product View", None),
        ("e4", "a", "s1", None, "Product View", None),
        ("e5", "d", "s3", None, "Product View", None),
        ("e6", None, "s3", None, "Product View", None),
        ("e7", "e", None, None, "Product View", None),
    ]
    out = {r.user_id: (r.group_id, r.group_size) for r in identity.identity_components(spark.createDataFrame(rows, FACT_USER_EVENTS)).collect()}
    assert out == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}
    got = {r.user_id: (r.group_id, r.group_size) for r in clickstream.user_identity_components(spark, odd).collect()}
    pairs = duck(odd).execute("SELECT DISTINCT session_id, user_id FROM user_events WHERE user_id IS NOT NULL").fetchall()
    assert got == _union_find(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_session_durations_against_exact(spark, scale):
    base = os.path.join(data_root(), scale)
    got = {r.furthest_stage: r for r in clickstream.session_duration_distribution(spark, base).collect()}
    exact = duck(base).execute(clickstream.SESSION_DURATION_EXACT_SQL).fetchall()
    assert set(got) == {e[0] for e in exact}
    for stage, sessions, avg_secs, durations, avg_events in exact:
        r = got[stage]
        assert r.sessions == sessions
        if sessions == 0:
            assert r.avg_duration_seconds is None
            continue
        assert r.avg_duration_seconds == pytest.approx(avg_secs, rel=1e-9, abs=1e-6)
        assert r.avg_events == pytest.approx(avg_events)
        values = sorted(d for d in durations if d is not None)
        if values:
            lo = sum(v < r.median_duration_seconds - 1e-6 for v in values)
            hi = sum(v <= r.median_duration_seconds + 1e-6 for v in values)
            target = 0.5 * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_sketches_of_several_runs_merge(spark):
    values = spark.range(30_000).select((F.col("id") % 10_000).cast("decimal(12,2)").alias("spent"), F.lit(None).cast("long").alias("none"))
    parts = [approx.metric_sketches(values.filter(F.col("spent") % 3 == i), ["spent", "none"]) for i in range(3)]
    cuts = approx.quantile_cuts(parts[0].union(parts[1]).union(parts[2]), [0.1, 0.5, 0.99]).collect()
    assert [r.metric for r in cuts] == ["spent"] * 3
    assert all(abs(r.value - r.quantile * 10_000) <= 50 for r in cuts)
