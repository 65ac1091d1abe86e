"""Properties: order and partitioning do not change results; label conformance;
monthly history equals scoring month by month; plans stay in the JVM."""

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopflow.functions.labels import canonical_stage_label
from shopflow.operators import events as event_ops, funnel, kpis, rfm
from shopflow.plans import clickstream, customers
from shopflow.sources.tables import read_events

from .conftest import assert_same_rows, data_root


def test_results_do_not_depend_on_partitioning(spark, odd):
    ev = read_events(spark, odd)
    a = funnel.events_funnel_summary(ev.repartition(3)).collect()
    b = funnel.events_funnel_summary(ev.repartition(17, "event_id").orderBy(F.rand(5))).collect()
    assert a == b
    s1 = event_ops.sessionize(ev.repartition(5)).collect()
    s2 = event_ops.sessionize(ev.repartition(11).sortWithinPartitions(F.rand(3))).collect()
    assert_same_rows(s1, s2)


def test_conform_matches_python_definition_and_is_idempotent(spark, odd):
    src = read_events(spark, odd)
    out = event_ops.conform_events(src)
    expected = src.toPandas()
    expected["event_type"] = expected["event_type"].map(canonical_stage_label)
    expected["cart_value_inr"] = expected["cart_value_inr"].fillna(Decimal("0.00"))
    expected = expected.drop(columns=["received_at"])
    got = out.toPandas()
    key = ["event_id", "event_type", "user_id", "session_id"]
    pd.testing.assert_frame_equal(
        got.sort_values(key, na_position="last").reset_index(drop=True)[expected.columns].astype(str),
        expected.sort_values(key, na_position="last").reset_index(drop=True).astype(str),
    )
    assert_same_rows(event_ops.conform_events(out.withColumn("received_at", F.lit(None))).collect(), out.collect())


def test_conform_keeps_missing_and_unknown_labels(spark, odd):
    events = read_events(spark, odd)
    for label in (None, "no stage"):
        labelled = events.withColumn("event_type", F.lit(label).cast("string"))
        out = event_ops.conform_events(labelled)
        assert out.count() == events.count() and [r[0] for r in out.select("event_type").distinct().collect()] == [label]


def test_conform_handles_spelling_variants():
    # made-up spellings for the test
    for raw, want in [("add_to_cart", "Add to Cart"), ("  CHECKOUT   initiated ", "Checkout Initiated"),
                      ("Payment Completed", "Payment Completed"), ("Ｐroduct View", "Product View"),
                      ("Search", "Search"), ("Add to Carts", "Add to Carts")]:
        assert canonical_stage_label(raw) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_monthly_history_equals_scoring_each_month(spark, scale):
    sf0001 = os.path.join(data_root(), scale)
    ev = read_events(spark, sf0001, customers.RFM_INPUT)
    history = customers.monthly_rfm(ev).select("snapshot_month", "user_id", "R_Score", "F_Score", "M_Score", "Customer_Segment")
    months = sorted(r[0] for r in ev.filter("event_timestamp is not null")
                    .select(F.trunc("event_timestamp", "month")).distinct().collect())
    expected = []
    for m in months:
        nxt = (pd.Timestamp(m) + pd.offsets.MonthBegin(1)).date()
        scoped = ev.filter(F.col("event_timestamp") < F.lit(nxt.isoformat()).cast("timestamp_ntz"))
        for r in rfm.rfm_segments(scoped).collect():
            expected.append((m, r.user_id, r.R_Score, r.F_Score, r.M_Score, r.Customer_Segment))
    assert_same_rows(history.collect(), expected)


def test_history_rerun_of_one_month_replaces_only_it(spark, sf0001):
    full = customers.rfm_snapshot_history(spark, sf0001)
    before = sorted(map(tuple, full.collect()))
    last = max(r.snapshot_month for r in full.select("snapshot_month").distinct().collect())
    again = customers.rfm_snapshot_history(spark, sf0001, months=[last])
    assert sorted(map(tuple, again.collect())) == before


def test_segment_panel_equals_measures_per_segment(spark, sf0001):
    panel = {r.Customer_Segment: r for r in customers.kpi_panel_by_segment(spark, sf0001).collect()}
    ev = read_events(spark, sf0001)
    seg = rfm.rfm_segments(ev).select("user_id", "Customer_Segment")
    tagged = ev.join(seg, "user_id", "left")
    for name in panel:
        cond = F.col("Customer_Segment").isNull() if name is None else F.col("Customer_Segment") == name
        want = kpis.kpi_measures(tagged.filter(cond)).collect()[0]
        got = panel[name]
        assert (got.accurate_lost_gmv_inr, got.total_completed_gmv_inr, got.lost_gmv_display) == (
            want.accurate_lost_gmv_inr, want.total_completed_gmv_inr, want.lost_gmv_display)
        assert got.session_conversion_rate == pytest.approx(want.session_conversion_rate)
        assert got.cart_abandonment_rate == pytest.approx(want.cart_abandonment_rate)


def test_quantile_edges_within_rank_bound(spark, sf001):
    cuts = customers.approx_rfm_quantile_edges(spark, sf001).collect()
    scored = customers.rfm_plan(spark, sf001).select("Monetary", "Recency").collect()
    n = len(scored)
    for c in cuts:
        values = sorted(float(getattr(r, c.metric)) for r in scored)
        lo = sum(v < c.value for v in values) + 1
        hi = sum(v <= c.value for v in values)
        target = c.quantile * n
        assert hi >= lo and (lo - 0.01 * n <= target <= hi + 0.01 * n)


@pytest.mark.parametrize("job", [clickstream.funnel_summary, clickstream.kpi_headline, clickstream.sessionize_events,
                                 clickstream.next_event, clickstream.sequence_events, clickstream.user_funnel_profile])
def test_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [clickstream.sessionize_events, clickstream.next_event, clickstream.sequence_events])
def test_windows_are_partitioned(spark, sf0001, job):
    """Ordered windows never gather all rows into one partition."""
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_bracketed_and_ranged_order_statistics_agree(spark, scale):
    from shopflow.operators import scoring

    base = os.path.join(data_root(), scale)
    metrics = rfm.rfm_metrics(
        read_events(spark, base, customers.RFM_INPUT), rfm.scope_ends(read_events(spark, base, customers.RFM_INPUT))
    )
    specs = [scoring.QuantileSpec("Recency", "r"), scoring.QuantileSpec("Monetary", "m")]
    stacked = scoring._stack(metrics, specs, [])
    a = scoring._edges_from_rows(scoring._order_statistics_by_brackets(stacked, 5, 10000).collect(), 5)
    b = scoring._edges_from_rows(scoring._order_statistics_by_ranges(stacked, 5).collect(), 5)
    assert a is not None and sorted(a) == sorted(b)
    # a coarse sketch still gives exact results, or falls back to the ranges
    c = scoring._edges_from_rows(scoring._order_statistics_by_brackets(stacked, 5, 50).collect(), 5)
    assert c is None or sorted(c) == sorted(b)
