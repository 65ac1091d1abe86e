"""Hand-sized cases with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.functions.timeexpr import whole_days
from shopflow.operators import abandonment, events as event_ops, kpis, orders, rfm
from shopflow.operators.scoring import add_quantile_score, threshold_score
from shopflow.schemas import FACT_USER_EVENTS

from .test_funnel import HAND_SESSIONS, _events

SCORE_VECTORS = [
    ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10], 5, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
    ([7, 7, 7, 7], 5, [3, 3, 3, 3]),
    ([1, 1, 1, 1, 1, 1, 1, 1, 1, 100], 5, [3] * 10),
    ([10, 20], 5, [1, 5]),
    ([10, 20, 30], 5, [1, 3, 5]),
    ([1, 1, 1, 1, 1, 1, 1, 1, 2, 3], 5, [1, 1, 1, 1, 1, 1, 1, 1, 5, 5]),
    ([1, 1, 1, 1, 1, 2, 3, 4, 5, 6], 5, [1, 1, 1, 1, 1, 1, 3, 3, 5, 5]),
    ([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], 5, [1, 1, 1, 1, 2, 2, 4, 4, 5, 5]),
    ([1, 1, 1, 1, 2, 3, 4, 5, 6], 4, [1, 1, 1, 1, 1, 2, 2, 4, 4]),
]


@pytest.mark.parametrize("values,q,expected", SCORE_VECTORS)
def test_quantile_score_vectors(spark, values, q, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    out = add_quantile_score(df, "v", "s", q=q).orderBy("i").collect()
    assert [r.s for r in out] == expected
    desc = add_quantile_score(df, "v", "s", q=q, ascending=False).orderBy("i").collect()
    assert [r.s for r in desc] == [q + 1 - e if len(set(values)) > 1 and len(set(expected)) > 1 else e for e in expected]


def test_quantile_score_nulls_and_groups(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("a", 3, 30), ("b", 4, 7), ("b", 5, None)]
    df = spark.createDataFrame(rows, "g string, i int, v long")
    out = {r.i: r.s for r in add_quantile_score(df, "v", "s", group_cols=["g"]).collect()}
    assert out == {1: 1, 2: 3, 3: 5, 4: 3, 5: None}


def test_threshold_score(spark):
    df = spark.createDataFrame([(f,) for f in (0, 1, 2, 3, 4, 5, 7, 8, 100)], "f long")
    out = [r.s for r in df.select(threshold_score(F.col("f")).alias("s")).collect()]
    assert out == [None, 1, 2, 3, 3, 4, 4, 5, 5]


GRID = {
    (5, 1): "New Buyers", (5, 2): "Need Attention", (5, 3): "Loyal Customers", (5, 4): "Champions",
    (5, 5): "Champions", (4, 1): "New Buyers", (4, 2): "Need Attention", (4, 3): "Loyal Customers",
    (4, 4): "Champions", (4, 5): "Champions", (3, 1): "Need Attention", (3, 2): "Need Attention",
    (3, 3): "Loyal Customers", (3, 4): "Loyal Customers", (3, 5): "Loyal Customers", (2, 1): "Hibernating",
    (2, 2): "Hibernating", (2, 3): "At Risk", (2, 4): "At Risk", (2, 5): "At Risk", (1, 1): "Hibernating",
    (1, 2): "Hibernating", (1, 3): "At Risk", (1, 4): "At Risk", (1, 5): "At Risk",
}


def test_segment_grid(spark):
    df = spark.createDataFrame(list(GRID), "r int, f int")
    out = {(r.r, r.f): r.s for r in df.select("r", "f", rfm.segment_of(F.col("r"), F.col("f")).alias("s")).collect()}
    assert out == GRID
    assert df.select(rfm.segment_of(F.col("r"), F.lit(None).cast("int")).alias("s")).first().s is None


def test_rfm_window_and_recency(spark):
    t = dt.datetime
    pay = "Payment Completed"
    rows = [
        ("1", "a", "sa", t(2024, 12, 30, 13, 0), pay, Decimal("100.00")),
        ("2", "b", "sb", t(2024, 12, 1, 12, 0), pay, Decimal("150.00")),
        ("3", "b", "sb", t(2024, 12, 1, 12, 5), pay, Decimal("150.00")),
        ("3", "b", "sb", t(2024, 12, 1, 12, 5), pay, Decimal("150.00")),
        ("4", "c", "sc", t(2024, 1, 2, 12, 0), pay, Decimal("200.00")),
        ("5", "d", "sd", t(2024, 1, 2, 11, 59, 59), pay, Decimal("500.00")),
        ("6", "e", "se", t(2024, 12, 31, 12, 0), "Product View", Decimal("0.00")),
    ]
    out = {r.user_id: r for r in rfm.rfm_segments(spark.createDataFrame(rows, FACT_USER_EVENTS)).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["a"].Recency, out["a"].Frequency, out["a"].Monetary) == (1, 1, Decimal("100.00"))
    assert (out["b"].Recency, out["b"].Frequency, out["b"].Monetary) == (30, 1, Decimal("300.00"))
    assert (out["c"].Recency, out["c"].Frequency, out["c"].Monetary) == (365, 1, Decimal("200.00"))
    assert (out["a"].RFM_Score, out["a"].Customer_Segment) == ("511", "New Buyers")
    assert (out["b"].RFM_Score, out["b"].Customer_Segment) == ("315", "Need Attention")
    assert (out["c"].RFM_Score, out["c"].Customer_Segment) == ("113", "Hibernating")


def test_whole_days_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 45)),
             (dt.datetime(2025, 1, 1, 23, 0), dt.datetime(2025, 1, 3, 1, 0))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r.d for r in df.select(whole_days(F.col("b") - F.col("a")).alias("d")).collect()] == [1, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_crore_display(spark):
    df = spark.createDataFrame([(Decimal("210500000.00"),), (Decimal("1250000.00"),), (Decimal("12345000000.00"),)],
                               "x decimal(22,2)")
    assert [r.d for r in df.select(kpis.crore_display(F.col("x")).alias("d")).collect()] == [
        "₹21.05 Cr", "₹0.13 Cr", "₹1,234.50 Cr"]


def test_dashboard_measures_on_hand_sessions(spark):
    ev = _events(spark, HAND_SESSIONS)
    k = kpis.kpi_measures(ev).collect()[0]
    assert k.session_conversion_rate == pytest.approx(0.6)
    assert k.accurate_lost_gmv_inr == Decimal("405.00")
    assert k.cart_abandonment_rate == pytest.approx(0.4)
    assert k.total_completed_gmv_inr == Decimal("340.00")
    assert {r.session_id for r in abandonment.abandoned_cart_sessions(ev).collect()} == {"s4", "s5", "s7"}
    rate = abandonment.session_abandonment_rate(ev).collect()[0]
    assert rate.abandonment_rate == pytest.approx(0.625)
    audit = abandonment.naive_abandonment_audit(event_ops.next_event(ev)).collect()[0]
    assert (audit.flagged_sessions, audit.flagged_but_paid, audit.abandoned_sessions, audit.missed_abandoned) == (3, 1, 3, 1)
    loops = abandonment.browse_loop_share(ev).collect()[0]
    assert (loops.checkout_sessions, loops.looping_sessions) == (3, 1)


def test_shared_session_lost_value_differs_by_definition(spark):
    ev = _events(spark, [("s", "a", [("Add to Cart", 10)]), ("s", "b", [("Payment Completed", 0)])])
    rec = abandonment.lost_gmv_reconciliation(ev).collect()[0]
    assert (rec.sql_lost_gmv_inr, rec.dashboard_lost_gmv_inr, rec.shared_sessions) == (Decimal("10.00"), Decimal("0.00"), 1)


def test_order_preparation_hand_case(spark):
    ts = dt.datetime(2025, 5, 1, 10, 0)
    raw = spark.createDataFrame(
        [("o1", "c1", ts), ("o2", "c2", ts), ("o3", "c3", ts), ("o4", "c4", ts), ("o1", "c1", ts)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
    )
    pay = spark.createDataFrame(
        [("o1", 1, Decimal("10.00")), ("o1", 2, Decimal("5.50")), ("o1", 2, Decimal("5.50")), ("o2", 1, Decimal("20.00")),
         ("o4", 1, Decimal("7.00")), ("o9", 1, Decimal("1.00"))],
        "order_id string, payment_sequential int, payment_value decimal(12,2)",
    )
    cust = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p2")], "customer_id string, customer_unique_id string")
    fact = orders.build_order_fact(raw, pay, cust)
    got = {r.order_id: (r.user_id, r.transaction_amount_inr) for r in fact.collect()}
    assert got == {"o1": ("p1", Decimal("15.50")), "o2": ("p1", Decimal("20.00"))}
    conv = {r.order_id: r.transaction_amount_inr for r in orders.convert_currency(fact).collect()}
    assert conv == {"o1": Decimal("294.50"), "o2": Decimal("380.00")}
    rejects = {r.order_id: r.reason for r in orders.order_fact_rejects(raw, pay, cust).collect()}
    assert rejects == {"o3": "no_payment", "o4": "unknown_customer", "o9": "orphan_payment"}


def test_backfill_expands_and_flags_recover_stages(spark):
    conv = spark.createDataFrame(
        [("b", "u1", dt.datetime(2025, 1, 1), Decimal("10.00")), ("a", "u2", dt.datetime(2025, 1, 2), Decimal("20.00"))],
        "order_id string, user_id string, order_timestamp timestamp_ntz, transaction_amount_inr decimal(22,2)",
    )
    ev = event_ops.orders_to_events(conv, loops=F.col("order_id") == "b").orderBy("event_id").collect()
    assert [r.event_id for r in ev] == [f"EVT_{900000 + i}" for i in range(9)]
    assert [r.event_type for r in ev[:4]] == ["Product View", "Add to Cart", "Checkout Initiated", "Payment Completed"]
    assert ev[4].session_id == "SES_b" and [r.event_type for r in ev[4:]][2] == "Product View"
    assert ev[5].event_timestamp - ev[4].event_timestamp == dt.timedelta(minutes=3)
