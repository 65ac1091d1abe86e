import datetime as dt
from decimal import Decimal

import pytest

from shopflow.operators import funnel
from shopflow.plans import clickstream, customers
from shopflow.schemas import FACT_USER_EVENTS

from . import plain_funnel
from .conftest import assert_same_rows, sf_dir

V, C, K, P = "Product View", "Add to Cart", "Checkout Initiated", "Payment Completed"


def _events(spark, sessions):
    """Build event rows, one minute apart within each session."""
    rows, n = [], 0
    base = dt.datetime(2025, 1, 1, 10, 0)
    for session_id, user_id, steps in sessions:
        for i, (etype, value) in enumerate(steps):
            n += 1
            value = None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))
            rows.append((f"e{n}", user_id, session_id, base + dt.timedelta(minutes=i), etype, value))
    return spark.createDataFrame(rows, FACT_USER_EVENTS)


# small made-up sessions for the test, one per funnel situation
HAND_SESSIONS = [
    ("s1", "u1", [(V, 100), (C, 100), (K, 100), (P, 100)]),
    ("s2", "u1", [(V, 200), (C, 200), (V, 200), (K, 200), (P, 200)]),
    ("s3", "u2", [(V, 0)]),
    ("s4", "u2", [(V, 0), (C, 80), (C, 50)]),
    ("s5", "u3", [(V, 300), (C, 300), (K, 300), (K, 300)]),
    ("s6", "u4", [(P, 40)]),
    ("s7", "u5", [(C, 25)]),
    ("s8", "u5", [("X", 0)]),
]


def test_hand_sized_funnel(spark):
    out = funnel.events_funnel_summary(_events(spark, HAND_SESSIONS)).collect()[0]
    assert tuple(out) == (8, 5, 4, 3, 2, 60.0, Decimal("405.00"))


def test_empty_input_gives_zero_and_nulls(spark):
    out = funnel.events_funnel_summary(_events(spark, [])).collect()[0]
    assert tuple(out) == (0, None, None, None, None, None, None)


def test_shared_session_counts_once_but_sums_per_pair(spark):
    ev = _events(spark, [("s", "a", [(C, 10)]), ("s", "b", [(P, 0)])])
    out = funnel.events_funnel_summary(ev).collect()[0]
    assert out.total_sessions == 1
    assert out.lost_cart_gmv_inr == Decimal("10.00")


def test_flags_take_largest_cart_value(spark):
    flags = funnel.session_stage_flags(_events(spark, HAND_SESSIONS)).filter("session_id = 's4'").collect()[0]
    assert flags.final_cart_value == Decimal("80.00")
    assert (flags.visited_product, flags.added_to_cart, flags.initiated_checkout, flags.completed_payment) == (1, 1, 0, 0)


def test_flagship_small_scale(spark, sf0001):
    out = clickstream.funnel_summary(spark, sf0001)
    assert out.columns == list(funnel.SUMMARY_COLUMNS)
    assert out.count() == 1


REPORTS = [
    (clickstream.session_stage_flags, plain_funnel.stage_flags),
    (clickstream.funnel_summary, plain_funnel.funnel_summary),
    (clickstream.funnel_by_day, plain_funnel.funnel_by_day),
    (clickstream.lost_gmv_reconciliation, plain_funnel.lost_gmv_reconciliation),
    (clickstream.top_lost_gmv_users, plain_funnel.top_lost_gmv_users),
    (clickstream.user_funnel_profile, plain_funnel.user_funnel_profile),
    (clickstream.cohort_conversion, plain_funnel.cohort_conversion),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,plain", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_plain_python(spark, scale, job, plain):
    assert_same_rows(job(spark, sf_dir(scale)).collect(), plain(sf_dir(scale)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_by_segment_matches_plain_python(spark, scale):
    segments = {r.user_id: r.Customer_Segment for r in customers.rfm_segments(spark, sf_dir(scale)).collect()}
    expected = plain_funnel.funnel_by_segment(sf_dir(scale), segments)
    assert_same_rows(customers.funnel_by_segment(spark, sf_dir(scale)).collect(), expected)
