"""The funnel reports worked out in plain Python, one event at a time, to compare the Spark jobs with."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

VIEW, CART, CHECKOUT, PAID = "Product View", "Add to Cart", "Checkout Initiated", "Payment Completed"


class Visit:
    """What one user did in one session."""

    def __init__(self, session, user):
        self.session, self.user = session, user
        self.stages, self.values, self.times, self.paid_at = set(), [], [], []

    def add(self, event):
        self.stages.add(event["event_type"])
        if event["cart_value_inr"] is not None:
            self.values.append(event["cart_value_inr"])
        if event["event_timestamp"] is not None:
            self.times.append(event["event_timestamp"])
            if event["event_type"] == PAID:
                self.paid_at.append(event["event_timestamp"])

    @property
    def value(self):
        return max(self.values, default=None)

    @property
    def abandoned(self):
        return CART in self.stages and PAID not in self.stages


def visits(base_dir: str) -> list[Visit]:
    found = {}
    for event in pq.read_table(os.path.join(base_dir, "user_events.parquet")).to_pylist():
        key = event["session_id"], event["user_id"]
        found.setdefault(key, Visit(*key)).add(event)
    return list(found.values())


def grouped(items, key) -> dict:
    out = defaultdict(list)
    for item in items:
        out[key(item)].append(item)
    return out


def lost_value(items) -> Decimal:
    return sum((v.value for v in items if v.abandoned and v.value is not None), Decimal(0))


def summary(items: list[Visit]) -> tuple:
    """The summary row of some visits, at least one."""

    def having(*stages):
        return sum(v.stages.issuperset(stages) for v in items)

    rate = None
    if having(VIEW):
        rate = float((Decimal(100 * having(PAID)) / having(VIEW)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    unknown = all(v.abandoned and v.value is None for v in items)
    return (
        len({v.session for v in items} - {None}), having(VIEW), having(VIEW, CART), having(CART, CHECKOUT),
        having(CHECKOUT, PAID), rate, None if unknown else lost_value(items),
    )


def stage_flags(base_dir: str) -> list[tuple]:
    return [
        (v.session, v.user, min(v.times, default=None), *(int(s in v.stages) for s in (VIEW, CART, CHECKOUT, PAID)), v.value)
        for v in visits(base_dir)
    ]


def funnel_summary(base_dir: str) -> list[tuple]:
    return [summary(visits(base_dir))]


def funnel_by_day(base_dir: str) -> list[tuple]:
    dated = [v for v in visits(base_dir) if v.times]
    return [(day, *summary(items)) for day, items in grouped(dated, lambda v: min(v.times).date()).items()]


def funnel_by_segment(base_dir: str, segments: dict[str, str]) -> list[tuple]:
    return [(name, *summary(items)) for name, items in grouped(visits(base_dir), lambda v: segments.get(v.user)).items()]


def lost_gmv_reconciliation(base_dir: str) -> list[tuple]:
    every = visits(base_dir)
    by_session, shared = Decimal(0), 0
    for items in grouped((v for v in every if v.session is not None), lambda v: v.session).values():
        stages = set().union(*(v.stages for v in items))
        if CART in stages and PAID not in stages:
            by_session += max((v.value for v in items if v.value is not None), default=0)
        shared += sum(v.user is not None for v in items) >= 2
    return [(lost_value(every), by_session, lost_value(every) - by_session, shared)]


def top_lost_gmv_users(base_dir: str) -> list[tuple]:
    abandoned = grouped((v for v in visits(base_dir) if v.user is not None and v.abandoned), lambda v: v.user)
    best = sorted((-lost_value(items), user, len(items)) for user, items in abandoned.items())[:100]
    return [(user, n, -lost, rank) for rank, (lost, user, n) in enumerate(best, 1)]


def user_funnel_profile(base_dir: str) -> list[tuple]:
    out = []
    for user, items in grouped((v for v in visits(base_dir) if v.user is not None), lambda v: v.user).items():
        times = [t for v in items for t in v.times]
        real = [v for v in items if v.session is not None]
        paying, abandoned = sum(PAID in v.stages for v in real), sum(v.abandoned for v in real)
        out.append((user, len(real), paying, abandoned, lost_value(real), min(times, default=None), max(times, default=None)))
    return out


def cohort_conversion(base_dir: str) -> list[tuple]:
    users = grouped((v for v in visits(base_dir) if v.user is not None), lambda v: v.user)

    def month(user):
        first = min((t for v in users[user] for t in v.paid_at), default=None)
        return first and first.date().replace(day=1)

    out = []
    for cohort, members in grouped(users, month).items():
        real = [v for user in members for v in users[user] if v.session is not None]
        viewing = [v for v in real if VIEW in v.stages]
        rate = sum(PAID in v.stages for v in viewing) / len(viewing) if viewing else None
        out.append((cohort, len(members), len(real), sum(PAID in v.stages for v in real), sum(v.abandoned for v in real),
                    lost_value(real), rate))
    return out
