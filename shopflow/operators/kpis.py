"""Dashboard measures, over the whole table or per slice.

A dashboard measure sees only the rows of its slice, so a cart on one day
paid on the next is lost on the first day.  Each measure set is two grouped
aggregates: one per (slice, session) for the session measures, and one per
(slice, event) over payment rows for completed sales, where repeated event
ids must count once.  Both reduce map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.stages import is_stage, stage_flag
from shopflow.schemas import ADD_TO_CART, MONEY, MONEY_SUM, PAYMENT_COMPLETED, PRODUCT_VIEW

KPI_COLUMNS = (
    "session_conversion_rate",
    "accurate_lost_gmv_inr",
    "lost_gmv_display",
    "cart_abandonment_rate",
    "total_completed_gmv_inr",
)

CRORE = 10_000_000


def crore_display(amount: Column) -> Column:
    """'₹' + amount in crore rounded half away from zero to 2 places + ' Cr'."""
    crores = F.round(amount.cast(MONEY_SUM) / F.lit(CRORE), 2)
    return F.concat(F.lit("₹"), F.format_number(crores, 2), F.lit(" Cr"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))), F.lit(0.0))


def _session_flags(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whether each session, per ``keys``, viewed, carted and paid, and its largest cart value.

    Rows without a session form one group: they count toward no measure but still make their slice appear.
    """
    return events.groupBy(*keys, "session_id").agg(
        F.max(stage_flag("event_type", PRODUCT_VIEW)).alias("v"),
        F.max(stage_flag("event_type", ADD_TO_CART)).alias("c"),
        F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("p"),
        F.max("cart_value_inr").cast(MONEY).alias("value"),
    )


def _payment_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The value of all payments per ``keys``, each event id once."""
    return (
        events.filter(is_stage("event_type", PAYMENT_COMPLETED))
        .groupBy(*keys, "event_id")
        .agg(F.max("cart_value_inr").alias("value"))
        .groupBy(*keys)
        .agg(F.sum("value").alias("_completed"))
    )


def kpi_measures(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five measures for the whole frame, or per ``by`` slice.

    ``by`` must not contain ``event_type``: each measure fixes its own stage.
    """
    if "event_type" in by:
        raise ValueError("event_type cannot be a slice: every measure sets its own stage filter")
    return _measures(_session_flags(events, by), _payment_totals(events, by), list(by))


def kpi_measures_by_user_group(events: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """The five measures per group of users; ``groups`` has one row per ``user_id`` with its group ``by``.

    Events are summed up per user first, so that the join with the groups carries sessions, not events.  Users without a
    group, and events without a user, form a slice of their own.
    """
    flags = ("v", "c", "p", "value")
    sessions = _session_flags(events, ["user_id"]).join(groups, "user_id", "left").groupBy(by, "session_id")
    payments = _payment_totals(events, ["user_id"]).join(groups, "user_id", "left").groupBy(by)
    return _measures(
        sessions.agg(*[F.max(c).alias(c) for c in flags]), payments.agg(F.sum("_completed").alias("_completed")), [by]
    )


def _measures(sessions: DataFrame, payments: DataFrame, keys: list[str]) -> DataFrame:
    real = F.col("session_id").isNotNull()
    session_side = sessions.groupBy(*keys).agg(
        F.sum(F.when(real, F.col("v"))).alias("_viewed"),
        F.sum(F.when(real, F.col("c"))).alias("_carted"),
        F.sum(F.when(real, F.col("p"))).alias("_paid"),
        F.sum(F.when(real & (F.col("c") == 1) & (F.col("p") == 0), F.col("value"))).alias("_lost"),
    )
    if keys:
        joined = _left_join_null_safe(session_side, payments, keys)
    else:
        joined = _one_row(session_side, payments)
    zero = F.lit(0)
    lost = F.coalesce(F.col("_lost"), zero).cast(MONEY_SUM)
    viewed, carted, paid = (F.coalesce(F.col(c), zero) for c in ("_viewed", "_carted", "_paid"))
    return joined.select(
        *keys,
        _ratio(paid, viewed).alias("session_conversion_rate"),
        lost.alias("accurate_lost_gmv_inr"),
        crore_display(lost).alias("lost_gmv_display"),
        _ratio(carted - paid, carted).alias("cart_abandonment_rate"),
        F.coalesce(F.col("_completed"), zero).cast(MONEY_SUM).alias("total_completed_gmv_inr"),
    )


def _one_row(session_side: DataFrame, payments: DataFrame) -> DataFrame:
    """Both global aggregates are one row: attach the payment total as a scalar subquery."""
    return session_side.select("*", payments.select("_completed").scalar().alias("_completed"))


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where a null key matches a null key (a null slice)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
