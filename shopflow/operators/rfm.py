"""Recency, frequency and monetary scoring of buyers, and segment rules.

Only 'Payment Completed' rows count.  The snapshot is the latest event of
any type in scope plus one day, and the look-back window's lower bound is
inclusive.  Frequency counts distinct paying sessions, Monetary sums every
distinct payment row, and Recency counts whole 24-hour periods from the last
payment to the snapshot.  Monetary never affects the segment.

All functions take optional ``group_cols``, naming independent scoring runs
(for example a month or a cut-off) that are computed together: metrics are
one grouped aggregate and scores are computed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.stages import is_stage
from shopflow.functions.timeexpr import days, whole_days
from shopflow.operators.scoring import QuantileSpec, add_quantile_scores, threshold_score
from shopflow.schemas import PAYMENT_COMPLETED

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
NEW_BUYERS = "New Buyers"
AT_RISK = "At Risk"
HIBERNATING = "Hibernating"
NEED_ATTENTION = "Need Attention"
SEGMENTS = (CHAMPIONS, LOYAL, NEW_BUYERS, AT_RISK, HIBERNATING, NEED_ATTENTION)

RFM_COLUMNS = (
    "user_id",
    "Frequency",
    "Monetary",
    "Recency",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Customer_Segment",
)


def scope_ends(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Latest non-null event time per group: the last moment each run sees."""
    ev = events.filter(F.col("event_timestamp").isNotNull())
    if group_cols:
        return ev.groupBy(*group_cols).agg(F.max("event_timestamp").alias("scope_end"))
    return ev.agg(F.max("event_timestamp").alias("scope_end"))


def rfm_metrics(
    payments: DataFrame,
    ends: DataFrame,
    lookback_days: int = 365,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Frequency, Monetary and Recency per (group, user).

    ``payments`` are event rows (any type; only payments are kept) already
    tagged with ``group_cols``; ``ends`` has one row per group with
    ``scope_end``.  A payment counts for a group when it lies in
    [scope_end + 1 day - lookback, scope_end].  Rows repeating an event id
    count once.
    """
    keys = list(group_cols)
    snap = F.col("scope_end") + days(1)
    paid = payments.filter(is_stage("event_type", PAYMENT_COMPLETED) & F.col("user_id").isNotNull())
    if keys:
        # one row per scoring run, so broadcasting it is bounded by the number of runs
        scoped = paid.join(F.broadcast(ends), keys)
    else:
        scoped = paid.withColumn("scope_end", ends.select("scope_end").scalar())
    in_window = scoped.filter(
        (F.col("event_timestamp") >= snap - days(lookback_days)) & (F.col("event_timestamp") <= F.col("scope_end"))
    )
    distinct_payments = in_window.groupBy(*keys, "user_id", "event_id").agg(
        F.max("session_id").alias("session_id"),
        F.max("cart_value_inr").alias("value"),
        F.max("event_timestamp").alias("ts"),
        F.max("scope_end").alias("scope_end"),
    )
    per_user = distinct_payments.groupBy(*keys, "user_id").agg(
        F.count_distinct("session_id").alias("Frequency"),
        F.sum("value").alias("_monetary"),
        F.max("ts").alias("_last"),
        F.max("scope_end").alias("scope_end"),
    )
    return per_user.select(
        *keys,
        "user_id",
        F.col("Frequency").cast("long").alias("Frequency"),
        F.coalesce(F.col("_monetary"), F.lit(0).cast(per_user.schema["_monetary"].dataType)).alias("Monetary"),
        whole_days(snap - F.col("_last")).alias("Recency"),
    )


def segment_of(r: Column, f: Column) -> Column:
    """The first matching rule on R and F scores; null when F is null."""
    return (
        F.when(f.isNull() | r.isNull(), F.lit(None).cast("string"))
        .when((r >= 4) & (f >= 4), F.lit(CHAMPIONS))
        .when((r >= 3) & (f >= 3), F.lit(LOYAL))
        .when((r >= 4) & (f == 1), F.lit(NEW_BUYERS))
        .when((r <= 2) & (f >= 3), F.lit(AT_RISK))
        .when((r <= 2) & (f <= 2), F.lit(HIBERNATING))
        .otherwise(F.lit(NEED_ATTENTION))
    )


def score_rfm(metrics: DataFrame, group_cols: Sequence[str] = (), q: int = 5) -> DataFrame:
    """Add R, F, M scores, the three-digit code and the segment.

    R is the quantile score of Recency reversed (recent is better), M the
    quantile score of Monetary, F the fixed thresholds 1, 2, 3-4, 5-7, 8+.
    """
    keys = list(group_cols)
    scored = add_quantile_scores(
        metrics,
        [QuantileSpec("Recency", "R_Score", ascending=False), QuantileSpec("Monetary", "M_Score")],
        q=q,
        group_cols=keys,
    )
    r, f, m = F.col("R_Score"), threshold_score(F.col("Frequency")), F.col("M_Score")
    return scored.withColumn("F_Score", f).select(
        *keys,
        "user_id",
        "Frequency",
        "Monetary",
        "Recency",
        "R_Score",
        "F_Score",
        "M_Score",
        F.concat(r.cast("string"), F.col("F_Score").cast("string"), m.cast("string")).alias("RFM_Score"),
        segment_of(r, F.col("F_Score")).alias("Customer_Segment"),
    )


def rfm_segments(events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Score every buyer with a payment in the look-back window."""
    return score_rfm(rfm_metrics(events, scope_ends(events), lookback_days))


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per non-null segment, largest first, then by name."""
    return (
        rfm.filter(F.col("Customer_Segment").isNotNull())
        .groupBy("Customer_Segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("Customer_Segment"))
    )


def score_grid(rfm: DataFrame) -> DataFrame:
    """Customers per (R, F) score pair, with the segment the pair maps to."""
    return (
        rfm.filter(F.col("F_Score").isNotNull())
        .groupBy("R_Score", "F_Score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("R_Score", "F_Score", segment_of(F.col("R_Score"), F.col("F_Score")).alias("Customer_Segment"), "customers")
    )


def segment_value_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, total and mean spend, mean recency and frequency."""
    return (
        rfm.filter(F.col("Customer_Segment").isNotNull())
        .groupBy("Customer_Segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("Monetary").alias("monetary_total"),
            F.avg(F.col("Monetary").cast("double")).alias("avg_monetary"),
            F.avg(F.col("Recency").cast("double")).alias("avg_recency_days"),
            F.avg(F.col("Frequency").cast("double")).alias("avg_frequency"),
        )
    )
