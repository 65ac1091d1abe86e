"""Data-quality reports over the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timeexpr import hours, interval_seconds
from shopflow.schemas import ID_MAX_CHARS, STAGE_MAX_CHARS, STAGES

CONTRACT_RULES = (
    "duplicate_event_id",
    "null_event_id",
    "null_user_id",
    "null_session_id",
    "null_event_timestamp",
    "null_event_type",
    "null_cart_value_inr",
    "long_event_id",
    "long_user_id",
    "long_session_id",
    "long_event_type",
    "unknown_event_type",
)


def event_contract_check(events: DataFrame) -> DataFrame:
    """Violations of the declared event schema, one row per rule (always twelve).

    All rules are evaluated in a single aggregate pass; lengths count
    characters, not bytes.
    """

    def too_long(c: str, limit: int):
        return F.count_if(F.col(c).isNotNull() & (F.length(c) > limit))

    counts = events.agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("duplicate_event_id"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in
          ("event_id", "user_id", "session_id", "event_timestamp", "event_type", "cart_value_inr")],
        too_long("event_id", ID_MAX_CHARS).alias("long_event_id"),
        too_long("user_id", ID_MAX_CHARS).alias("long_user_id"),
        too_long("session_id", ID_MAX_CHARS).alias("long_session_id"),
        too_long("event_type", STAGE_MAX_CHARS).alias("long_event_type"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*STAGES)).alias("unknown_event_type"),
    )
    return counts.select(*[F.col(r).cast("long").alias(r) for r in CONTRACT_RULES]).unpivot(
        [], list(CONTRACT_RULES), "rule", "violations"
    )


def late_event_report(events: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Per event date: distinct events, those received over the limit late, and the worst lateness.

    Lateness is received_at − event_timestamp; ``max_lateness_seconds`` is
    whole seconds rounded down, negative when a clock ran ahead.
    """
    ev = (
        events.filter(F.col("event_timestamp").isNotNull())
        .select("event_id", "event_timestamp", "received_at")
        .dropDuplicates(["event_id"])
    )
    lateness = F.col("received_at") - F.col("event_timestamp")
    return ev.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("received_at") > F.col("event_timestamp") + hours(late_after_hours)).cast("long").alias(
            "late_events"
        ),
        F.max(F.floor(interval_seconds(lateness))).cast("long").alias("max_lateness_seconds"),
    )
