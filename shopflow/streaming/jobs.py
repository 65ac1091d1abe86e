"""Streaming jobs: exactly-once ingest, live funnel, hourly counts, live sessions.

All four are views of one stream.  It stores each event of the feed once and writes small partial results for every
micro-batch: stage flags, counts by hour, and activity by user and half hour.  A view merges the partial results when it
is read, so rows may come in any order, and a late row corrects what was reported before.

Each job first catches up with the feed and then returns its view.  A later run on the same source goes on where the
last one stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.stages import stage_flag
from shopflow.functions.timeexpr import hour_start, hours, minutes
from shopflow.operators import funnel
from shopflow.schemas import ADD_TO_CART, CHECKOUT_INITIATED, PAYMENT_COMPLETED, PRODUCT_VIEW
from shopflow.streaming.feed import BATCH_BYTES, feed_files, follow_feed, stored_events

LATE_LIMIT_HOURS = 2
#: Activity is kept by half hours; a session's gap is never shorter, so events of one half hour share a session.
SPAN_MINUTES = 30

_FLAGS = {
    "visited_product": PRODUCT_VIEW,
    "added_to_cart": ADD_TO_CART,
    "initiated_checkout": CHECKOUT_INITIATED,
    "completed_payment": PAYMENT_COMPLETED,
}
_FLAG_FIELDS = ", ".join(f"{name} int" for name in _FLAGS)
_FLAG_SCHEMA = f"session_id string, user_id string, {_FLAG_FIELDS}, final_cart_value decimal(12,2)"
_HOUR_SCHEMA = "window_start timestamp_ntz, event_type string, events long"
_ACTIVITY_SCHEMA = (
    "user_id string, span timestamp_ntz, session_start timestamp_ntz, last_event_at timestamp_ntz, events long, "
    f"{_FLAG_FIELDS}, max_cart_value decimal(12,2)"
)


def _hourly_counts(events: DataFrame) -> DataFrame:
    """Events per hour and type that were received within the limit after the hour's end."""
    hour = hour_start(F.col("event_timestamp"))
    counted = events.filter(F.col("received_at") <= hour + hours(1 + LATE_LIMIT_HOURS))
    return counted.groupBy(hour.alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("events"))


def _activity(events: DataFrame) -> DataFrame:
    """What each user did in each half hour, by events received within the limit.

    However busy a user is, they have no more than 48 of these rows a day.
    """
    counted = events.filter(
        F.col("user_id").isNotNull() & (F.col("received_at") <= F.col("event_timestamp") + hours(LATE_LIMIT_HOURS))
    )
    half = F.when(F.minute("event_timestamp") < SPAN_MINUTES, 0).otherwise(SPAN_MINUTES)
    return counted.groupBy("user_id", (hour_start(F.col("event_timestamp")) + minutes(half)).alias("span")).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        *[F.max(stage_flag("event_type", stage)).alias(name) for name, stage in _FLAGS.items()],
        F.max("cart_value_inr").alias("max_cart_value"),
    )


def _merged_activity() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("last_event_at").alias("last_event_at"),
        F.sum("events").alias("events"),
        *[F.max(name).alias(name) for name in _FLAGS],
        F.max("max_cart_value").alias("max_cart_value"),
    ]


_SUMMARIES = {"flags": funnel.session_stage_flags, "hours": _hourly_counts, "activity": _activity}


def ingest_events(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The stored events of the feed, each event id once, however late or often its copies come."""
    results = follow_feed(spark, source, _SUMMARIES, batch_bytes)
    return stored_events(spark, results)


def live_funnel_summary(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The funnel summary over everything the feed has brought."""
    results = follow_feed(spark, source, _SUMMARIES, batch_bytes)
    flags = spark.read.schema(_FLAG_SCHEMA).parquet(f"{results}/flags")
    merged = flags.groupBy("session_id", "user_id").agg(
        *[F.max(name).alias(name) for name in _FLAGS], F.max("final_cart_value").alias("final_cart_value")
    )
    return funnel.funnel_summary(merged)


def hourly_stage_counts(
    spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES, only_closed: bool = False
) -> DataFrame:
    """Events per hour and event type, counting rows received within two hours of the hour's end.

    With ``only_closed``, hours are reported once the feed's latest ``received_at`` has passed that limit.  A counted
    row that comes later still corrects its hour.
    """
    results = follow_feed(spark, source, _SUMMARIES, batch_bytes)
    counts = (
        spark.read.schema(_HOUR_SCHEMA).parquet(f"{results}/hours")
        .groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))
        .select("window_start", (F.col("window_start") + hours(1)).alias("window_end"), "event_type", "events")
    )
    if only_closed:
        counts = counts.filter(F.col("window_end") + hours(LATE_LIMIT_HOURS) < F.lit(_latest(spark, results)))
    return counts


def session_windows(
    spark: SparkSession, source: str, gap_minutes: int = SPAN_MINUTES, batch_bytes: int = BATCH_BYTES,
    only_closed: bool = False,
) -> DataFrame:
    """User sessions, split where more than ``gap_minutes`` (30 or more) pass without an event.

    Counted events arrive at most two hours after they happened.  With ``only_closed``, sessions are reported once the
    feed's latest ``received_at`` is past the gap after their last event.  A counted event that comes later may still
    extend a session or join two.
    """
    if gap_minutes < SPAN_MINUTES:
        raise ValueError(f"gap_minutes must be at least {SPAN_MINUTES}, got {gap_minutes}")
    results = follow_feed(spark, source, _SUMMARIES, batch_bytes)
    spans = (
        spark.read.schema(_ACTIVITY_SCHEMA).parquet(f"{results}/activity")
        .groupBy("user_id", "span").agg(*_merged_activity())
    )
    in_order = Window.partitionBy("user_id").orderBy("span")
    starts = F.col("session_start") > F.lag("last_event_at").over(in_order) + minutes(gap_minutes)
    numbered = spans.withColumn("_starts", F.coalesce(starts.cast("int"), F.lit(1))).withColumn(
        "_session", F.sum("_starts").over(in_order)
    )
    sessions = numbered.groupBy("user_id", "_session").agg(*_merged_activity()).drop("_session")
    if only_closed:
        sessions = sessions.filter(F.col("last_event_at") + minutes(gap_minutes) < F.lit(_latest(spark, results)))
    return sessions


def _latest(spark: SparkSession, results: str):
    """The latest ``received_at`` that the feed has brought."""
    return stored_events(spark, results).agg(F.max("received_at")).first()[0]


def stream_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the exports folder's event feed exactly once per event id."""
    return ingest_events(spark, feed_files(base_dir))


def stream_funnel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live funnel summary over the exports folder's event feed."""
    return live_funnel_summary(spark, feed_files(base_dir))


def stream_hourly_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts per type over the exports folder's event feed."""
    return hourly_stage_counts(spark, feed_files(base_dir))


def stream_session_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live 30-minute-gap user sessions over the exports folder's event feed."""
    return session_windows(spark, feed_files(base_dir))


# --- the final results in DuckDB SQL over the whole feed -----------------------

HOURLY_STAGE_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, event_type, event_timestamp, received_at FROM user_events
            WHERE event_timestamp IS NOT NULL
              AND received_at <= date_trunc('hour', event_timestamp) + INTERVAL 3 HOUR)
SELECT date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*)::BIGINT AS events
FROM ev GROUP BY 1, 2, 3
"""

SESSION_WINDOWS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM user_events
            WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
              AND received_at <= event_timestamp + INTERVAL 2 HOUR),
o AS (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS prev FROM ev),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS n FROM o)
SELECT user_id, min(event_timestamp), max(event_timestamp), count(*)::BIGINT,
       max(CASE WHEN event_type = 'Product View' THEN 1 ELSE 0 END),
       max(CASE WHEN event_type = 'Add to Cart' THEN 1 ELSE 0 END),
       max(CASE WHEN event_type = 'Checkout Initiated' THEN 1 ELSE 0 END),
       max(CASE WHEN event_type = 'Payment Completed' THEN 1 ELSE 0 END),
       max(cart_value_inr)
FROM s GROUP BY user_id, n
"""

EVENT_INGEST_SQL = "SELECT DISTINCT * FROM user_events"
