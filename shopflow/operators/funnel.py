"""Session funnel: per-session stage flags and the one-row funnel summary.

A stage counts when it happened anywhere in the session, whatever the event
order, so a browsing loop (view, cart, view, checkout) is not mistaken for an
abandoned cart.  Flags are ``max`` aggregates, which Spark combines map-side,
so a session or user holding a large share of rows never lands whole in one
task, and repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.stages import stage_flag
from shopflow.schemas import (
    ADD_TO_CART,
    CHECKOUT_INITIATED,
    MONEY,
    MONEY_SUM,
    PAYMENT_COMPLETED,
    PRODUCT_VIEW,
)

FLAG_COLUMNS = ("visited_product", "added_to_cart", "initiated_checkout", "completed_payment")
_FLAG_STAGES = dict(zip(FLAG_COLUMNS, (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_INITIATED, PAYMENT_COMPLETED)))

SUMMARY_COLUMNS = (
    "total_sessions",
    "product_view_sessions",
    "cart_sessions",
    "checkout_sessions",
    "payment_sessions",
    "session_conversion_rate_pct",
    "lost_cart_gmv_inr",
)


def session_stage_flags(events: DataFrame, keys: Sequence[str] = ("session_id", "user_id")) -> DataFrame:
    """One row per distinct ``keys`` tuple (nulls form their own groups).

    ``session_start`` is the earliest timestamp, the four flags say whether
    each stage ever happened, and ``final_cart_value`` is the largest cart
    value seen (not the last one).
    """
    return events.groupBy(*keys).agg(
        F.min("event_timestamp").alias("session_start"),
        *[F.max(stage_flag("event_type", stage)).alias(name) for name, stage in _FLAG_STAGES.items()],
        F.max("cart_value_inr").cast(MONEY).alias("final_cart_value"),
    )


def _percent(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(part.cast("decimal(20,0)") * 100, whole.cast("decimal(20,0)")), 2).cast("double")


def summary_aggregates() -> list:
    """The funnel summary's aggregates over flag rows.

    Stage counts are adjacent pairs (view and cart, cart and checkout,
    checkout and payment), not cumulative.  The conversion rate divides all
    paying pairs by viewing pairs, so it may exceed 100.
    """
    viewed = F.sum("visited_product")
    paid = F.sum("completed_payment")

    def both(a: str, b: str):
        return F.sum(F.when((F.col(a) == 1) & (F.col(b) == 1), 1).otherwise(0))

    lost = F.when((F.col("added_to_cart") == 1) & (F.col("completed_payment") == 0), F.col("final_cart_value"))
    return [
        F.count_distinct("session_id").alias("total_sessions"),
        viewed.cast("long").alias("product_view_sessions"),
        both("visited_product", "added_to_cart").cast("long").alias("cart_sessions"),
        both("added_to_cart", "initiated_checkout").cast("long").alias("checkout_sessions"),
        both("initiated_checkout", "completed_payment").cast("long").alias("payment_sessions"),
        _percent(paid, viewed).alias("session_conversion_rate_pct"),
        F.sum(lost.otherwise(F.lit(0).cast(MONEY))).cast(MONEY_SUM).alias("lost_cart_gmv_inr"),
    ]


def funnel_summary(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise flag rows in one row (or one row per ``by`` group)."""
    if by:
        return flags.groupBy(*by).agg(*summary_aggregates())
    return flags.agg(*summary_aggregates())


def events_funnel_summary(events: DataFrame) -> DataFrame:
    """Funnel summary straight from event rows."""
    return funnel_summary(session_stage_flags(events))


def funnel_history(events: DataFrame) -> DataFrame:
    """The funnel summary as it stood at the end of each date on which rows were received.

    What a pair of session and user adds to the summary changes only on dates with rows of its own.  So each pair gives one
    row of changes per such date, and the reports are running totals of the changes per date: no report reads the events
    again.  Rows without an arrival time are in no report.
    """
    pair = ["session_id", "user_id"]
    received = events.filter(F.col("received_at").isNotNull()).withColumn("report_date", F.to_date("received_at"))
    daily = session_stage_flags(received, [*pair, "report_date"])
    dates = Window.partitionBy(*pair).orderBy("report_date")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select(
        *pair, "report_date", *[F.max(c).over(so_far).alias(c) for c in (*FLAG_COLUMNS, "final_cart_value")]
    )
    abandoned = (F.col("added_to_cart") == 1) & (F.col("completed_payment") == 0)
    parts = {
        "product_view_sessions": F.col("visited_product"),
        "cart_sessions": F.col("visited_product") * F.col("added_to_cart"),
        "checkout_sessions": F.col("added_to_cart") * F.col("initiated_checkout"),
        "payment_sessions": F.col("initiated_checkout") * F.col("completed_payment"),
        "paid": F.col("completed_payment"),
        "lost": F.when(abandoned, F.coalesce("final_cart_value", F.lit(0))).otherwise(0).cast(MONEY),
        # a summary of nothing but abandoned carts without a value has no lost value, rather than 0
        "valued": F.when(abandoned & F.col("final_cart_value").isNull(), 0).otherwise(1),
    }
    known = known.select(*pair, "report_date", *[part.alias(name) for name, part in parts.items()])
    changes = known.select(
        "report_date", F.lit(0).alias("total_sessions"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(dates), F.lit(0))).alias(c) for c in parts],
    )
    # a session counts from the first date that any of its users has
    first_dates = daily.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.min("report_date").alias("report_date"))
    changes = changes.unionByName(
        first_dates.select("report_date", F.lit(1).alias("total_sessions"), *[F.lit(0).alias(c) for c in parts])
    )
    per_date = changes.groupBy("report_date").agg(*[F.sum(c).alias(c) for c in ("total_sessions", *parts)])
    until = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per date
    totals = per_date.select("report_date", *[F.sum(c).over(until).alias(c) for c in ("total_sessions", *parts)])
    return totals.select(
        "report_date",
        *SUMMARY_COLUMNS[:5],
        _percent(F.col("paid"), F.col("product_view_sessions")).alias("session_conversion_rate_pct"),
        F.when(F.col("valued") > 0, F.col("lost")).cast(MONEY_SUM).alias("lost_cart_gmv_inr"),
    )


#: Each step of the funnel with the flags of the stages that it leads from and to.
STEPS = {
    "view to cart": ("visited_product", "added_to_cart"),
    "cart to checkout": ("added_to_cart", "initiated_checkout"),
    "checkout to payment": ("initiated_checkout", "completed_payment"),
}


def drop_alerts(flags: DataFrame, history_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Per date of session start and funnel step: how many went on, against the ``history_days`` days before.

    ``deviation`` is the distance of the day's rate from the expected one in standard errors of a day with as many
    sessions, so quiet days don't raise alarms by chance.  It is null where nothing is expected, or always or never going on.
    """
    sessions = flags.filter(F.col("session_start").isNotNull()).groupBy(F.to_date("session_start").alias("session_date"))
    counts = sessions.agg(
        *[F.struct(F.lit(step).alias("step"), F.sum(a).alias("entered"), F.sum(F.col(a) * F.col(b)).alias("continued")).alias(step)
          for step, (a, b) in STEPS.items()]
    )
    steps = counts.select("session_date", F.inline(F.array(*[F.col(f"`{step}`") for step in STEPS]))).filter("entered > 0")
    day = F.date_diff("session_date", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("step").orderBy(day).rangeBetween(-history_days, -1)  # one row per date
    expected = steps.withColumn("expected_rate", F.sum("continued").over(before) / F.sum("entered").over(before))
    error = F.sqrt(F.col("expected_rate") * (1 - F.col("expected_rate")) / F.col("entered"))
    deviation = F.when(error > 0, F.round((F.col("continued") / F.col("entered") - F.col("expected_rate")) / error, 6))
    return expected.withColumn("deviation", deviation).withColumn(
        "alert", F.coalesce(F.col("deviation") < -threshold, F.lit(False))
    )
