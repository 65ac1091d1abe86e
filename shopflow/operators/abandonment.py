"""Session-level views of drop-off: abandoned carts, furthest stage, loops.

Sessions here are session ids alone (users ignored), as the dashboard counts
them.  Everything is one or two grouped aggregates, combined map-side, so a
hot session or user never needs all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.stages import is_stage, stage_flag, stage_rank
from shopflow.functions.timeexpr import interval_seconds, whole_days
from shopflow.schemas import (
    ADD_TO_CART,
    CHECKOUT_INITIATED,
    MONEY,
    MONEY_SUM,
    PAYMENT_COMPLETED,
    PRODUCT_VIEW,
    STAGES,
)
from shopflow.session import materialize


def session_outcomes(events: DataFrame) -> DataFrame:
    """Per non-null session id: start, stage flags, largest cart value, users."""
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max(stage_flag("event_type", PRODUCT_VIEW)).alias("viewed"),
            F.max(stage_flag("event_type", ADD_TO_CART)).alias("carted"),
            F.max(stage_flag("event_type", CHECKOUT_INITIATED)).alias("checked_out"),
            F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("paid"),
            F.max("cart_value_inr").cast(MONEY).alias("max_cart_value"),
            F.count_distinct("user_id").alias("users"),
            F.max(stage_rank("event_type")).alias("furthest_rank"),
        )
    )


def abandoned_cart_sessions(events: DataFrame) -> DataFrame:
    """Sessions with an 'Add to Cart' row and no 'Payment Completed' row."""
    return (
        session_outcomes(events)
        .filter((F.col("carted") == 1) & (F.col("paid") == 0))
        .select(
            "session_id",
            "session_start",
            F.col("max_cart_value").alias("lost_cart_value"),
            F.col("users").cast("long").alias("users"),
        )
    )


def next_payments(moments: DataFrame, payments: DataFrame) -> DataFrame:
    """``moments`` (``user_id``, ``at`` and others) with ``next_at``, the user's first payment after ``at``, or null.

    ``payments`` has ``user_id`` and ``at``, neither null.  Both sides are put in order by user and day, so no task
    orders more than a day of one user; where a day has no later payment, the first one of the user's following days
    counts, looked up among one row for each user and day.
    """
    day = F.to_date("at").alias("day")
    others = [c for c in moments.columns if c not in ("user_id", "at")]
    rows = moments.select("user_id", "at", day, F.struct(*others).alias("moment"), F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    no_moment = F.lit(None).cast(rows.schema["moment"].dataType).alias("moment")
    paid = payments.distinct().select("user_id", "at", day, no_moment, F.col("at").alias("paid_at"))
    # from the latest on; a payment at the very moment comes after it in this order, so it is not counted
    later_today = Window.partitionBy("user_id", "day").orderBy(F.desc("at"), F.col("paid_at").asc_nulls_first())
    today = rows.union(paid).withColumn("today", F.min("paid_at").over(later_today)).filter("moment is not null")
    later_days = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.select("user_id", "day", "paid_at").union(paid.select("user_id", "day", "paid_at"))
        .groupBy("user_id", "day").agg(F.min("paid_at").alias("first"))
        .select("user_id", "day", F.min("first").over(later_days).alias("later"))
    )
    return today.join(days, ["user_id", "day"]).select("user_id", "at", "moment.*", F.coalesce("today", "later").alias("next_at"))


def abandoned_cart_recovery(events: DataFrame) -> DataFrame:
    """For each abandoned cart the first payment that one of its session's users made afterwards, in any session.

    Returns ``session_id``, ``lost_cart_value``, ``last_event_at`` (the session's latest time), ``next_purchase_at`` and
    ``days_to_purchase`` in whole 24-hour periods.  A payment at the very time of the last event does not count.
    """
    visits = materialize(
        events.filter(F.col("session_id").isNotNull()).groupBy("session_id", "user_id").agg(
            F.max(stage_flag("event_type", ADD_TO_CART)).alias("carted"),
            F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("paid"),
            F.max("cart_value_inr").alias("value"),
            F.max("event_timestamp").alias("last"),
        ),
        "visits",
    )
    carts = materialize(
        visits.groupBy("session_id")
        .agg(F.max("carted").alias("carted"), F.max("paid").alias("paid"), F.max("value").alias("lost_cart_value"), F.max("last").alias("at"))
        .filter("carted = 1 and paid = 0").select("session_id", "lost_cart_value", "at"),
        "carts",
    )
    payments = events.filter(
        is_stage("event_type", PAYMENT_COMPLETED) & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select("user_id", F.col("event_timestamp").alias("at"))
    holders = visits.filter("user_id is not null").select("session_id", "user_id")
    moments = carts.filter("at is not null").join(holders, "session_id").select("user_id", "at", "session_id")
    found = next_payments(moments, payments).groupBy("session_id").agg(F.min("next_at").alias("next_purchase_at"))
    return carts.join(found, "session_id", "left").select(
        "session_id",
        "lost_cart_value",
        F.col("at").alias("last_event_at"),
        "next_purchase_at",
        whole_days(F.col("next_purchase_at") - F.col("at")).alias("days_to_purchase"),
    )


def lost_gmv_by_furthest_stage(events: DataFrame) -> DataFrame:
    """Abandoned sessions and their lost value, split by checkout reached or not."""
    spark = events.sparkSession
    stops = spark.createDataFrame([(ADD_TO_CART,), (CHECKOUT_INITIATED,)], "stopped_at string")
    per_stop = (
        session_outcomes(events)
        .filter((F.col("carted") == 1) & (F.col("paid") == 0))
        .groupBy(
            F.when(F.col("checked_out") == 1, F.lit(CHECKOUT_INITIATED)).otherwise(F.lit(ADD_TO_CART)).alias("stopped_at")
        )
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("max_cart_value").alias("lost"))
    )
    return stops.join(F.broadcast(per_stop), "stopped_at", "left").select(
        "stopped_at",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("lost", F.lit(0)).cast(MONEY_SUM).alias("lost_gmv_inr"),
    )


def furthest_stage_distribution(events: DataFrame) -> DataFrame:
    """Sessions per furthest stage reached ('none' when no stage), with shares."""
    spark = events.sparkSession
    labels = spark.createDataFrame(
        [("none", -1)] + [(s, i) for i, s in enumerate(STAGES)], "furthest_stage string, _rank int"
    )
    counts = (
        session_outcomes(events)
        .groupBy(F.coalesce("furthest_rank", F.lit(-1)).alias("_rank"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    joined = labels.join(F.broadcast(counts), "_rank", "left").select(
        "furthest_stage", "_rank", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")
    )
    total = joined.agg(F.sum("sessions")).scalar()
    return joined.select(
        "furthest_stage",
        "sessions",
        F.try_divide(F.col("sessions").cast("double"), F.when(total > 0, total)).alias("share"),
    )


def session_abandonment_rate(events: DataFrame, target: float = 0.70) -> DataFrame:
    """Share of sessions that never pay, beside the count a target rate implies.

    ``implied_abandoned_sessions`` is paid × target ÷ (1 − target) in exact
    decimal arithmetic, rounded half to even.
    """
    t = F.lit(str(target)).cast("decimal(10,4)")
    return (
        session_outcomes(events)
        .agg(F.count(F.lit(1)).alias("total_sessions"), F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("paid_sessions"))
        .select(
            "total_sessions",
            "paid_sessions",
            (F.col("total_sessions") - F.col("paid_sessions")).alias("unpaid_sessions"),
            F.try_divide(
                (F.col("total_sessions") - F.col("paid_sessions")).cast("double"),
                F.when(F.col("total_sessions") > 0, F.col("total_sessions").cast("double")),
            ).alias("abandonment_rate"),
            F.lit(target).cast("double").alias("target_rate"),
            F.bround(F.col("paid_sessions").cast("decimal(20,0)") * t / (F.lit(1) - t), 0).cast("long").alias(
                "implied_abandoned_sessions"
            ),
        )
    )


def browse_loop_share(events: DataFrame) -> DataFrame:
    """Checkout sessions that view a product after a cart and before a checkout.

    Per session the first cart and the last checkout are found by aggregate
    (order: timestamp, then event id); views are then joined against that one
    row per session, so no per-session sort is needed.
    """
    ev = events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    key = F.struct("event_timestamp", "event_id")
    bounds = ev.groupBy("session_id").agg(
        F.min(F.when(is_stage("event_type", ADD_TO_CART), key)).alias("_first_cart"),
        F.max(F.when(is_stage("event_type", CHECKOUT_INITIATED), key)).alias("_last_checkout"),
    )
    checkout_sessions = bounds.filter(F.col("_last_checkout").isNotNull())
    looping = (
        ev.filter(is_stage("event_type", PRODUCT_VIEW))
        .select("session_id", key.alias("_view"))
        .distinct()
        .join(checkout_sessions.filter(F.col("_first_cart").isNotNull()), "session_id")
        .filter((F.col("_view") > F.col("_first_cart")) & (F.col("_view") < F.col("_last_checkout")))
        .select("session_id")
        .distinct()
    )
    n_loop = looping.agg(F.count(F.lit(1))).scalar()
    return checkout_sessions.agg(F.count(F.lit(1)).alias("checkout_sessions"), n_loop.alias("looping_sessions")).select(
        "checkout_sessions",
        "looping_sessions",
        F.try_divide(
            F.col("looping_sessions").cast("double"),
            F.when(F.col("checkout_sessions") > 0, F.col("checkout_sessions").cast("double")),
        ).alias("loop_share"),
    )


def naive_abandonment_audit(next_events: DataFrame) -> DataFrame:
    """Compare a next-event abandonment rule with the session-level one.

    Flagged: some cart event is followed by anything but a checkout, or by
    nothing.  Abandoned: a cart and no payment anywhere in the session.
    """
    per_session = next_events.groupBy("session_id").agg(
        F.max(
            F.when(
                is_stage("event_type", ADD_TO_CART)
                & (F.col("next_event_type").isNull() | ~is_stage("next_event_type", CHECKOUT_INITIATED)),
                1,
            ).otherwise(0)
        ).alias("flagged"),
        F.max(stage_flag("event_type", ADD_TO_CART)).alias("carted"),
        F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("paid"),
    )
    flagged = F.col("flagged") == 1
    abandoned = (F.col("carted") == 1) & (F.col("paid") == 0)
    return per_session.agg(
        F.count_if(flagged).alias("flagged_sessions"),
        F.count_if(flagged & (F.col("paid") == 1)).alias("flagged_but_paid"),
        F.count_if(abandoned).alias("abandoned_sessions"),
        F.count_if(abandoned & ~flagged).alias("missed_abandoned"),
    )


def _pair_flags(events: DataFrame) -> DataFrame:
    """Per (session, user) pair: cart and payment flags and largest cart value."""
    return events.groupBy("session_id", "user_id").agg(
        F.max(stage_flag("event_type", ADD_TO_CART)).alias("carted"),
        F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("paid"),
        F.max("cart_value_inr").cast(MONEY).alias("value"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )


def lost_gmv_reconciliation(events: DataFrame) -> DataFrame:
    """Lost cart value per (session, user) pair against per session, and why they differ.

    One aggregate by pair feeds both definitions: the pair sum directly, and
    a second aggregate by session for the dashboard's definition and for the
    count of sessions shared by two or more users.
    """
    pairs = _pair_flags(events)
    zero = F.lit(0).cast(MONEY)
    abandoned_pair = (F.col("carted") == 1) & (F.col("paid") == 0)
    sql_side = pairs.agg(
        F.coalesce(F.sum(F.when(abandoned_pair, F.col("value")).otherwise(zero)), F.lit(0)).cast(MONEY_SUM).alias(
            "sql_lost_gmv_inr"
        )
    )
    sessions = (
        pairs.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max("carted").alias("carted"),
            F.max("paid").alias("paid"),
            F.max("value").alias("value"),
            F.count("user_id").alias("users"),
        )
    )
    dash_side = sessions.agg(
        F.struct(
            F.coalesce(F.sum(F.when(abandoned_pair, F.col("value"))), F.lit(0)).cast(MONEY_SUM).alias("lost"),
            F.count_if(F.col("users") >= 2).alias("shared"),
        )
    ).scalar()
    return sql_side.select(
        "sql_lost_gmv_inr",
        dash_side["lost"].alias("dashboard_lost_gmv_inr"),
        dash_side["shared"].alias("shared_sessions"),
    ).select(
        "sql_lost_gmv_inr",
        "dashboard_lost_gmv_inr",
        (F.col("sql_lost_gmv_inr") - F.col("dashboard_lost_gmv_inr")).cast(T.DecimalType(23, 2)).alias("difference"),
        F.col("shared_sessions").cast("long").alias("shared_sessions"),
    )


def top_lost_gmv_users(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most lost cart value (ties by user id).

    A top-k over per-user sums: each task keeps its best ``k`` and only those
    are merged, so the ranking never gathers all users in one place.
    """
    pairs = _pair_flags(events.filter(F.col("user_id").isNotNull()))
    per_user = (
        pairs.filter((F.col("carted") == 1) & (F.col("paid") == 0))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("abandoned_sessions"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM).alias("lost_gmv_inr"),
        )
    )
    top = per_user.orderBy(F.desc("lost_gmv_inr"), F.asc("user_id")).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("lost_gmv_inr"), F.asc("user_id"))).cast("int")
    ).select("user_id", F.col("abandoned_sessions").cast("long"), "lost_gmv_inr", "rank")


def user_funnel_profile(events: DataFrame) -> DataFrame:
    """Per user: sessions, paying and abandoned pairs, lost value, first and last activity."""
    pairs = _pair_flags(events.filter(F.col("user_id").isNotNull()))
    has_session = F.col("session_id").isNotNull()
    abandoned = has_session & (F.col("carted") == 1) & (F.col("paid") == 0)
    return pairs.groupBy("user_id").agg(
        F.count("session_id").cast("long").alias("sessions"),
        F.count_if(has_session & (F.col("paid") == 1)).cast("long").alias("paying_sessions"),
        F.count_if(abandoned).cast("long").alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(abandoned, F.col("value"))), F.lit(0)).cast(MONEY_SUM).alias("lost_gmv_inr"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )


def session_duration_distribution(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Session length and size per furthest stage reached ('none' when no stage).

    Per non-null session id: the seconds from its first to its last event
    (rows with a timestamp), and its distinct events.  Per furthest stage:
    sessions, mean and approximate median duration (rank error at most
    1/accuracy), and mean events.  Always five rows.
    """
    spark = events.sparkSession
    labels = spark.createDataFrame(
        [("none", -1)] + [(s, i) for i, s in enumerate(STAGES)], "furthest_stage string, _rank int"
    )
    per_session = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(stage_rank("event_type")).alias("_r"),
            F.min("event_timestamp").alias("_first"),
            F.max("event_timestamp").alias("_last"),
            F.count_distinct("event_id").alias("_events"),
        )
        .select(
            F.coalesce("_r", F.lit(-1)).alias("_rank"),
            interval_seconds(F.col("_last") - F.col("_first")).cast("double").alias("_seconds"),
            "_events",
        )
    )
    stats = per_session.groupBy("_rank").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("_seconds").alias("avg_duration_seconds"),
        F.percentile_approx("_seconds", 0.5, accuracy).alias("median_duration_seconds"),
        F.avg(F.col("_events").cast("double")).alias("avg_events"),
    )
    return labels.join(F.broadcast(stats), "_rank", "left").select(
        "furthest_stage",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        "avg_duration_seconds",
        F.col("median_duration_seconds").cast("double").alias("median_duration_seconds"),
        "avg_events",
    )


def cohort_conversion(events: DataFrame) -> DataFrame:
    """Funnel outcomes of users grouped by the month of their first payment.

    A user's cohort is the calendar month of their earliest 'Payment
    Completed' event with a timestamp; users who never paid form the null
    cohort.  Per cohort: users, their (session, user) pairs with a session,
    paying and abandoned pairs, lost cart value of the abandoned pairs, and
    the share of viewing pairs that paid.  Shows whether newer buyers
    abandon more than older ones.
    """
    with_user = events.filter(F.col("user_id").isNotNull())
    cohorts = (
        with_user.filter(is_stage("event_type", PAYMENT_COMPLETED) & F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.trunc(F.min("event_timestamp"), "month").alias("cohort_month"))
    )
    pairs = with_user.groupBy("session_id", "user_id").agg(
        F.max(stage_flag("event_type", PRODUCT_VIEW)).alias("viewed"),
        F.max(stage_flag("event_type", ADD_TO_CART)).alias("carted"),
        F.max(stage_flag("event_type", PAYMENT_COMPLETED)).alias("paid"),
        F.max("cart_value_inr").cast(MONEY).alias("value"),
    )
    tagged = pairs.join(cohorts, "user_id", "left")
    real = F.col("session_id").isNotNull()
    abandoned = real & (F.col("carted") == 1) & (F.col("paid") == 0)
    viewing = F.count_if(real & (F.col("viewed") == 1))
    paying_viewers = F.count_if(real & (F.col("viewed") == 1) & (F.col("paid") == 1))
    return tagged.groupBy("cohort_month").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(real).cast("long").alias("sessions"),
        F.count_if(real & (F.col("paid") == 1)).cast("long").alias("paying_sessions"),
        F.count_if(abandoned).cast("long").alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(abandoned, F.col("value"))), F.lit(0)).cast(MONEY_SUM).alias("lost_gmv_inr"),
        F.try_divide(paying_viewers.cast("double"), F.when(viewing > 0, viewing.cast("double"))).alias(
            "conversion_rate"
        ),
    )
