"""Event-log operators: conforming, sessionizing, ordering and renumbering.

Per-key orderings (events of a user or of a session) are windows partitioned
by the key *and* an hourly time bucket, so one hot user or session cannot put
its whole history into a single sort.  Bucket boundaries are stitched back
together with small per-bucket summaries (one row per key and hour), which is
exact because a bucket's first event only needs the last event before it.
Redelivered copies are collapsed by a distinct aggregate first, which Spark
combines map-side, so even a huge group of copies never reaches one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.labels import canonical_stage
from shopflow.functions.timeexpr import hour_start, minutes
from shopflow.operators.ordering import with_global_position
from shopflow.schemas import (
    ADD_TO_CART,
    CHECKOUT_INITIATED,
    EVENT_COLUMNS,
    MONEY,
    PAYMENT_COMPLETED,
    PRODUCT_VIEW,
    STAGES,
)

_BUCKET = "_bucket"


def conform_events(events: DataFrame) -> DataFrame:
    """Conform feed rows to the warehouse event schema.

    Stage labels are canonicalised (see :mod:`shopflow.functions.labels`),
    a missing cart value becomes 0.00, and the six warehouse columns come out
    in their declared order and types.  Running it twice changes nothing.
    """
    # missing labels need no mapping either
    canonical = F.col("event_type").isNull() | F.col("event_type").isin(*STAGES)
    cols = [c for c in EVENT_COLUMNS if c != "event_type"]
    known = events.filter(canonical)
    other = events.filter(~canonical).withColumn(
        "event_type", canonical_stage(F.col("event_type"))
    )
    return known.unionByName(other).select(
        *[F.col(c) for c in cols[:4]],
        F.col("event_type"),
        F.coalesce(F.col("cart_value_inr"), F.lit(0).cast(MONEY)).cast(MONEY).alias("cart_value_inr"),
    ).select(*EVENT_COLUMNS)


def warehouse_events(events: DataFrame) -> DataFrame:
    """The six warehouse columns with the declared default: null cart value is 0.00.

    Text is kept byte for byte; no label mapping.
    """
    return events.select(
        *[F.col(c) for c in EVENT_COLUMNS if c != "cart_value_inr"],
        F.coalesce(F.col("cart_value_inr"), F.lit(0).cast(MONEY)).cast(MONEY).alias("cart_value_inr"),
    ).select(*EVENT_COLUMNS)


def _hour_bucket(ts: str = "event_timestamp") -> Column:
    return hour_start(F.col(ts))


def _bucketed(ev: DataFrame) -> DataFrame:
    """Add the hour bucket, stating that it is never null.

    The explicit filter matches the one the optimiser infers for the join
    back to the bucket summaries, so both branches share one scan and one
    shuffle (the exchange is reused) instead of reading the events twice.
    """
    return ev.withColumn(_BUCKET, _hour_bucket()).filter(F.col(_BUCKET).isNotNull())


def sessionize(events: DataFrame, gap_minutes: int = 30, key: str = "user_id") -> DataFrame:
    """Derive session ids from inactivity gaps, per ``key``.

    Events with a null key or timestamp are left out and repeated event ids
    count once.  An event starts a new session when it is the key's first or
    comes more than ``gap_minutes`` after the previous event (ordered by
    timestamp, then event id); a gap of exactly the limit stays in the
    session.  ``derived_session_id`` is the key, a dash and the 1-based
    session number.
    """
    gap = minutes(gap_minutes)
    ev = _bucketed(
        events.filter(F.col(key).isNotNull() & F.col("event_timestamp").isNotNull())
        .select("event_id", key, "event_timestamp")
        .distinct()
    )
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy("event_timestamp", "event_id")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_ts = F.lag("event_timestamp").over(in_bucket)
    e1 = ev.select(
        "*",
        F.lag("event_id").over(in_bucket).alias("_prev_id"),
        (prev_ts.isNotNull() & (F.col("event_timestamp") > prev_ts + gap)).cast("int").alias("_inner_start"),
    ).withColumn("_run", F.sum("_inner_start").over(running))
    per_bucket = e1.groupBy(key, _BUCKET).agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.sum("_inner_start").alias("_inner"),
    )
    across = Window.partitionBy(key).orderBy(_BUCKET)
    prev_last = F.lag("_last").over(across)
    per_bucket = per_bucket.select(
        "*", (prev_last.isNull() | (F.col("_first") > prev_last + gap)).cast("long").alias("_opens")
    ).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner")).over(across.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        e1.join(per_bucket.select(key, _BUCKET, "_opens", "_offset"), [key, _BUCKET])
        .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("event_id")))
        .select(
            "event_id",
            key,
            "event_timestamp",
            F.concat_ws(
                "-", F.col(key), (F.col("_offset") + F.col("_opens") + F.col("_run")).cast("string")
            ).alias("derived_session_id"),
        )
    )


def next_event(events: DataFrame) -> DataFrame:
    """Attach the type of the following event within the session.

    Events with a null session or timestamp are left out; repeated event ids
    count once.  Order is timestamp, then event id; the last event of a
    session gets null.
    """
    ev = _bucketed(
        events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("event_id", "session_id", "event_timestamp", "event_type")
        .distinct()
    )
    in_bucket = Window.partitionBy("session_id", _BUCKET).orderBy("event_timestamp", "event_id")
    e1 = ev.select(
        "*",
        F.lead("event_id").over(in_bucket).alias("_next_id"),
        F.lead("event_type").over(in_bucket).alias("_next_type"),
        F.row_number().over(in_bucket).alias("_place"),
    )
    # taken from the ordered rows, so that both sides of the join read the same shuffled events
    firsts = e1.filter("_place = 1")
    e1 = e1.filter(F.col("_next_id").isNull() | (F.col("_next_id") != F.col("event_id")))
    across = Window.partitionBy("session_id").orderBy(_BUCKET)
    firsts = firsts.select("session_id", _BUCKET, F.lead("event_type").over(across).alias("_next_bucket_type"))
    return e1.join(firsts, ["session_id", _BUCKET]).select(
        "event_id",
        "session_id",
        "event_timestamp",
        "event_type",
        F.when(F.col("_next_id").isNull(), F.col("_next_bucket_type"))
        .otherwise(F.col("_next_type"))
        .alias("next_event_type"),
    )


def stage_transitions(next_events: DataFrame) -> DataFrame:
    """Count (event type, next event type) pairs; a session's last event goes to 'end'."""
    return next_events.groupBy(
        F.col("event_type").alias("from_type"),
        F.coalesce(F.col("next_event_type"), F.lit("end")).alias("to_type"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


COPY_CHUNK = 100_000
#: Numbers dealt to stored rows, so that a large group of copies can be split between ranges.
COPY_NUMBERS = 1000


def sequence_events(
    events: DataFrame, prefix: str = "EVT_", start: int = 900000, materialize_input: bool = False
) -> DataFrame:
    """Renumber events consecutively in (session, timestamp, event id) order.

    Session ids compare as binary strings, nulls sort last in each key, and
    the original id is kept as ``old_event_id``.  Identical rows (copies)
    take adjacent positions: they are first collapsed to one row with a
    count (combined map-side) and split into chunks of at most
    ``COPY_CHUNK`` copies; the chunk number is the last sort key, so the
    range pass spreads a large group of copies over several ranges by
    itself and no task expands, or sorts, a whole group.

    With ``materialize_input`` the events are stored once, each with a number
    as its last sort key.  It splits groups of copies just as well, without a
    shuffle that collapses them.
    """
    columns = [c for c in EVENT_COLUMNS if c in events.columns]
    if materialize_input:
        numbered = events.select(*columns, (F.monotonically_increasing_id() % COPY_NUMBERS).cast("int").alias("_copy"))
        order = ["session_id", "event_timestamp", "event_id", "_copy"]
        placed = with_global_position(numbered, order, position_col="_first", materialize_input=True)
        return _renumbered(placed, F.col("_first"), prefix, start)
    grouped = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = grouped.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"),
    ).withColumn("_len", F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_copies") - F.col("_chunk") * COPY_CHUNK))
    positioned = with_global_position(
        chunks,
        ["session_id", "event_timestamp", "event_id", "_chunk"],
        position_col="_first",
        weight="_len",
    )
    rows = positioned.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_len") - 1)).alias("_copy"))
    return _renumbered(rows, F.col("_first") + F.col("_copy"), prefix, start)


def _renumbered(rows: DataFrame, position: Column, prefix: str, start: int) -> DataFrame:
    return rows.select(
        F.concat(F.lit(prefix), (position + F.lit(start)).cast("string")).alias("event_id"),
        F.col("event_id").alias("old_event_id"),
        "user_id",
        "session_id",
        "event_timestamp",
        "event_type",
        "cart_value_inr",
    )


def order_loops(order_id: Column) -> Column:
    """Whether a backfilled order session browses again after its cart.

    The first eight hex digits of the lower-case MD5 of the order id, read as
    a number, modulo 100, below 35: a deterministic stand-in for the 35%
    browsing-loop share.
    """
    return (F.conv(F.substring(F.md5(order_id), 1, 8), 16, 10).cast("long") % 100) < 35


def orders_to_events(
    orders: DataFrame,
    step_minutes: int = 3,
    prefix: str = "EVT_",
    start: int = 900000,
    loops: Column | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Backfill one completed funnel session per order.

    Each order with a timestamp becomes view, cart, (a second view when the
    session loops), checkout and payment, ``step_minutes`` apart from the
    order time, all carrying the order's INR amount.  Session ids are
    ``SES_`` and the order id; event ids number all events in session then
    time order.  Positions come from a running count of events per order, so
    nothing is sorted globally event by event.
    """
    loop = order_loops(F.col("order_id")) if loops is None else loops
    linear = F.array(*[F.lit(s) for s in (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_INITIATED, PAYMENT_COMPLETED)])
    looping = F.array(
        *[F.lit(s) for s in (PRODUCT_VIEW, ADD_TO_CART, PRODUCT_VIEW, CHECKOUT_INITIATED, PAYMENT_COMPLETED)]
    )
    sessions = (
        orders.filter(F.col("order_timestamp").isNotNull())
        .select(
            "user_id",
            F.concat(F.lit("SES_"), F.col("order_id")).alias("session_id"),
            "order_timestamp",
            "transaction_amount_inr",
            F.when(loop, looping).otherwise(linear).alias("_stages"),
            loop.alias("_loops"),
        )
        .withColumn("_n", F.size("_stages"))
    )
    if not numbered:
        return expand_session_events(
            sessions.select(
                "session_id",
                "user_id",
                F.col("order_timestamp").alias("base_ts"),
                F.col("transaction_amount_inr").alias("cart_value"),
                F.lit(3).alias("reach_stage"),
                F.col("_loops").alias("non_linear"),
            ),
            step_minutes,
        )
    placed = with_global_position(
        sessions, ["session_id"], position_col="_first_pos", weight="_n", materialize_input=True
    )
    return placed.select(
        "user_id",
        "session_id",
        "order_timestamp",
        "transaction_amount_inr",
        "_first_pos",
        F.posexplode("_stages").alias("_pos", "event_type"),
    ).select(
        F.concat(F.lit(prefix), (F.col("_first_pos") + F.col("_pos") + F.lit(start)).cast("string")).alias("event_id"),
        "user_id",
        "session_id",
        (F.col("order_timestamp") + minutes(F.col("_pos") * step_minutes)).alias("event_timestamp"),
        "event_type",
        F.col("transaction_amount_inr").alias("cart_value_inr"),
    )


def expand_session_events(sessions: DataFrame, step_minutes: int = 3) -> DataFrame:
    """Unnest session summaries into one event per stage reached.

    Input columns: ``session_id``, ``user_id``, ``base_ts``, ``cart_value``,
    ``reach_stage`` (0 = view only .. 3 = payment) and ``non_linear``.  A
    session reaching checkout or further with ``non_linear`` set browses
    again right after its cart (a second view).  Events are ``step_minutes``
    apart from ``base_ts``; view-only sessions carry value 0.  Event ids are
    the session id and the step; number them with :func:`sequence_events`.
    """
    stages = F.slice(
        F.array(*[F.lit(s) for s in (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_INITIATED, PAYMENT_COMPLETED)]),
        1,
        F.col("reach_stage") + 1,
    )
    with_loop = F.when(
        F.coalesce(F.col("non_linear"), F.lit(False)) & (F.col("reach_stage") >= 2),
        F.concat(F.slice(stages, 1, 2), F.array(F.lit(PRODUCT_VIEW)), F.slice(stages, 3, 2)),
    ).otherwise(stages)
    value = F.when(F.col("reach_stage") == 0, F.lit(0)).otherwise(F.col("cart_value")).cast(
        sessions.schema["cart_value"].dataType
    )
    return sessions.select(
        "session_id", "user_id", "base_ts", value.alias("_value"), F.posexplode(with_loop).alias("_pos", "event_type")
    ).select(
        F.concat(F.col("session_id"), F.lit("#"), F.col("_pos").cast("string")).alias("event_id"),
        "user_id",
        "session_id",
        (F.col("base_ts") + minutes(F.col("_pos") * step_minutes)).alias("event_timestamp"),
        "event_type",
        F.col("_value").alias("cart_value_inr"),
    )


def union_event_logs(*logs: DataFrame) -> DataFrame:
    """Append event logs by column name, keeping duplicates."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def latest_user_history(events: DataFrame, user_id: str | None = None) -> DataFrame:
    """One user's distinct events ordered by time (nulls last), then event id.

    Without ``user_id`` the user with the most rows is chosen, ties to the
    smallest id; that choice is a top-1 over per-user counts, which Spark
    computes with partial aggregates and a bounded merge.
    """
    if user_id is None:
        top = (
            events.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), F.asc("user_id"))
            .limit(1)
            .collect()
        )
        if not top:
            return events.limit(0)
        user_id = top[0]["user_id"]
    return (
        events.filter(F.col("user_id") == F.lit(user_id))
        .dropDuplicates(["event_id"])
        .orderBy(F.col("event_timestamp").asc_nulls_last(), F.col("event_id"))
    )
