"""Funnel and clickstream jobs over the raw event feed ``user_events``.

Each job takes a session and the folder holding the exports.  The ``*_SQL``
constants state the same results in DuckDB SQL over the exports registered
as views; the test-suite checks every job against its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import abandonment, approx, events as event_ops, funnel, identity, kpis, models, paths, quality
from shopflow.sources.tables import read_events

_FLAG_INPUT = ["session_id", "user_id", "event_timestamp", "event_type", "cart_value_inr"]


def session_stage_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (session, user) pair: first event time, four stage flags, largest cart value."""
    return funnel.session_stage_flags(read_events(spark, base_dir, _FLAG_INPUT))


def funnel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row funnel summary: sessions, adjacent stage pairs, conversion, lost cart value."""
    return funnel.events_funnel_summary(read_events(spark, base_dir, _FLAG_INPUT))


def funnel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel summary per calendar date of each (session, user) pair's start."""
    flags = funnel.session_stage_flags(read_events(spark, base_dir, _FLAG_INPUT))
    dated = flags.filter(F.col("session_start").isNotNull()).withColumn(
        "session_date", F.to_date("session_start")
    )
    return funnel.funnel_summary(dated, by=["session_date"])


def funnel_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel summary as each day's refresh would have given it, to explain why published figures changed."""
    return funnel.funnel_history(read_events(spark, base_dir, [*_FLAG_INPUT, "received_at"]))


def funnel_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and funnel steps with their drop-outs against the four weeks before, alerts where a step seems broken."""
    return funnel.drop_alerts(session_stage_flags(spark, base_dir))


def session_path_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole paths of sessions through the funnel, with their frequency and cart value."""
    return paths.path_report(
        read_events(spark, base_dir, ["event_id", "user_id", "session_id", "event_timestamp", "event_type", "cart_value_inr"])
    )


def automated_traffic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel with and without users who browse like programs, since bots distort conversion."""
    return models.funnel_without_automated(read_events(spark, base_dir, ["event_id", *_FLAG_INPUT]))


def conform_event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows in the warehouse schema with canonical stage labels."""
    return event_ops.conform_events(read_events(spark, base_dir))


def sessionize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session ids derived from 30-minute inactivity gaps per user."""
    return event_ops.sessionize(read_events(spark, base_dir, ["event_id", "user_id", "event_timestamp"]))


def next_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the type of the next event in its session."""
    return event_ops.next_event(
        read_events(spark, base_dir, ["event_id", "session_id", "event_timestamp", "event_type"])
    )


def abandoned_cart_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each abandoned cart with its user's next purchase, to tell postponed carts from lost ones."""
    return abandonment.abandoned_cart_recovery(read_events(spark, base_dir, _FLAG_INPUT))


def stage_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of consecutive event-type pairs within sessions."""
    return event_ops.stage_transitions(next_event(spark, base_dir))


def naive_abandonment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a next-event rule misjudges abandonment against the session rule."""
    return abandonment.naive_abandonment_audit(next_event(spark, base_dir))


def browse_loop_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of checkout sessions that browse again between cart and checkout."""
    return abandonment.browse_loop_share(
        read_events(spark, base_dir, ["event_id", "session_id", "event_timestamp", "event_type"])
    )


def furthest_stage_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per furthest stage reached, with shares."""
    return abandonment.furthest_stage_distribution(read_events(spark, base_dir, _FLAG_INPUT))


def session_abandonment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sessions never paying, beside the count a 70% target implies."""
    return abandonment.session_abandonment_rate(read_events(spark, base_dir, _FLAG_INPUT))


def abandoned_cart_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with a cart and no payment, with their largest cart value."""
    return abandonment.abandoned_cart_sessions(read_events(spark, base_dir, _FLAG_INPUT))


def lost_gmv_by_furthest_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost cart value split by whether abandoned sessions reached checkout."""
    return abandonment.lost_gmv_by_furthest_stage(read_events(spark, base_dir, _FLAG_INPUT))


def lost_gmv_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pair against per-session lost cart value, and the shared sessions behind the gap."""
    return abandonment.lost_gmv_reconciliation(read_events(spark, base_dir, _FLAG_INPUT))


def top_lost_gmv_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with the most lost cart value."""
    return abandonment.top_lost_gmv_users(read_events(spark, base_dir, _FLAG_INPUT))


def user_funnel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions, paying and abandoned sessions, lost value, first and last activity."""
    return abandonment.user_funnel_profile(read_events(spark, base_dir, _FLAG_INPUT))


def kpi_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's five headline measures over the whole event table."""
    return kpis.kpi_measures(read_events(spark, base_dir, ["event_id", *_FLAG_INPUT]))


def kpi_panel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five measures per event date, each date judged on its own rows."""
    ev = read_events(spark, base_dir, ["event_id", *_FLAG_INPUT]).filter(F.col("event_timestamp").isNotNull())
    return kpis.kpi_measures(ev.withColumn("event_date", F.to_date("event_timestamp")), by=["event_date"])


def sequence_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table renumbered in session, time and id order."""
    return event_ops.sequence_events(read_events(spark, base_dir))


def user_event_history(spark: SparkSession, base_dir: str, user_id: str | None = None) -> DataFrame:
    """One user's distinct events in time order; by default the user with the most rows."""
    return event_ops.latest_user_history(read_events(spark, base_dir), user_id)


def event_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the declared event schema per rule."""
    return quality.event_contract_check(read_events(spark, base_dir))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event date: events, late arrivals over two hours, worst lateness in seconds."""
    return quality.late_event_report(read_events(spark, base_dir, ["event_id", "event_timestamp", "received_at"]))


def session_duration_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session length and size per furthest stage, to tune the sessionization gap."""
    return abandonment.session_duration_distribution(
        read_events(spark, base_dir, ["event_id", "session_id", "event_timestamp", "event_type"])
    )


def cohort_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel outcomes of users grouped by the month of their first payment."""
    return abandonment.cohort_conversion(read_events(spark, base_dir, _FLAG_INPUT))


def approx_daily_distinct_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sessions and users per event date (HyperLogLog++)."""
    return approx.approx_daily_distinct(read_events(spark, base_dir, ["session_id", "user_id", "event_timestamp"]))


def approx_top_users_by_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users holding at least 1% of the rows with a user, such as bots and bulk buyers."""
    return approx.heavy_users(read_events(spark, base_dir, ["user_id"]))


def user_identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users linked through shared sessions into identity groups."""
    return identity.identity_components(read_events(spark, base_dir, ["session_id", "user_id"]))


# --- the same results in DuckDB SQL ----------------------------------------

SESSIONIZE_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_timestamp FROM user_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS prev FROM ev),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS n
  FROM o)
SELECT event_id, user_id, event_timestamp, user_id || '-' || CAST(n AS VARCHAR) AS derived_session_id FROM s
"""

NEXT_EVENT_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, session_id, event_timestamp, event_type FROM user_events
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT event_id, session_id, event_timestamp, event_type,
       lead(event_type) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS next_event_type
FROM ev
"""

STAGE_TRANSITION_MATRIX_SQL = f"""
WITH n AS ({NEXT_EVENT_SQL})
SELECT event_type AS from_type, coalesce(next_event_type, 'end') AS to_type, count(*)::BIGINT AS transitions
FROM n GROUP BY 1, 2
"""

NAIVE_ABANDONMENT_AUDIT_SQL = f"""
WITH n AS ({NEXT_EVENT_SQL}),
s AS (
  SELECT session_id,
         max(CASE WHEN event_type = 'Add to Cart'
                   AND (next_event_type IS NULL OR next_event_type <> 'Checkout Initiated') THEN 1 ELSE 0 END) AS f,
         max(CASE WHEN event_type = 'Add to Cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'Payment Completed' THEN 1 ELSE 0 END) AS p
  FROM n GROUP BY session_id)
SELECT count(*) FILTER (WHERE f = 1)::BIGINT AS flagged_sessions,
       count(*) FILTER (WHERE f = 1 AND p = 1)::BIGINT AS flagged_but_paid,
       count(*) FILTER (WHERE c = 1 AND p = 0)::BIGINT AS abandoned_sessions,
       count(*) FILTER (WHERE c = 1 AND p = 0 AND f = 0)::BIGINT AS missed_abandoned
FROM s
"""

BROWSE_LOOP_SHARE_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, session_id, event_timestamp, event_type FROM user_events
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS rn FROM ev),
b AS (
  SELECT session_id,
         min(CASE WHEN event_type = 'Add to Cart' THEN rn END) AS fc,
         max(CASE WHEN event_type = 'Checkout Initiated' THEN rn END) AS lc
  FROM o GROUP BY session_id),
l AS (
  SELECT DISTINCT o.session_id FROM o JOIN b USING (session_id)
  WHERE o.event_type = 'Product View' AND o.rn > b.fc AND o.rn < b.lc),
t AS (
  SELECT (SELECT count(*) FROM b WHERE lc IS NOT NULL) AS cs, (SELECT count(*) FROM l) AS ls)
SELECT cs::BIGINT AS checkout_sessions, ls::BIGINT AS looping_sessions,
       CASE WHEN cs > 0 THEN ls / cs END::DOUBLE AS loop_share
FROM t
"""

_SESSIONS_SQL = """
  SELECT session_id,
         min(event_timestamp) AS session_start,
         max(CASE WHEN event_type = 'Product View' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'Add to Cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'Checkout Initiated' THEN 1 ELSE 0 END) AS k,
         max(CASE WHEN event_type = 'Payment Completed' THEN 1 ELSE 0 END) AS p,
         max(cart_value_inr) AS val,
         count(DISTINCT user_id) AS users,
         max(CASE event_type WHEN 'Product View' THEN 0 WHEN 'Add to Cart' THEN 1
                             WHEN 'Checkout Initiated' THEN 2 WHEN 'Payment Completed' THEN 3 END) AS r
  FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id
"""

FURTHEST_STAGE_DISTRIBUTION_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
labels(furthest_stage, r) AS (VALUES ('none', -1), ('Product View', 0), ('Add to Cart', 1),
                                     ('Checkout Initiated', 2), ('Payment Completed', 3)),
c AS (SELECT coalesce(r, -1) AS r, count(*) AS n FROM s GROUP BY 1),
t AS (SELECT count(*) AS total FROM s)
SELECT furthest_stage, coalesce(n, 0)::BIGINT AS sessions,
       CASE WHEN total > 0 THEN coalesce(n, 0) / total END::DOUBLE AS share
FROM labels LEFT JOIN c USING (r) CROSS JOIN t
"""

SESSION_ABANDONMENT_RATE_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
a AS (SELECT count(*) AS total, coalesce(sum(p), 0) AS paid FROM s)
SELECT total::BIGINT AS total_sessions, paid::BIGINT AS paid_sessions, (total - paid)::BIGINT AS unpaid_sessions,
       CASE WHEN total > 0 THEN (total - paid) / total END::DOUBLE AS abandonment_rate,
       0.70::DOUBLE AS target_rate,
       round(paid * 7.0 / 3.0)::BIGINT AS implied_abandoned_sessions
FROM a
"""

ABANDONED_CART_SESSIONS_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT session_id, session_start, val AS lost_cart_value, users::BIGINT AS users
FROM s WHERE c = 1 AND p = 0
"""

ABANDONED_CART_RECOVERY_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
a AS (
  SELECT session_id, any_value(val) AS lost_cart_value, max(event_timestamp) AS last_event_at
  FROM s JOIN user_events USING (session_id) WHERE c = 1 AND p = 0 GROUP BY session_id),
n AS (
  SELECT a.session_id, min(pay.event_timestamp) AS next_purchase_at
  FROM a JOIN user_events AS own ON own.session_id = a.session_id
  JOIN user_events AS pay ON pay.user_id = own.user_id AND pay.event_timestamp > a.last_event_at
  WHERE pay.event_type = 'Payment Completed' GROUP BY a.session_id)
SELECT session_id, lost_cart_value, last_event_at, next_purchase_at,
       datediff('microsecond', last_event_at, next_purchase_at) // 86400000000 AS days_to_purchase
FROM a LEFT JOIN n USING (session_id)
"""

LOST_GMV_BY_FURTHEST_STAGE_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
stops(stopped_at) AS (VALUES ('Add to Cart'), ('Checkout Initiated')),
a AS (
  SELECT CASE WHEN k = 1 THEN 'Checkout Initiated' ELSE 'Add to Cart' END AS stopped_at,
         count(*) AS n, sum(val) AS lost
  FROM s WHERE c = 1 AND p = 0 GROUP BY 1)
SELECT stopped_at, coalesce(n, 0)::BIGINT AS sessions, coalesce(lost, 0)::DOUBLE AS lost_gmv_inr
FROM stops LEFT JOIN a USING (stopped_at)
"""

KPI_SQL_TEMPLATE = """
WITH ev AS (SELECT *{slice_expr} FROM {source} {where}),
s AS (
  SELECT {slice_key} session_id,
         max(CASE WHEN event_type = 'Product View' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'Add to Cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'Payment Completed' THEN 1 ELSE 0 END) AS p,
         max(cart_value_inr) AS val
  FROM ev WHERE session_id IS NOT NULL GROUP BY {slice_key} session_id),
a AS (
  SELECT {slice_key} sum(v) AS viewed, sum(c) AS carted, sum(p) AS paid,
         coalesce(sum(CASE WHEN c = 1 AND p = 0 THEN val END), 0) AS lost
  FROM s {group_slice}),
pay AS (
  SELECT {slice_key} coalesce(sum(val), 0) AS completed FROM (
    SELECT {slice_key} event_id, max(cart_value_inr) AS val FROM ev
    WHERE event_type = 'Payment Completed' GROUP BY {slice_key} event_id) {group_slice}),
keys AS (SELECT DISTINCT {slice_key} 1 AS one FROM ev),
j AS (
  SELECT keys.*, a.viewed, a.carted, a.paid, coalesce(a.lost, 0) AS lost, coalesce(pay.completed, 0) AS completed,
         CAST(round(coalesce(a.lost, 0) * 100) AS HUGEINT) AS cents
  FROM keys {join_a} {join_pay})
SELECT {slice_out}
       CASE WHEN viewed > 0 THEN paid / viewed ELSE 0 END::DOUBLE AS session_conversion_rate,
       lost::DOUBLE AS accurate_lost_gmv_inr,
       '₹' || format('{{:,.2f}}', ((cents + 5000000) // 10000000) / 100.0) || ' Cr' AS lost_gmv_display,
       CASE WHEN carted > 0 THEN (carted - paid) / carted ELSE 0 END::DOUBLE AS cart_abandonment_rate,
       completed::DOUBLE AS total_completed_gmv_inr
FROM j
"""

KPI_HEADLINE_SQL = KPI_SQL_TEMPLATE.format(
    source="user_events", slice_expr="", where="", slice_key="", group_slice="", slice_out="",
    join_a="LEFT JOIN a ON TRUE", join_pay="LEFT JOIN pay ON TRUE",
)

KPI_PANEL_BY_DAY_SQL = KPI_SQL_TEMPLATE.format(
    source="user_events",
    slice_expr=", CAST(event_timestamp AS DATE) AS event_date",
    where="WHERE event_timestamp IS NOT NULL",
    slice_key="event_date,",
    group_slice="GROUP BY event_date",
    slice_out="event_date,",
    join_a="LEFT JOIN a USING (event_date)",
    join_pay="LEFT JOIN pay USING (event_date)",
)

SEQUENCE_EVENTS_SQL = """
SELECT 'EVT_' || CAST(900000 + row_number() OVER (
           ORDER BY session_id NULLS LAST, event_timestamp NULLS LAST, event_id NULLS LAST) - 1 AS VARCHAR) AS event_id,
       event_id AS old_event_id, user_id, session_id, event_timestamp, event_type, cart_value_inr
FROM user_events
"""

USER_EVENT_HISTORY_SQL = """
WITH top AS (
  SELECT user_id FROM user_events WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT DISTINCT e.* FROM user_events e JOIN top USING (user_id)
"""

EVENT_CONTRACT_CHECK_SQL = """
WITH a AS (
  SELECT count(*) - count(DISTINCT event_id) AS duplicate_event_id,
         count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE session_id IS NULL) AS null_session_id,
         count(*) FILTER (WHERE event_timestamp IS NULL) AS null_event_timestamp,
         count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
         count(*) FILTER (WHERE cart_value_inr IS NULL) AS null_cart_value_inr,
         count(*) FILTER (WHERE length(event_id) > 64) AS long_event_id,
         count(*) FILTER (WHERE length(user_id) > 64) AS long_user_id,
         count(*) FILTER (WHERE length(session_id) > 64) AS long_session_id,
         count(*) FILTER (WHERE length(event_type) > 32) AS long_event_type,
         count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
             ('Product View', 'Add to Cart', 'Checkout Initiated', 'Payment Completed')) AS unknown_event_type
  FROM user_events)
SELECT rule, violations::BIGINT AS violations FROM a
UNPIVOT (violations FOR rule IN (duplicate_event_id, null_event_id, null_user_id, null_session_id,
         null_event_timestamp, null_event_type, null_cart_value_inr, long_event_id, long_user_id,
         long_session_id, long_event_type, unknown_event_type))
"""

LATE_EVENT_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, event_timestamp, received_at FROM user_events
            WHERE event_timestamp IS NOT NULL)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE received_at > event_timestamp + INTERVAL 2 HOUR)::BIGINT AS late_events,
       max(floor((epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000.0))::BIGINT AS max_lateness_seconds
FROM ev GROUP BY 1
"""

APPROX_DAILY_DISTINCT_SESSIONS_EXACT_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS users
FROM user_events WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

USER_ROW_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS n, (SELECT count(*) FROM user_events WHERE user_id IS NOT NULL) AS total
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_DURATION_EXACT_SQL = """
WITH s AS (
  SELECT session_id,
         coalesce(max(CASE event_type WHEN 'Product View' THEN 0 WHEN 'Add to Cart' THEN 1
                      WHEN 'Checkout Initiated' THEN 2 WHEN 'Payment Completed' THEN 3 END), -1) AS r,
         (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS secs,
         count(DISTINCT event_id) AS n
  FROM user_events WHERE session_id IS NOT NULL GROUP BY session_id),
labels(furthest_stage, r) AS (VALUES ('none', -1), ('Product View', 0), ('Add to Cart', 1),
                                     ('Checkout Initiated', 2), ('Payment Completed', 3))
SELECT furthest_stage, coalesce(count(s.session_id), 0)::BIGINT AS sessions, avg(secs) AS avg_duration_seconds,
       list(secs) AS durations, avg(n::DOUBLE) AS avg_events
FROM labels LEFT JOIN s USING (r) GROUP BY furthest_stage
"""


FUNNEL_REPORT_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS report_date FROM user_events WHERE received_at IS NOT NULL),
seen AS (
  SELECT CAST(received_at AS DATE) AS d, session_id, user_id, event_type = 'Product View' AS v, event_type = 'Add to Cart' AS c,
         event_type = 'Checkout Initiated' AS k, event_type = 'Payment Completed' AS p, cart_value_inr AS val
  FROM user_events),
pairs AS (
  SELECT report_date, session_id, coalesce(bool_or(v), false) AS v, coalesce(bool_or(c), false) AS c,
         coalesce(bool_or(k), false) AS k, coalesce(bool_or(p), false) AS p, max(val) AS val
  FROM days JOIN seen ON d <= report_date GROUP BY report_date, session_id, user_id)
SELECT report_date, count(DISTINCT session_id)::BIGINT AS total_sessions, count(*) FILTER (WHERE v)::BIGINT AS product_view_sessions,
       count(*) FILTER (WHERE v AND c)::BIGINT AS cart_sessions, count(*) FILTER (WHERE c AND k)::BIGINT AS checkout_sessions,
       count(*) FILTER (WHERE k AND p)::BIGINT AS payment_sessions,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN round(100 * count(*) FILTER (WHERE p) / count(*) FILTER (WHERE v), 2) END::DOUBLE AS session_conversion_rate_pct,
       sum(CASE WHEN c AND NOT p THEN val ELSE 0 END) AS lost_cart_gmv_inr
FROM pairs GROUP BY report_date
"""

FUNNEL_DROP_ALERTS_SQL = """
WITH f AS (
  SELECT CAST(min(event_timestamp) AS DATE) AS session_date,
         [max((event_type = 'Product View')::INT), max((event_type = 'Add to Cart')::INT),
          max((event_type = 'Checkout Initiated')::INT), max((event_type = 'Payment Completed')::INT)] AS flags
  FROM user_events GROUP BY session_id, user_id),
s AS (
  SELECT session_date, step, count(*) AS entered, count(*) FILTER (WHERE flags[i + 1] = 1) AS continued
  FROM f, (VALUES ('view to cart', 1), ('cart to checkout', 2), ('checkout to payment', 3)) AS steps(step, i)
  WHERE session_date IS NOT NULL AND flags[i] = 1 GROUP BY session_date, step),
e AS (
  SELECT s.session_date, s.step, any_value(s.entered) AS entered, any_value(s.continued) AS continued,
         sum(b.continued) / sum(b.entered) AS expected_rate
  FROM s LEFT JOIN s AS b ON b.step = s.step AND b.session_date BETWEEN s.session_date - 28 AND s.session_date - 1
  GROUP BY s.session_date, s.step),
d AS (
  SELECT *, CASE WHEN expected_rate > 0 AND expected_rate < 1 THEN
         round((continued / entered - expected_rate) / sqrt(expected_rate * (1 - expected_rate) / entered), 6) END AS deviation
  FROM e)
SELECT session_date, step, entered::BIGINT, continued::BIGINT, expected_rate, deviation, coalesce(deviation < -3, false) AS alert
FROM d
"""

SESSION_PATH_REPORT_SQL = """
WITH labels AS (
  SELECT *, lower(trim(regexp_replace(replace(event_type, '_', ' '), '[\\s\\x{00A0}]+', ' ', 'g'))) AS label FROM user_events),
ev AS (
  SELECT DISTINCT event_id, session_id, event_timestamp, cart_value_inr,
         CASE label WHEN 'product view' THEN 'Product View' WHEN 'add to cart' THEN 'Add to Cart'
                    WHEN 'checkout initiated' THEN 'Checkout Initiated' WHEN 'payment completed' THEN 'Payment Completed' END AS stage
  FROM labels WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (
  SELECT *, lag(stage) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS before
  FROM ev WHERE stage IS NOT NULL),
s AS (
  SELECT session_id, max(cart_value_inr) AS val,
         string_agg(stage, ' > ' ORDER BY event_timestamp, event_id) FILTER (WHERE before IS NULL OR before <> stage) AS path
  FROM o GROUP BY session_id)
SELECT path, count(*)::BIGINT AS sessions, count(*) / (SELECT count(*) FROM s) AS session_share,
       coalesce(sum(val), 0) AS cart_value_inr
FROM s GROUP BY path
"""
