"""Order jobs over the raw order, payment and customer exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import events as event_ops, orders as order_ops
from shopflow.operators.scoring import add_quantile_score
from shopflow.session import output_path
from shopflow.sources.tables import read_customers, read_events, read_payments, read_raw_orders
from shopflow.sources.warehouse import replace_parquet


def prepared_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-preparation plan over the exports, read with pruned schemas."""
    return order_ops.build_order_fact(
        read_raw_orders(spark, base_dir, ["order_id", "customer_id", "order_purchase_timestamp"]),
        read_payments(spark, base_dir, ["order_id", "payment_sequential", "payment_value"]),
        read_customers(spark, base_dir, ["customer_id", "customer_unique_id"]),
    )


def converted_orders(spark: SparkSession, base_dir: str, rate: Decimal | str = order_ops.DEFAULT_RATE) -> DataFrame:
    """Prepared orders with BRL amounts converted to INR at ``rate``."""
    return order_ops.convert_currency(prepared_orders(spark, base_dir), rate)


def build_order_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare the order table, store it (replacing earlier output) and return it."""
    return replace_parquet(prepared_orders(spark, base_dir), output_path(spark, "order_fact"))


def convert_order_currency(spark: SparkSession, base_dir: str, rate: Decimal | str = order_ops.DEFAULT_RATE) -> DataFrame:
    """Prepared orders in INR at ``rate`` per BRL, keeping the BRL amount."""
    return converted_orders(spark, base_dir, rate)


def backfill_order_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One completed funnel session of events per converted order."""
    return event_ops.orders_to_events(converted_orders(spark, base_dir))


def order_fact_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders dropped by preparation and unattached payments, with reasons."""
    return order_ops.order_fact_rejects(
        read_raw_orders(spark, base_dir, ["order_id", "customer_id"]),
        read_payments(spark, base_dir, ["order_id"]),
        read_customers(spark, base_dir, ["customer_id"]),
    )


def order_payment_reconciliation(spark: SparkSession, base_dir: str, rate: Decimal | str = order_ops.DEFAULT_RATE) -> DataFrame:
    """Orders and payment events of the same user and time side by side, with what is missing or differs."""
    columns = ["event_id", "user_id", "event_timestamp", "event_type", "cart_value_inr"]
    return order_ops.order_payment_reconciliation(converted_orders(spark, base_dir, rate), read_events(spark, base_dir, columns))


def purchase_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's new buyers followed through later months: buyers, share and sales."""
    return order_ops.purchase_retention(converted_orders(spark, base_dir))


def second_order_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long new buyers take to order again, allowing for those still too recent to tell."""
    return order_ops.second_order_timing(converted_orders(spark, base_dir))


def order_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, buyers and sales in BRL and INR per purchase date."""
    return order_ops.order_daily_totals(converted_orders(spark, base_dir))


def order_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order time and whole days between, at least one."""
    return order_ops.order_time_span(prepared_orders(spark, base_dir))


def repeat_buyer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers order more than once."""
    return order_ops.repeat_buyer_share(prepared_orders(spark, base_dir))


def spend_quantile_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer's total spend scored 1 to 5 with the tie-safe quantile score."""
    spend = prepared_orders(spark, base_dir).groupBy("user_id").agg(F.sum("transaction_amount_inr").alias("spend"))
    return add_quantile_score(spend, "spend", "spend_score").select("user_id", "spend", "spend_score")


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and distinct keys of the prepared orders and of the event feed."""
    orders = prepared_orders(spark, base_dir).agg(
        F.lit("orders").alias("dataset"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("distinct_keys"),
    )
    events = read_events(spark, base_dir, ["session_id"]).agg(
        F.lit("events").alias("dataset"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("session_id").alias("distinct_keys"),
    )
    return orders.unionByName(events)


# --- the same results in DuckDB SQL ----------------------------------------

BUILD_ORDER_FACT_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM raw_orders),
p AS (SELECT order_id, coalesce(sum(payment_value), 0) AS amt
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id),
c AS (SELECT DISTINCT customer_id, customer_unique_id FROM order_customers)
SELECT o.order_id, c.customer_unique_id AS user_id, o.order_purchase_timestamp AS order_timestamp,
       p.amt AS transaction_amount_inr
FROM o JOIN p USING (order_id) JOIN c USING (customer_id)
"""

CONVERT_ORDER_CURRENCY_SQL = f"""
WITH f AS ({BUILD_ORDER_FACT_SQL})
SELECT order_id, user_id, order_timestamp, round_even(transaction_amount_inr * 19, 2) AS transaction_amount_inr,
       transaction_amount_inr AS transaction_amount_brl
FROM f
"""

BACKFILL_ORDER_SESSIONS_SQL = f"""
WITH conv AS ({CONVERT_ORDER_CURRENCY_SQL}),
s AS (
  SELECT user_id, 'SES_' || order_id AS session_id, order_timestamp, transaction_amount_inr,
         CASE WHEN (('0x' || substr(md5(order_id), 1, 8))::BIGINT % 100) < 35
              THEN ['Product View', 'Add to Cart', 'Product View', 'Checkout Initiated', 'Payment Completed']
              ELSE ['Product View', 'Add to Cart', 'Checkout Initiated', 'Payment Completed'] END AS stages
  FROM conv WHERE order_timestamp IS NOT NULL),
e AS (
  SELECT user_id, session_id, order_timestamp + to_minutes(3 * t.pos) AS event_timestamp,
         stages[t.pos + 1] AS event_type, transaction_amount_inr AS cart_value_inr
  FROM s, unnest(range(len(s.stages))) AS t(pos))
SELECT 'EVT_' || CAST(900000 + row_number() OVER (ORDER BY session_id, event_timestamp) - 1 AS VARCHAR) AS event_id,
       user_id, session_id, event_timestamp, event_type, cart_value_inr
FROM e
"""

ORDER_FACT_REJECTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM raw_orders),
p AS (SELECT DISTINCT order_id FROM order_payments),
c AS (SELECT DISTINCT customer_id FROM order_customers)
SELECT o.order_id, CASE WHEN p.order_id IS NULL THEN 'no_payment' ELSE 'unknown_customer' END AS reason
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN c ON o.customer_id = c.customer_id
WHERE p.order_id IS NULL OR c.customer_id IS NULL
UNION ALL
SELECT p.order_id, 'orphan_payment' FROM p WHERE p.order_id NOT IN (SELECT order_id FROM o)
"""

ORDER_DAILY_TOTALS_SQL = f"""
WITH conv AS ({CONVERT_ORDER_CURRENCY_SQL})
SELECT CAST(order_timestamp AS DATE) AS order_date, count(*)::BIGINT AS orders,
       count(DISTINCT user_id)::BIGINT AS buyers, sum(transaction_amount_brl) AS gmv_brl,
       sum(transaction_amount_inr) AS gmv_inr
FROM conv WHERE order_timestamp IS NOT NULL GROUP BY 1
"""

ORDER_TIME_SPAN_SQL = f"""
WITH f AS ({BUILD_ORDER_FACT_SQL}),
a AS (SELECT min(order_timestamp) AS lo, max(order_timestamp) AS hi FROM f)
SELECT lo AS first_order_ts, hi AS last_order_ts,
       CASE WHEN lo IS NOT NULL THEN greatest(date_sub('day', lo, hi), 1) END::BIGINT AS span_days
FROM a
"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH f AS ({BUILD_ORDER_FACT_SQL}),
u AS (SELECT user_id, count(*) AS n FROM f GROUP BY user_id)
SELECT coalesce(sum(n), 0)::BIGINT AS orders, count(user_id)::BIGINT AS buyers,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       CASE WHEN count(user_id) > 0 THEN count(*) FILTER (WHERE n >= 2) / count(user_id) END::DOUBLE AS repeat_share
FROM u
"""


def quantile_score_ctes(prefix: str, source: str, value: str, q: int = 5) -> str:
    """CTEs computing the tie-safe quantile edges of ``source.value`` in SQL."""
    return f"""
{prefix}_s AS (SELECT {value} AS x, row_number() OVER (ORDER BY {value}) - 1 AS i FROM {source}
               WHERE {value} IS NOT NULL),
{prefix}_st AS (SELECT count(*) AS n, count(DISTINCT x) AS d FROM {prefix}_s),
{prefix}_k AS (SELECT t.k, (t.k * (n - 1)) // {q} AS i, (t.k * (n - 1)) % {q} AS r
               FROM range(0, {q + 1}) AS t(k), {prefix}_st),
{prefix}_ed AS (SELECT DISTINCT a.x AS x, CASE WHEN k.r > 0 AND b.x > a.x THEN k.r ELSE 0 END AS r
                FROM {prefix}_k k JOIN {prefix}_s a ON a.i = k.i LEFT JOIN {prefix}_s b ON b.i = k.i + 1),
{prefix}_eb AS (SELECT count(*) - 1 AS b FROM {prefix}_ed)"""


def quantile_score_sql(prefix: str, value_expr: str, q: int = 5) -> str:
    """Score expression for one row's value, using :func:`quantile_score_ctes`."""
    return f"""CASE WHEN {value_expr} IS NULL THEN NULL
     WHEN (SELECT d FROM {prefix}_st) <= 1 OR (SELECT b FROM {prefix}_eb) <= 1 THEN {(q + 1) // 2}
     ELSE round_even(1 + (greatest((SELECT count(*) FROM {prefix}_ed WHERE {prefix}_ed.x < {value_expr}), 1) - 1)
                         * {q - 1} / ((SELECT b FROM {prefix}_eb) - 1), 0) END"""


SPEND_QUANTILE_SCORE_SQL = f"""
WITH f AS ({BUILD_ORDER_FACT_SQL}),
u AS (SELECT user_id, sum(transaction_amount_inr) AS spend FROM f GROUP BY user_id),
{quantile_score_ctes("m", "u", "spend")}
SELECT user_id, spend, ({quantile_score_sql("m", "u.spend")})::INTEGER AS spend_score FROM u
"""

DATASET_COUNTS_SQL = f"""
WITH f AS ({BUILD_ORDER_FACT_SQL})
SELECT 'orders' AS dataset, count(*)::BIGINT AS row_count, count(DISTINCT user_id)::BIGINT AS distinct_keys FROM f
UNION ALL
SELECT 'events', count(*)::BIGINT, count(DISTINCT session_id)::BIGINT FROM user_events
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (
  SELECT user_id, order_timestamp AS paid_at, count(*) AS orders, sum(transaction_amount_inr) AS order_inr
  FROM ({CONVERT_ORDER_CURRENCY_SQL}) WHERE order_timestamp IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT user_id, event_timestamp AS paid_at, count(*) AS payment_events, coalesce(sum(cart_value_inr), 0) AS event_inr
  FROM (
    SELECT event_id, any_value(user_id) AS user_id, any_value(event_timestamp) AS event_timestamp,
           any_value(cart_value_inr) AS cart_value_inr
    FROM user_events WHERE event_type = 'Payment Completed' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY event_id)
  GROUP BY 1, 2)
SELECT user_id, paid_at, coalesce(orders, 0) AS orders, coalesce(payment_events, 0) AS payment_events,
       coalesce(order_inr, 0) AS order_inr, coalesce(event_inr, 0) AS event_inr,
       CASE WHEN e.user_id IS NULL THEN 'missing_event' WHEN o.user_id IS NULL THEN 'missing_order'
            WHEN coalesce(order_inr, 0) <> event_inr THEN 'amount_differs' ELSE 'matched' END AS status
FROM o FULL JOIN e USING (user_id, paid_at)
"""

PURCHASE_RETENTION_COHORTS_SQL = f"""
WITH o AS (SELECT * FROM ({CONVERT_ORDER_CURRENCY_SQL}) WHERE order_timestamp IS NOT NULL),
c AS (SELECT user_id, date_trunc('month', min(order_timestamp)) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1)
SELECT cohort_month::DATE AS cohort_month, date_diff('month', cohort_month, order_timestamp)::INTEGER AS months_since,
       count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) / any_value(size) AS retention_share,
       sum(transaction_amount_inr) AS sales_inr
FROM o JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""

SECOND_ORDER_TIMING_SQL = f"""
WITH o AS (
  SELECT user_id, order_timestamp, row_number() OVER (PARTITION BY user_id ORDER BY order_timestamp, order_id) AS place,
         max(order_timestamp) OVER () AS latest
  FROM ({CONVERT_ORDER_CURRENCY_SQL}) WHERE order_timestamp IS NOT NULL),
w AS (
  SELECT a.user_id, b.user_id IS NOT NULL AS again,
         datediff('microsecond', a.order_timestamp, coalesce(b.order_timestamp, a.latest)) // 86400000000 AS wait
  FROM o AS a LEFT JOIN o AS b ON a.user_id = b.user_id AND b.place = 2 WHERE a.place = 1),
d AS (SELECT DISTINCT wait AS days FROM w WHERE again),
r AS (SELECT days, count(*) AS at_risk, count(*) FILTER (again AND wait = days) AS reordered FROM d JOIN w ON wait >= days GROUP BY 1)
SELECT days AS days_since_first, at_risk, reordered, 1 - product(1 - reordered / at_risk) OVER (ORDER BY days) AS returned_share
FROM r
"""
