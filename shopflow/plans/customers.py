"""Customer scoring jobs: RFM segments, their summaries, history and slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.stages import is_stage
from shopflow.functions.timeexpr import days
from shopflow.operators import approx, funnel, kpis, models, orders as order_ops, people, rfm
from shopflow.plans.clickstream import KPI_SQL_TEMPLATE
from shopflow.plans.orders import (
    BUILD_ORDER_FACT_SQL,
    converted_orders,
    quantile_score_ctes,
    quantile_score_sql,
)
from shopflow.schemas import PAYMENT_COMPLETED
from shopflow.session import output_path
from shopflow.sources.tables import read_customers, read_events, read_payments, read_raw_orders
from shopflow.sources.warehouse import declare_table, replace_table_contents, write_csv

RFM_INPUT = ["event_id", "user_id", "session_id", "event_timestamp", "event_type", "cart_value_inr"]
RFM_TABLE = "dim_customer_rfm"

RFM_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", T.DecimalType(22, 2)),
        T.StructField("Recency", T.LongType()),
        T.StructField("R_Score", T.IntegerType()),
        T.StructField("F_Score", T.IntegerType()),
        T.StructField("M_Score", T.IntegerType()),
        T.StructField("RFM_Score", T.StringType()),
        T.StructField("Customer_Segment", T.StringType()),
    ]
)


def rfm_plan(spark: SparkSession, base_dir: str, lookback_days: int = 365) -> DataFrame:
    """RFM scores of every buyer in the look-back window, as a lazy plan."""
    return rfm.rfm_segments(read_events(spark, base_dir, RFM_INPUT), lookback_days)


def _store(df: DataFrame, schema: T.StructType, name: str, csv_name: str) -> DataFrame:
    spark = df.sparkSession
    declare_table(spark, name, schema, output_path(spark, name))
    stored = replace_table_contents(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), name)
    write_csv(stored, output_path(spark, csv_name))
    return stored


def store_rfm(df: DataFrame, name: str = RFM_TABLE, csv_name: str = "dim_customer_rfm_csv") -> DataFrame:
    """Replace the stored customer table with ``df`` and export it as headed CSV."""
    return _store(df, RFM_SCHEMA, name, csv_name)


CUSTOMER_TABLE = "dim_customer"

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code_prefix", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("first_order_at", T.TimestampNTZType()),
        T.StructField("last_order_at", T.TimestampNTZType()),
    ]
)


def build_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person with a clean home location and order dates; replaces the stored table and its CSV export."""
    orders = read_raw_orders(spark, base_dir, ["order_id", "customer_id", "order_purchase_timestamp"])
    dimension = people.customer_dimension(read_customers(spark, base_dir), orders)
    return _store(dimension, CUSTOMER_SCHEMA, CUSTOMER_TABLE, f"{CUSTOMER_TABLE}_csv")


def rfm_segments(spark: SparkSession, base_dir: str, lookback_days: int = 365) -> DataFrame:
    """Score buyers, replace the stored customer dimension and its CSV export, return it."""
    return store_rfm(rfm_plan(spark, base_dir, lookback_days))


def rfm_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per segment, largest first."""
    return rfm.segment_counts(rfm_plan(spark, base_dir))


def rfm_score_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per (R, F) score pair with the pair's segment."""
    return rfm.score_grid(rfm_plan(spark, base_dir))


def segment_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: size, total and mean spend, mean recency and frequency."""
    return rfm.segment_value_summary(rfm_plan(spark, base_dir))


def rfm_from_order_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores from prepared orders, each order one payment in its own session."""
    return rfm.rfm_segments(order_ops.orders_as_payments(converted_orders(spark, base_dir)))


def repurchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's learned chance to buy again within 90 days, beside whether they did."""
    return models.repurchase_model(read_events(spark, base_dir, RFM_INPUT))


def rfm_repurchase_backtest(spark: SparkSession, base_dir: str, days_back: int = 90) -> DataFrame:
    """How many customers of each RFM segment bought in the last ``days_back`` days, segments being those before them."""
    events = read_events(spark, base_dir, RFM_INPUT)
    latest = events.agg(F.max("event_timestamp").cast("string")).first()[0]
    cut = F.lit(latest).cast("timestamp_ntz") - days(days_back)
    segments = rfm.rfm_segments(events.filter(F.col("event_timestamp") <= cut)).select(
        "user_id", F.coalesce("Customer_Segment", F.lit("none")).alias("Customer_Segment")
    )
    later = events.filter(is_stage("event_type", PAYMENT_COMPLETED) & F.col("user_id").isNotNull() & (F.col("event_timestamp") > cut))
    spent = later.select("event_id", "user_id", "cart_value_inr").distinct().groupBy("user_id").agg(
        F.coalesce(F.sum("cart_value_inr"), F.lit(0)).alias("spent")
    )
    joined = segments.join(spent, "user_id", "left").groupBy("Customer_Segment")
    return joined.agg(
        F.count(F.lit(1)).alias("customers"), F.count("spent").alias("returning_customers"),
        (F.count("spent") / F.count(F.lit(1))).alias("return_rate"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(22,2)").alias("later_gmv_inr"),
    )


def kpi_panel_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five dashboard measures per RFM segment of each row's user (null: no segment)."""
    events = read_events(spark, base_dir, RFM_INPUT)
    segments = rfm.rfm_segments(events).select("user_id", "Customer_Segment")
    return kpis.kpi_measures_by_user_group(events, segments, "Customer_Segment")


def rfm_segment_migration(spark: SparkSession, base_dir: str, days_back: int = 90) -> DataFrame:
    """Segment moves between scoring on all events and on events up to ``days_back`` days earlier.

    Both runs are scored in one pass: each row is tagged with the runs that
    see it, and metrics and quantile edges are computed per run.
    """
    events = read_events(spark, base_dir, RFM_INPUT)
    latest = events.agg(F.max("event_timestamp")).scalar()
    cutoff = latest - days(days_back)
    tagged = events.withColumn(
        "run",
        F.explode(
            F.when(F.col("event_timestamp") <= cutoff, F.array(F.lit("current"), F.lit("previous"))).otherwise(
                F.array(F.lit("current"))
            )
        ),
    )
    scored = rfm.score_rfm(rfm.rfm_metrics(tagged, rfm.scope_ends(tagged, ["run"]), 365, ["run"]), ["run"])
    side = scored.select("run", "user_id", "Customer_Segment")
    prev = side.filter(F.col("run") == "previous").select("user_id", F.col("Customer_Segment").alias("_p"))
    cur = side.filter(F.col("run") == "current").select("user_id", F.col("Customer_Segment").alias("_c"))
    return (
        prev.join(cur, "user_id", "full_outer")
        .groupBy(
            F.coalesce("_p", F.lit("none")).alias("previous_segment"),
            F.coalesce("_c", F.lit("none")).alias("current_segment"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("R_Score", T.IntegerType()),
        T.StructField("F_Score", T.IntegerType()),
        T.StructField("M_Score", T.IntegerType()),
        T.StructField("Customer_Segment", T.StringType()),
        T.StructField("snapshot_month", T.DateType()),
    ]
)


def monthly_rfm(events: DataFrame, months: Sequence[dt.date] | None = None, lookback_days: int = 365) -> DataFrame:
    """RFM segments as of the end of every month the events cover, in one pass.

    A run per month sees the rows before the next month starts; its snapshot
    is their latest time plus a day.  A payment can only fall in the
    look-back windows of the twelve or so months after it, so each payment
    row is tagged with those months only (a bounded fan-out), and the runs
    are scored together.
    """
    ev = events.filter(F.col("event_timestamp").isNotNull())
    month = F.trunc(F.col("event_timestamp"), "month")
    ends = ev.groupBy(month.alias("snapshot_month")).agg(F.max("event_timestamp").alias("scope_end"))
    if months is not None:
        ends = ends.filter(F.col("snapshot_month").isin([F.lit(m.isoformat()).cast("date") for m in months]))
    last_month = F.trunc(F.col("event_timestamp") + days(lookback_days), "month")
    payments = ev.filter(F.col("event_type") == "Payment Completed").withColumn(
        "snapshot_month", F.explode(F.sequence(month, last_month, F.expr("INTERVAL 1 MONTH")))
    )
    metrics = rfm.rfm_metrics(payments, ends, lookback_days, ["snapshot_month"])
    return rfm.score_rfm(metrics, ["snapshot_month"])


def rfm_snapshot_history(spark: SparkSession, base_dir: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Store month-end RFM segments, one partition per month, and return the whole history.

    Given ``months``, only those partitions are recomputed and replaced; else the whole history is.
    """
    path = output_path(spark, "rfm_snapshot_history")
    scored = monthly_rfm(read_events(spark, base_dir, RFM_INPUT), months)
    (
        scored.select(*[f.name for f in HISTORY_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if months is None else "dynamic")
        .partitionBy("snapshot_month")
        .parquet(path)
    )
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(
        "snapshot_month", "user_id", "R_Score", "F_Score", "M_Score", "Customer_Segment"
    )


def approx_rfm_quantile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quintile cut points of customers' spend and recency, from sketches that merge instead of a sort of all users."""
    events = read_events(spark, base_dir, RFM_INPUT)
    metrics = rfm.rfm_metrics(events, rfm.scope_ends(events))
    return approx.quantile_cuts(approx.metric_sketches(metrics, ["Monetary", "Recency"]), [0.2, 0.4, 0.6, 0.8])


def rfm_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-driven customer groups: k-means on recency, frequency and log spend."""
    return models.rfm_clusters(rfm_plan(spark, base_dir))


def session_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a session still unpaid after ten minutes pays later, learned from its events until then."""
    return models.conversion_model(read_events(spark, base_dir, RFM_INPUT))


def funnel_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL funnel summary per RFM segment of each (session, user) pair's user.

    Pairs of users without a segment (including a null user) form the null
    slice.  Shows where in the funnel each customer group drops off.
    """
    events = read_events(spark, base_dir, RFM_INPUT)
    segments = rfm.rfm_segments(events).select("user_id", "Customer_Segment")
    flags = funnel.session_stage_flags(events).join(segments, "user_id", "left")
    return funnel.funnel_summary(flags, by=["Customer_Segment"])


def payment_mix_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment types per customer segment, scored from prepared orders.

    Segments come from order-based RFM; payments are the distinct payment
    rows of the prepared orders.  Per (segment, payment type): payment rows,
    orders, paid value in BRL and its share of the segment's paid value.
    """
    converted = converted_orders(spark, base_dir)
    segments = rfm.rfm_segments(order_ops.orders_as_payments(converted)).select("user_id", "Customer_Segment")
    payments = read_payments(spark, base_dir, ["order_id", "payment_sequential", "payment_type", "payment_value"])
    rows = (
        payments.dropDuplicates(["order_id", "payment_sequential"])
        .join(converted.select("order_id", "user_id"), "order_id")
        .join(segments, "user_id", "left")
    )
    per_type = rows.groupBy("Customer_Segment", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(22,2)").alias("value_brl"),
    )
    totals = per_type.groupBy(F.col("Customer_Segment").alias("_seg")).agg(F.sum("value_brl").alias("_total"))
    # one row per segment (at most seven): broadcast
    return per_type.join(F.broadcast(totals), F.col("Customer_Segment").eqNullSafe(F.col("_seg"))).select(
        "Customer_Segment",
        "payment_type",
        "payments",
        "orders",
        "value_brl",
        F.try_divide(F.col("value_brl").cast("double"), F.when(F.col("_total") != 0, F.col("_total").cast("double"))).alias(
            "value_share"
        ),
    )


# --- the same results in DuckDB SQL ----------------------------------------


def rfm_sql(events_sql: str, lookback_days: int = 365) -> str:
    """RFM segments over the events selected by ``events_sql``."""
    return f"""
WITH ev AS ({events_sql}),
snap AS (SELECT max(event_timestamp) + INTERVAL 1 DAY AS s FROM ev),
pay AS (SELECT DISTINCT event_id, user_id, session_id, event_timestamp, cart_value_inr FROM ev, snap
        WHERE event_type = 'Payment Completed' AND user_id IS NOT NULL
          AND event_timestamp >= s - INTERVAL {lookback_days} DAY),
m AS (SELECT user_id, count(DISTINCT session_id) AS Frequency, coalesce(sum(cart_value_inr), 0) AS Monetary,
             date_sub('day', max(event_timestamp), (SELECT s FROM snap)) AS Recency
      FROM pay GROUP BY user_id),
{quantile_score_ctes("rq", "m", "Recency")},
{quantile_score_ctes("mq", "m", "Monetary")},
sc AS (
  SELECT m.*, (6 - ({quantile_score_sql("rq", "m.Recency")}))::INTEGER AS R_Score,
         CASE WHEN Frequency >= 8 THEN 5 WHEN Frequency >= 5 THEN 4 WHEN Frequency >= 3 THEN 3
              WHEN Frequency = 2 THEN 2 WHEN Frequency = 1 THEN 1 END AS F_Score,
         ({quantile_score_sql("mq", "m.Monetary")})::INTEGER AS M_Score
  FROM m)
SELECT user_id, Frequency::BIGINT AS Frequency, Monetary, Recency::BIGINT AS Recency,
       R_Score::INTEGER AS R_Score, F_Score::INTEGER AS F_Score, M_Score::INTEGER AS M_Score,
       CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
       CASE WHEN F_Score IS NULL THEN NULL
            WHEN R_Score >= 4 AND F_Score >= 4 THEN 'Champions'
            WHEN R_Score >= 3 AND F_Score >= 3 THEN 'Loyal Customers'
            WHEN R_Score >= 4 AND F_Score = 1 THEN 'New Buyers'
            WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk'
            WHEN R_Score <= 2 AND F_Score <= 2 THEN 'Hibernating'
            ELSE 'Need Attention' END AS Customer_Segment
FROM sc
"""


RFM_SEGMENTS_SQL = rfm_sql("SELECT * FROM user_events")

RFM_SEGMENT_COUNTS_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL})
SELECT Customer_Segment, count(*)::BIGINT AS customers FROM r
WHERE Customer_Segment IS NOT NULL GROUP BY 1
"""

RFM_SCORE_GRID_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL})
SELECT R_Score, F_Score, min(Customer_Segment) AS Customer_Segment, count(*)::BIGINT AS customers FROM r
WHERE F_Score IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_VALUE_SUMMARY_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL})
SELECT Customer_Segment, count(*)::BIGINT AS customers, sum(Monetary) AS monetary_total,
       avg(Monetary::DOUBLE) AS avg_monetary, avg(Recency::DOUBLE) AS avg_recency_days,
       avg(Frequency::DOUBLE) AS avg_frequency
FROM r WHERE Customer_Segment IS NOT NULL GROUP BY 1
"""

RFM_FROM_ORDER_FACT_SQL = rfm_sql(
    f"""
    SELECT order_id AS event_id, user_id, order_id AS session_id, order_timestamp AS event_timestamp,
           'Payment Completed' AS event_type, round_even(transaction_amount_inr * 19, 2) AS cart_value_inr
    FROM ({BUILD_ORDER_FACT_SQL}) WHERE order_timestamp IS NOT NULL"""
)

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH t AS (SELECT max(event_timestamp) - INTERVAL 90 DAY AS c FROM user_events),
cur AS ({RFM_SEGMENTS_SQL}),
prev AS ({rfm_sql("SELECT * FROM user_events WHERE event_timestamp <= (SELECT max(event_timestamp) - INTERVAL 90 DAY FROM user_events)")})
SELECT coalesce(prev.Customer_Segment, 'none') AS previous_segment,
       coalesce(cur.Customer_Segment, 'none') AS current_segment, count(*)::BIGINT AS customers
FROM prev FULL OUTER JOIN cur ON prev.user_id = cur.user_id
GROUP BY 1, 2
"""

PAYMENT_MIX_BY_SEGMENT_SQL = f"""
WITH r AS ({RFM_FROM_ORDER_FACT_SQL}),
o AS ({BUILD_ORDER_FACT_SQL}),
p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_value FROM order_payments),
j AS (SELECT r.Customer_Segment, p.* FROM p JOIN o USING (order_id) LEFT JOIN r ON o.user_id = r.user_id),
t AS (SELECT Customer_Segment, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
             coalesce(sum(payment_value), 0) AS value_brl FROM j GROUP BY 1, 2),
s AS (SELECT Customer_Segment, sum(value_brl) AS total FROM t GROUP BY 1)
SELECT t.Customer_Segment, payment_type, payments::BIGINT, orders::BIGINT, value_brl::DOUBLE,
       CASE WHEN total <> 0 THEN value_brl / total END::DOUBLE AS value_share
FROM t JOIN s ON t.Customer_Segment IS NOT DISTINCT FROM s.Customer_Segment
"""

KPI_PANEL_BY_SEGMENT_SQL = KPI_SQL_TEMPLATE.format(
    source=f"""(SELECT e.*, r.Customer_Segment FROM user_events e
                LEFT JOIN ({RFM_SEGMENTS_SQL}) r ON e.user_id = r.user_id)""",
    slice_expr="",
    where="",
    slice_key="Customer_Segment,",
    group_slice="GROUP BY Customer_Segment",
    slice_out="Customer_Segment,",
    join_a="LEFT JOIN a ON keys.Customer_Segment IS NOT DISTINCT FROM a.Customer_Segment",
    join_pay="LEFT JOIN pay ON keys.Customer_Segment IS NOT DISTINCT FROM pay.Customer_Segment",
)

RFM_REPURCHASE_BACKTEST_SQL = f"""
WITH c AS (SELECT max(event_timestamp) - INTERVAL 90 DAY AS cut FROM user_events),
r AS ({rfm_sql("SELECT * FROM user_events WHERE event_timestamp <= (SELECT max(event_timestamp) - INTERVAL 90 DAY FROM user_events)")}),
p AS (
  SELECT user_id, coalesce(sum(cart_value_inr), 0) AS spent
  FROM (SELECT DISTINCT event_id, user_id, cart_value_inr FROM user_events, c
        WHERE event_type = 'Payment Completed' AND event_timestamp > cut)
  WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(Customer_Segment, 'none') AS Customer_Segment, count(*) AS customers, count(spent) AS returning_customers,
       count(spent) / count(*) AS return_rate, coalesce(sum(spent), 0) AS later_gmv_inr
FROM r LEFT JOIN p USING (user_id) GROUP BY 1
"""

BUILD_CUSTOMER_DIMENSION_SQL = """
WITH o AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_purchase_timestamp) AS first_at, max(order_purchase_timestamp) AS last_at
  FROM raw_orders GROUP BY customer_id),
c AS (
  SELECT *, nullif(trim(regexp_replace(customer_city, '[\\s\\x{00A0}]+', ' ', 'g')), '') AS clean
  FROM (SELECT DISTINCT * FROM order_customers)),
forms AS (SELECT clean, count(*) AS n FROM c WHERE clean IS NOT NULL GROUP BY clean),
cities AS (SELECT lower(clean) AS folded, first(clean ORDER BY n DESC, clean) AS city FROM forms GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY last_at DESC NULLS LAST, customer_id) AS place
  FROM c LEFT JOIN o USING (customer_id)),
p AS (
  SELECT customer_unique_id AS user_id, max(clean) FILTER (WHERE place = 1) AS clean,
         max(customer_state) FILTER (WHERE place = 1) AS state, max(customer_zip_code_prefix) FILTER (WHERE place = 1) AS zip_code_prefix,
         coalesce(sum(orders), 0)::BIGINT AS orders, min(first_at) AS first_order_at, max(last_at) AS last_order_at
  FROM r GROUP BY customer_unique_id)
SELECT user_id, city, state, zip_code_prefix, orders, first_order_at, last_order_at
FROM p LEFT JOIN cities ON folded = lower(clean)
"""
