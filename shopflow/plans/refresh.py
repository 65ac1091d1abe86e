"""The full warehouse refresh: orders, backfilled sessions, events, funnel, customers.

Every stored output is replaced, never appended, so rerunning the refresh
after a stop on the same inputs leaves the same outputs.  The combined event
table is written once and read back, which cuts the lineage before the
funnel and the customer scoring read it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.stages import is_stage
from shopflow.operators import events as event_ops, funnel, rfm
from shopflow.operators.orders import DEFAULT_RATE, build_order_fact, convert_currency
from shopflow.plans.customers import rfm_sql, store_rfm
from shopflow.plans.orders import BACKFILL_ORDER_SESSIONS_SQL, converted_orders
from shopflow.plans.warehouse import publish_events
from shopflow.schemas import EVENT_COLUMNS, PAYMENT_COMPLETED, TABLES
from shopflow.session import output_path
from shopflow.sources.tables import read_events, read_table
from shopflow.sources.warehouse import replace_parquet, scan_csv_columns, write_csv


def unpaid_observed_events(events: DataFrame) -> DataFrame:
    """Feed rows of sessions with no 'Payment Completed' row, in warehouse columns.

    Rows without a session id are left out.
    """
    with_session = events.filter(F.col("session_id").isNotNull())
    paid = with_session.filter(is_stage("event_type", PAYMENT_COMPLETED)).select("session_id").distinct()
    return event_ops.warehouse_events(with_session.join(paid, "session_id", "left_anti"))


def combined_events(converted: DataFrame, events: DataFrame) -> DataFrame:
    """Backfilled order sessions plus observed unpaid sessions, renumbered."""
    backfill = event_ops.orders_to_events(converted, numbered=False)
    combined = backfill.unionByName(unpaid_observed_events(events))
    return event_ops.sequence_events(combined, materialize_input=True).select(*EVENT_COLUMNS)


def refresh(converted: DataFrame, events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Rebuild every stored output from converted orders and the event feed; returns the stored customer table.

    Writes: the converted order table, the combined event table and its CSV
    export, the warehouse event table, the funnel summary row and the stored
    customer table with its CSV export.
    """
    spark = events.sparkSession
    converted = replace_parquet(converted, output_path(spark, "orders_converted"))
    combined = replace_parquet(combined_events(converted, events), output_path(spark, "refresh_events"))
    # the three outputs below only read the stored combined events, so their
    # Spark jobs are submitted together and share the cluster
    with ThreadPoolExecutor(max_workers=3) as pool:
        published = pool.submit(publish_events, combined)
        summary = pool.submit(
            replace_parquet, funnel.events_funnel_summary(combined), output_path(spark, "refresh_funnel_summary")
        )
        scored = pool.submit(lambda: store_rfm(rfm.rfm_segments(combined, lookback_days)))
        published.result()
        summary.result()
        return scored.result()


def run_full_refresh(
    spark: SparkSession, base_dir: str, rate: Decimal | str = DEFAULT_RATE, lookback_days: int = 365
) -> DataFrame:
    """Run the refresh over Parquet exports and return customers per segment."""
    stored = refresh(converted_orders(spark, base_dir, rate), read_events(spark, base_dir), lookback_days)
    return rfm.segment_counts(stored)


def refresh_funnel_by_source(spark: SparkSession, base_dir: str, rate: Decimal | str = DEFAULT_RATE) -> DataFrame:
    """The refresh's funnel in two rows: sessions backfilled from orders, and unpaid sessions observed in the feed."""
    sources = {
        "backfilled": event_ops.orders_to_events(converted_orders(spark, base_dir, rate), numbered=False),
        "observed": unpaid_observed_events(read_events(spark, base_dir)),
    }
    first, second = (
        funnel.events_funnel_summary(events).select(F.lit(name).alias("source"), "*")
        .withColumn("lost_cart_gmv_inr", F.col("lost_cart_gmv_inr").cast("decimal(32,2)"))
        for name, events in sources.items()
    )
    return first.union(second)


def refresh_from_csv(
    spark: SparkSession, csv_dir: str, rate: Decimal | str = DEFAULT_RATE, lookback_days: int = 365
) -> DataFrame:
    """Run the refresh over headed CSV exports (``raw_orders.csv`` and so on) and return the stored customer table.

    Columns are found by their header, whatever their order in the files.
    """

    def export(name: str) -> DataFrame:
        columns = {field.name: field.dataType for field in TABLES[name]}
        return scan_csv_columns(spark, f"{csv_dir.rstrip('/')}/{name}.csv", columns)

    orders = build_order_fact(export("raw_orders"), export("order_payments"), export("order_customers"))
    return refresh(convert_currency(orders, rate), export("user_events"), lookback_days)


def refresh_from_csv_exports(
    spark: SparkSession, base_dir: str, rate: Decimal | str = "18.75", lookback_days: int = 180
) -> DataFrame:
    """Export the tables as headed CSV, gzipped, and refresh from these files, at another exchange rate and look-back."""
    folder = output_path(spark, "csv_exports")
    for name in TABLES:
        write_csv(read_table(spark, base_dir, name), f"{folder}/{name}.csv", compression="gzip")
    customers = refresh_from_csv(spark, folder, rate, lookback_days)
    return customers.withColumn("Monetary", F.col("Monetary").cast("decimal(32,2)"))


def refresh_funnel_summary(spark: SparkSession) -> DataFrame:
    """The funnel summary row written by the latest refresh."""
    return spark.read.parquet(output_path(spark, "refresh_funnel_summary"))


RUN_FULL_REFRESH_SQL = f"""
WITH r AS ({rfm_sql(f'''
    SELECT event_id, user_id, session_id, event_timestamp, event_type, cart_value_inr
    FROM ({BACKFILL_ORDER_SESSIONS_SQL})
    UNION ALL
    SELECT 'x' || CAST(row_number() OVER () AS VARCHAR), user_id, session_id, event_timestamp, event_type,
           coalesce(cart_value_inr, 0)
    FROM user_events
    WHERE session_id IS NOT NULL AND session_id NOT IN (
        SELECT session_id FROM user_events WHERE event_type = 'Payment Completed' AND session_id IS NOT NULL)''')})
SELECT Customer_Segment, count(*)::BIGINT AS customers FROM r
WHERE Customer_Segment IS NOT NULL GROUP BY 1
"""
