"""Warehouse maintenance jobs: publishing, exports, layouts and merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow import schemas
from shopflow.functions.stages import is_stage
from shopflow.functions.timeexpr import days
from shopflow.operators import events as event_ops
from shopflow.schemas import MONEY_SUM, PAYMENT_COMPLETED, STAGES
from shopflow.operators.ordering import range_count
from shopflow.plans.customers import RFM_TABLE, rfm_segments, store_rfm
from shopflow.session import materialize, output_path, release
from shopflow.sources.tables import read_events
from shopflow.operators.funnel import events_funnel_summary
from shopflow.sources.warehouse import declare_table, query_warehouse, read_csv, replace_table_contents, write_csv

EVENT_TABLE = "fact_user_events"


def publish_events(events: DataFrame) -> DataFrame:
    """Declare the warehouse event table if absent, replace its rows, export headed CSV."""
    spark = events.sparkSession
    declare_table(spark, EVENT_TABLE, schemas.FACT_USER_EVENTS, output_path(spark, EVENT_TABLE))
    stored = replace_table_contents(event_ops.warehouse_events(events), EVENT_TABLE)
    write_csv(stored, output_path(spark, f"{EVENT_TABLE}_csv"))
    return stored


def publish_event_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed into the warehouse event table and export it as CSV."""
    return publish_events(read_events(spark, base_dir))


def _replace_from_itself(changed: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``store`` a table's changed rows, which must lie elsewhere while its files are replaced."""
    copy = materialize(changed, "changed")
    stored = store(copy)
    release(copy)
    return stored


def without_user_ids(events: DataFrame, forgotten: DataFrame) -> DataFrame:
    """``events`` with a null ``user_id`` where it is one of the ``forgotten``.

    The forgotten are held in memory and events pass by them, so a very busy user's events are never sorted in one task.
    """
    marked = events.join(forgotten.withColumn("forgotten", F.lit(True)).hint("shuffle_hash"), "user_id", "left")
    return marked.withColumn("user_id", F.when(F.col("forgotten").isNull(), F.col("user_id"))).select(events.columns)


def forget_users(spark: SparkSession, inactive_days: int = 365) -> DataFrame:
    """Remove the ids of users last seen over ``inactive_days`` days before the latest stored event; returns the event table.

    Their events stay, without a user, so that measures per session don't change.  Their rows in the stored table of scored
    customers go.  Both tables and their CSV exports are written anew, so that no file of theirs holds a forgotten id.
    Users without a dated event stay.  Running it again changes nothing.
    """
    events = spark.table(EVENT_TABLE)
    last_seen = materialize(events.groupBy("user_id").agg(F.max("event_timestamp").alias("last_seen")), "last-seen")
    latest = last_seen.agg(F.max("last_seen").cast("string")).first()[0]  # as text, it can't shift with the time zone
    cut = F.lit(latest).cast("timestamp_ntz") - days(inactive_days)
    forgotten = last_seen.filter(F.col("user_id").isNotNull() & (F.col("last_seen") < cut)).select("user_id")
    stored = _replace_from_itself(without_user_ids(events, forgotten), publish_events)
    if spark.catalog.tableExists(RFM_TABLE):
        _replace_from_itself(spark.table(RFM_TABLE).join(forgotten, "user_id", "left_anti"), store_rfm)
    release(last_seen)
    return stored


def forget_inactive_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the feed as the event table, then remove the identity of people not seen for a year from what is stored."""
    publish_event_fact(spark, base_dir)
    return forget_users(spark)


def warehouse_funnel_summary(spark: SparkSession) -> DataFrame:
    """The funnel summary of the stored warehouse event table."""
    return events_funnel_summary(query_warehouse(spark, "SELECT * FROM fact_user_events"))


def read_event_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the feed as headed CSV and read it back with the feed's explicit schema."""
    path = output_path(spark, "user_events_csv")
    write_csv(read_events(spark, base_dir), path)
    return read_csv(spark, path, schemas.USER_EVENTS)


#: Customers who had lapsed and came back to the site after their last payment, without buying.
RETURNED_LAPSED_CUSTOMERS = """
WITH last_payments AS (
  SELECT user_id, max(event_timestamp) AS paid_at FROM fact_user_events WHERE event_type = 'Payment Completed' GROUP BY user_id
)
SELECT user_id, Customer_Segment, Monetary, count(DISTINCT session_id) AS visits,
       max(event_timestamp) AS last_visit_at, max(cart_value_inr) AS largest_cart_inr
FROM dim_customer_rfm JOIN last_payments USING (user_id) JOIN fact_user_events USING (user_id)
WHERE Customer_Segment IN ('At Risk', 'Hibernating') AND event_timestamp > paid_at
GROUP BY user_id, Customer_Segment, Monetary
"""


def answer_question(spark: SparkSession, base_dir: str, question: str = RETURNED_LAPSED_CUSTOMERS) -> DataFrame:
    """Store the event table and the scored customers, then run ``question``, an analyst's query over both as SQL text.

    The tables are ``fact_user_events`` and ``dim_customer_rfm``.
    """
    publish_event_fact(spark, base_dir)
    rfm_segments(spark, base_dir)
    return query_warehouse(spark, question)


# --- lookup layout ----------------------------------------------------------

LAYOUT_TABLE = "user_events_layout"
TYPE_KEY = "event_type_key"
OTHER_TYPE_FOLDERS = 8


def event_type_key(event_type: Column) -> Column:
    """Partition value for an event type: the stage itself, or one of a fixed number of folders for all else.

    Feeds bring ever new misspelt labels, which must not each make a folder.
    """
    other = F.concat(F.lit("other-"), F.pmod(F.xxhash64(event_type), F.lit(OTHER_TYPE_FOLDERS)).cast("string"))
    return F.when(event_type.isin(*STAGES), event_type).otherwise(other)


def write_event_layout(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the feed partitioned by event type and bucketed and sorted by session; returns it as ``stored_layout`` does.

    The bucket count follows the input size (about 64 MB per bucket, at
    least the cluster's parallelism) unless given.  Rows are
    hash-partitioned by session first so each task writes one bucket; a
    session holding a large share of rows therefore lands in one writer task,
    which is the price of keeping every session in a single bucket.
    """
    events = read_events(spark, base_dir)
    n = buckets or range_count(events)
    (
        events.withColumn(TYPE_KEY, event_type_key(F.col("event_type")))
        .repartition(n, "session_id")
        .write.mode("overwrite")
        .option("path", output_path(spark, LAYOUT_TABLE))
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .option("parquet.bloom.filter.enabled#session_id", "true")
        .partitionBy(TYPE_KEY)
        .bucketBy(n, "session_id")
        .sortBy("session_id", "event_timestamp")
        .saveAsTable(LAYOUT_TABLE)
    )
    return stored_layout(spark)


def stored_layout(spark: SparkSession) -> DataFrame:
    """All rows of the stored layout, in the columns of the feed.

    Plain filters read little: of one event type only its folder, of one
    session a single bucket and few row groups, since rows are sorted by
    session, and of one user the row groups whose bloom filter may hold it.
    """
    table = spark.table(LAYOUT_TABLE)
    columns = schemas.USER_EVENTS.fieldNames()
    # a stage's name is that of its folder, so a filter on it selects folders; and the others say of each stage that they
    # don't have it, by which the planner leaves them out
    stages = table.filter(F.col(TYPE_KEY).isin(*STAGES)).withColumn("event_type", F.col(TYPE_KEY))
    others = table.filter(~F.col(TYPE_KEY).isin(*STAGES))
    for stage in STAGES:
        others = others.filter(~F.col("event_type").eqNullSafe(stage))
    return stages.select(columns).union(others.select(columns))


def lookup_events(
    spark: SparkSession,
    event_type: str | None = None,
    session_id: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """Rows of the stored layout matching every given value exactly."""
    wanted = {"event_type": event_type, "session_id": session_id, "user_id": user_id}
    found = stored_layout(spark)
    for column, value in wanted.items():
        if value is not None:
            found = found.filter(F.col(column) == value)
    return found


# --- idempotent merges --------------------------------------------------------

STORE_TABLE = "event_store"


def create_event_store(initial: DataFrame, buckets: int | None = None) -> None:
    """Replace the event store with one row per distinct event id of ``initial``.

    The store is bucketed by ``event_id``, so later merges anti-join against
    it without shuffling the stored side.  Rows are hash-partitioned by the
    bucket column first, so each task writes one file per bucket.
    """
    spark = initial.sparkSession
    n = buckets or range_count(initial)
    (
        initial.dropDuplicates(["event_id"])
        .repartition(n, "event_id")
        .write.mode("overwrite")
        .option("path", output_path(spark, STORE_TABLE))
        .bucketBy(n, "event_id")
        .saveAsTable(STORE_TABLE)
    )


def merge_new_events(batch: DataFrame, table: str = STORE_TABLE) -> None:
    """Append the batch's events whose id is not stored yet; stored rows never change.

    Merging the same batch again appends nothing.
    """
    spark = batch.sparkSession
    stored_ids = spark.table(table).select("event_id")
    fresh = batch.dropDuplicates(["event_id"]).join(stored_ids, "event_id", "left_anti")
    fresh.select(*spark.table(table).columns).write.insertInto(table)
    spark.catalog.refreshTable(table)


def append_events_dedup(spark: SparkSession, base_dir: str, split_at: str = "2026-07-01 00:00:00") -> DataFrame:
    """Store the feed received before ``split_at``, merge the rest, return the table."""
    events = read_events(spark, base_dir)
    early = F.col("received_at") < F.lit(split_at).cast("timestamp_ntz")
    create_event_store(events.filter(early))
    merge_new_events(events.filter(~early | F.col("received_at").isNull()))
    return spark.table(STORE_TABLE)


# --- keyed upsert of customer purchase metrics --------------------------------

PAYMENTS_TABLE = "customer_payment_events"
METRICS_TABLE = "customer_metrics"
USER_BUCKET = "user_bucket"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_purchase_at", T.TimestampNTZType()),
        T.StructField("last_purchase_at", T.TimestampNTZType()),
        T.StructField("paying_sessions", T.LongType()),
        T.StructField("monetary", MONEY_SUM),
        T.StructField(USER_BUCKET, T.IntegerType()),
    ]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("cart_value_inr", schemas.MONEY),
        T.StructField(USER_BUCKET, T.IntegerType()),
    ]
)


def _user_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def _payment_rows(batch: DataFrame, buckets: int) -> DataFrame:
    return (
        batch.filter(
            is_stage("event_type", PAYMENT_COMPLETED)
            & F.col("user_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        )
        .select("event_id", "user_id", "session_id", "event_timestamp", "cart_value_inr")
        .dropDuplicates(["event_id"])
        .withColumn(USER_BUCKET, _user_bucket(buckets))
    )


def merge_payment_batch(batch: DataFrame, buckets: int = 16, reset: bool = False) -> None:
    """Merge feed rows into the per-customer metrics table keyed by user.

    New payment events (by id) are appended to a payment table partitioned by
    user bucket; then every user bucket the batch touches is recomputed from
    that table and replaced (dynamic partition overwrite), so existing users
    are updated and untouched buckets are not rewritten.  Re-merging a batch,
    or merging again after a stop between the two writes, leaves the same
    table.  ``reset`` starts both tables from this batch alone.
    """
    spark = batch.sparkSession
    pay_path, metrics_path = output_path(spark, PAYMENTS_TABLE), output_path(spark, METRICS_TABLE)
    payments = _payment_rows(batch, buckets)
    if reset:
        payments.write.mode("overwrite").partitionBy(USER_BUCKET).parquet(pay_path)
    else:
        stored = spark.read.schema(PAYMENT_SCHEMA).parquet(pay_path).select(USER_BUCKET, "event_id")
        fresh = payments.join(stored, [USER_BUCKET, "event_id"], "left_anti")
        fresh.write.mode("append").partitionBy(USER_BUCKET).parquet(pay_path)
    touched = payments.select(USER_BUCKET).distinct()
    detail = spark.read.schema(PAYMENT_SCHEMA).parquet(pay_path).join(touched, USER_BUCKET, "left_semi")
    metrics = detail.groupBy(USER_BUCKET, "user_id").agg(
        F.min("event_timestamp").alias("first_purchase_at"),
        F.max("event_timestamp").alias("last_purchase_at"),
        F.count_distinct("session_id").cast("long").alias("paying_sessions"),
        F.coalesce(F.sum("cart_value_inr"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
    )
    (
        metrics.select(*METRICS_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if reset else "dynamic")
        .partitionBy(USER_BUCKET)
        .parquet(metrics_path)
    )


def customer_metrics(spark: SparkSession) -> DataFrame:
    """The per-customer metrics table as stored."""
    return spark.read.schema(METRICS_SCHEMA).parquet(output_path(spark, METRICS_TABLE)).drop(USER_BUCKET)


def customer_metrics_upsert(spark: SparkSession, base_dir: str, days_per_merge: int | None = None) -> DataFrame:
    """Replay the feed's daily batches (by received date) into the keyed metrics table.

    The first day resets the tables; later days are merged in date order,
    ``days_per_merge`` days per merge (all remaining days in one merge by
    default — merging is by event id and per user bucket, so grouping days
    does not change the result).
    """
    events = read_events(spark, base_dir, ["event_id", "user_id", "session_id", "event_timestamp", "event_type",
                                           "cart_value_inr", "received_at"])
    day = F.to_date("received_at")
    first = events.agg(F.min(day).alias("d")).collect()[0]["d"]
    if first is None:
        merge_payment_batch(events.limit(0), reset=True)
        return customer_metrics(spark)
    merge_payment_batch(events.filter(day == F.lit(first)), reset=True)
    rest = events.filter(day > F.lit(first))
    if days_per_merge is None:
        merge_payment_batch(rest)
    else:
        last = events.agg(F.max(day).alias("d")).collect()[0]["d"]
        start = first + dt.timedelta(days=1)
        while start <= last:
            end = start + dt.timedelta(days=days_per_merge)
            merge_payment_batch(rest.filter((day >= F.lit(start)) & (day < F.lit(end))))
            start = end
    return customer_metrics(spark)


FORGET_INACTIVE_USERS_SQL = """
WITH gone AS (
  SELECT user_id FROM user_events GROUP BY user_id
  HAVING max(event_timestamp) < (SELECT max(event_timestamp) FROM user_events) - INTERVAL 365 DAY)
SELECT event_id, CASE WHEN user_id NOT IN (SELECT user_id FROM gone WHERE user_id IS NOT NULL) THEN user_id END AS user_id,
       session_id, event_timestamp, event_type, coalesce(cart_value_inr, 0) AS cart_value_inr
FROM user_events
"""
