"""Order preparation: one row per paid order with the person who bought it.

The exports repeat rows, split payments over several rows, carry payments
for unknown orders and per-order customer ids.  Deduplication and payment
totals are aggregates keyed by ``order_id``; repeated export rows collapse
map-side before any shuffle, and the payment totals come out hash
partitioned by ``order_id``, ready for the join with the orders.  The
customer join shuffles on ``customer_id``, which is unique per order and
therefore never skewed, even when one person places a large share of all
orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.stages import is_stage
from shopflow.functions.timeexpr import whole_days
from shopflow.schemas import MONEY, MONEY_SUM, PAYMENT_COMPLETED

DEFAULT_RATE = Decimal("19.0")


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders with repeated export rows removed (equal ids are copies)."""
    return raw_orders.dropDuplicates(["order_id"])


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum of non-null payment values per order over distinct payment rows, 0.00 when all null."""
    return (
        payments.dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("payment_value"), F.lit(0).cast(MONEY)).cast(MONEY_SUM).alias("paid_total"))
    )


def customer_identity(customers: DataFrame) -> DataFrame:
    """Per-order customer id to person, one row per customer id."""
    return customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])


def build_order_fact(raw_orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid orders of known customers with their person, time and total paid.

    Orders without a payment row and orders whose customer id is unknown are
    dropped; payments of unknown orders fall out of the inner join.  The
    amount keeps its source currency (BRL) despite the column name, which
    the warehouse fixes in :func:`convert_currency`.
    """
    orders = distinct_orders(raw_orders.select("order_id", "customer_id", "order_purchase_timestamp"))
    return (
        orders.join(payment_totals(payments), "order_id")
        .join(customer_identity(customers), "customer_id")
        .select(
            "order_id",
            F.col("customer_unique_id").alias("user_id"),
            F.col("order_purchase_timestamp").alias("order_timestamp"),
            F.col("paid_total").alias("transaction_amount_inr"),
        )
    )


def order_fact_rejects(raw_orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that preparation drops and payments it cannot attach, with reasons.

    'no_payment' wins over 'unknown_customer' when both apply;
    'orphan_payment' marks payment order ids absent from the orders.
    """
    orders = distinct_orders(raw_orders.select("order_id", "customer_id"))
    paid_ids = payments.select("order_id").distinct().withColumn("_paid", F.lit(True))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    dropped = (
        orders.join(paid_ids, "order_id", "left")
        .join(known, "customer_id", "left")
        .filter(F.col("_paid").isNull() | F.col("_known").isNull())
        .select(
            "order_id",
            F.when(F.col("_paid").isNull(), F.lit("no_payment")).otherwise(F.lit("unknown_customer")).alias("reason"),
        )
    )
    orphans = paid_ids.join(orders, "order_id", "left_anti").select("order_id", F.lit("orphan_payment").alias("reason"))
    return dropped.unionByName(orphans)


def convert_currency(orders: DataFrame, rate: Decimal | str | float = DEFAULT_RATE) -> DataFrame:
    """Convert BRL amounts to INR at ``rate``, keeping the original amount.

    Exact decimal arithmetic, rounded half to even to 2 places.  A frame
    without ``transaction_amount_inr`` is returned unchanged.
    """
    if "transaction_amount_inr" not in orders.columns:
        return orders
    r = Decimal(str(rate))
    brl = F.col("transaction_amount_inr").cast(MONEY_SUM)
    return orders.select(
        "order_id",
        "user_id",
        "order_timestamp",
        F.bround(brl * F.lit(str(r)).cast("decimal(12,4)"), 2).cast(MONEY_SUM).alias("transaction_amount_inr"),
        brl.alias("transaction_amount_brl"),
    )


def order_daily_totals(converted: DataFrame) -> DataFrame:
    """Orders, buyers and sales in both currencies per purchase date."""
    return (
        converted.filter(F.col("order_timestamp").isNotNull())
        .groupBy(F.to_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("transaction_amount_brl").alias("gmv_brl"),
            F.sum("transaction_amount_inr").alias("gmv_inr"),
        )
    )


def order_time_span(orders: DataFrame) -> DataFrame:
    """First and last order time and whole days between them, at least one."""
    return orders.agg(
        F.min("order_timestamp").alias("first_order_ts"), F.max("order_timestamp").alias("last_order_ts")
    ).select(
        "first_order_ts",
        "last_order_ts",
        F.when(
            F.col("first_order_ts").isNotNull(),
            F.greatest(whole_days(F.col("last_order_ts") - F.col("first_order_ts")), F.lit(1).cast("long")),
        ).alias("span_days"),
    )


def repeat_buyer_share(orders: DataFrame) -> DataFrame:
    """Orders, buyers, buyers with two or more orders, and their share."""
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
        F.count("user_id").alias("buyers"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("n") >= 2)).alias("repeat_buyers"),
    ).select(
        "orders",
        "buyers",
        F.col("repeat_buyers").cast("long"),
        F.try_divide(F.col("repeat_buyers").cast("double"), F.when(F.col("buyers") > 0, F.col("buyers").cast("double"))).alias(
            "repeat_share"
        ),
    )


def distinct_users(orders: DataFrame) -> DataFrame:
    """The set of users who ordered."""
    return orders.select("user_id").distinct()


def orders_as_payments(converted: DataFrame) -> DataFrame:
    """Each order as one payment event in a session of its own."""
    return converted.filter(F.col("order_timestamp").isNotNull()).select(
        F.col("order_id").alias("event_id"),
        "user_id",
        F.col("order_id").alias("session_id"),
        F.col("order_timestamp").alias("event_timestamp"),
        F.lit("Payment Completed").alias("event_type"),
        F.col("transaction_amount_inr").alias("cart_value_inr"),
    )



def order_payment_reconciliation(converted: DataFrame, events: DataFrame) -> DataFrame:
    """Paid orders beside the feed's payment events of the same user at the same time.

    One row for each ``user_id`` and ``paid_at`` found on either side, with the number and the total of both.  Orders
    without a time, and payments without a user or time, are left out; copies of an event count once.
    """
    none, amount = F.lit(0).cast("long"), lambda column, kind: F.col(column).cast(kind)
    orders = converted.filter(F.col("order_timestamp").isNotNull()).select(
        "user_id", F.col("order_timestamp").alias("paid_at"), F.lit(1).cast("long").alias("orders"), none.alias("payment_events"),
        amount("transaction_amount_inr", MONEY_SUM).alias("order_inr"), F.lit(0).cast(MONEY).alias("event_inr"),
    )
    payments = (
        events.filter(
            is_stage("event_type", PAYMENT_COMPLETED) & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .select("event_id", "user_id", "event_timestamp", "cart_value_inr").distinct()
        .select(
            "user_id", F.col("event_timestamp").alias("paid_at"), none.alias("orders"), F.lit(1).cast("long").alias("payment_events"),
            F.lit(0).cast(MONEY_SUM).alias("order_inr"), amount("cart_value_inr", MONEY).alias("event_inr"),
        )
    )
    # both sides pass through one shuffle instead of a join, and combine before it
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
    both = orders.union(payments).groupBy("user_id", "paid_at").agg(
        F.sum("orders").alias("orders"), F.sum("payment_events").alias("payment_events"),
        total("order_inr", "decimal(32,2)"), total("event_inr", MONEY_SUM),
    )
    status = (
        F.when(F.col("payment_events") == 0, F.lit("missing_event"))
        .when(F.col("orders") == 0, F.lit("missing_order"))
        .when(F.col("order_inr") != F.col("event_inr"), F.lit("amount_differs"))
        .otherwise(F.lit("matched"))
    )
    return both.withColumn("status", status)


def purchase_retention(converted: DataFrame) -> DataFrame:
    """How many of each month's new buyers order again in each later month, and what they spend.

    One row for each ``cohort_month`` and ``months_since`` with an order.  Orders without a time are left out.
    """
    monthly = (
        converted.filter(F.col("order_timestamp").isNotNull())
        .groupBy("user_id", F.trunc("order_timestamp", "month").alias("month"))
        .agg(F.sum("transaction_amount_inr").alias("spent"))
    )
    # windows see a row for each month of a user, and then a row for each month of a cohort
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    number = lambda month: F.year(month) * 12 + F.month(month)
    sizes = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return (
        monthly.select("month", "spent", cohort)
        .groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").cast("decimal(32,2)").alias("sales_inr"))
        .select("cohort_month", "months_since", "buyers", (F.col("buyers") / sizes).alias("retention_share"), "sales_inr")
    )


def second_order_timing(converted: DataFrame) -> DataFrame:
    """The share of buyers who order again within so many days, by the product-limit (Kaplan-Meier) estimate.

    A buyer without a second order counts as waiting up to the latest order of all, so recent buyers don't lower the
    estimate.  One row for each number of whole days after which someone ordered again.
    """
    dated = converted.filter(F.col("order_timestamp").isNotNull()).select("user_id", "order_timestamp", "order_id")
    in_order = Window.partitionBy("user_id").orderBy("order_timestamp", "order_id")
    second = F.max(F.when(F.col("place") == 2, F.col("order_timestamp")))
    until = F.coalesce("second", dated.agg(F.max("order_timestamp")).scalar())
    waits = (
        # a filter on the place is applied before rows are shuffled, too, so frequent buyers cost no more than others
        dated.withColumn("place", F.row_number().over(in_order)).filter("place <= 2")
        .groupBy("user_id").agg(F.min("order_timestamp").alias("first"), second.alias("second"))
        .groupBy(whole_days(until - F.col("first")).alias("days_since_first"))
        .agg(F.count(F.lit(1)).alias("users"), F.count("second").alias("reordered"))
    )
    # one row for each day at most
    by_wait = Window.orderBy("days_since_first")
    still_waiting = F.sum("users").over(by_wait.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk")
    share = 1 - F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_wait)
    return waits.select("days_since_first", still_waiting, "reordered").filter("reordered > 0").withColumn("returned_share", share)
