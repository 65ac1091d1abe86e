"""Table schemas and the funnel's stage labels."""

from __future__ import annotations

from pyspark.sql import types as T

# The four funnel stages, in funnel order.
PRODUCT_VIEW = "Product View"
ADD_TO_CART = "Add to Cart"
CHECKOUT_INITIATED = "Checkout Initiated"
PAYMENT_COMPLETED = "Payment Completed"
STAGES = (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_INITIATED, PAYMENT_COMPLETED)

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    ]
)

ORDER_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", MONEY),
    ]
)

ORDER_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)

# The raw clickstream feed as received, with the collector's arrival time.
USER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("cart_value_inr", MONEY),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The warehouse event table: the feed without its arrival time.
FACT_USER_EVENTS = T.StructType([f for f in USER_EVENTS.fields if f.name != "received_at"])
EVENT_COLUMNS = tuple(f.name for f in FACT_USER_EVENTS.fields)

# The prepared order table.
ORDER_FACT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("transaction_amount_inr", MONEY_SUM),
    ]
)

TABLES = {
    "raw_orders": RAW_ORDERS,
    "order_payments": ORDER_PAYMENTS,
    "order_customers": ORDER_CUSTOMERS,
    "user_events": USER_EVENTS,
}

# Declared widths of the warehouse event table's text columns.
ID_MAX_CHARS = 64
STAGE_MAX_CHARS = 32
