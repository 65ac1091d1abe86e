"""The customer dimension: one clean row per person out of the records that each order brings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_city_name(name: str | None) -> str | None:
    """``name`` after Unicode NFKC normalisation, with single spaces and trimmed; null if nothing is left."""
    return " ".join(unicodedata.normalize("NFKC", name).split()) or None if name is not None else None


@F.pandas_udf(T.StructType([T.StructField("clean", T.StringType()), T.StructField("folded", T.StringType())]))
def _clean_city(names: pd.Series) -> pd.DataFrame:
    clean = [clean_city_name(name) for name in names]
    return pd.DataFrame({"clean": clean, "folded": [c and c.lower() for c in clean]}, dtype=object)


def city_names(customers: DataFrame) -> DataFrame:
    """The one form, ``city``, for each spelling in ``customer_city``: spellings that differ only in case or spacing are
    written as most customer records write them; ties go to the smallest in binary order."""
    spellings = customers.filter(F.col("customer_city").isNotNull()).groupBy("customer_city").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.select("customer_city", "n", _clean_city("customer_city").alias("name")).select("customer_city", "n", "name.*")
    forms = spellings.filter(F.col("clean").isNotNull()).groupBy("folded", "clean").agg(F.sum("n").alias("n"))
    best = forms.groupBy("folded").agg(F.min_by("clean", F.struct(-F.col("n"), "clean")).alias("city"))
    return spellings.join(best, "folded").select("customer_city", "city")


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per ``customer_unique_id``: a home location, the number of raw orders, and their first and last time.

    The location is that of the latest dated order's record, ties to the smallest ``customer_id``; without dated orders, that
    of the smallest ``customer_id``.  Copies of rows count once.
    """
    customers = customers.distinct()
    per_record = orders.select("order_id", "customer_id", "order_purchase_timestamp").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_order_at"),
        F.max("order_purchase_timestamp").alias("last_order_at"),
    )
    # smaller is later; undated records come last
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("last_order_at")
    preference = F.struct(F.col("last_order_at").isNull(), age, F.col("customer_id"))
    people = customers.join(per_record, "customer_id", "left").groupBy(F.col("customer_unique_id").alias("user_id")).agg(
        F.min_by(F.struct("customer_city", "customer_state", "customer_zip_code_prefix"), preference).alias("home"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
    )
    return people.withColumn("customer_city", F.col("home.customer_city")).join(city_names(customers), "customer_city", "left").select(
        "user_id",
        "city",
        F.col("home.customer_state").alias("state"),
        F.col("home.customer_zip_code_prefix").alias("zip_code_prefix"),
        "orders",
        "first_order_at",
        "last_order_at",
    )
