"""Read the raw Parquet exports with explicit schemas.

Every reader names the columns it needs, so the scan's ReadSchema holds only
those and filters applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one export under ``base_dir`` with its declared schema.

    ``columns`` prunes the schema before the scan is planned, so unused
    columns are never decoded.
    """
    schema = schemas.TABLES[name]
    if columns is not None:
        by_name = {f.name: f for f in schema.fields}
        schema = T.StructType([by_name[c] for c in columns])
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_events(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "user_events", columns)


def read_raw_orders(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "raw_orders", columns)


def read_payments(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "order_payments", columns)


def read_customers(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "order_customers", columns)
