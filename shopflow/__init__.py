"""Spark jobs for e-commerce order and clickstream analytics.

Prepares an order table from raw exports, measures the purchase funnel over a
clickstream, scores customers by recency, frequency and monetary value, and
maintains the warehouse tables behind a dashboard.  Every job is a DataFrame
plan that Spark partitions and optimises; see the README for the catalogue.
"""

__all__ = ["schemas", "session"]
