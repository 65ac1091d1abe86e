"""Approximate traffic statistics from mergeable sketches.

Sketches combine per partition and merge, so no user, session or value list
is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_distinct(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct sessions and users per event date from HLL sketches.

    The DataSketches HLL keeps exact coupon lists while a day's cardinality
    is small, and with ``lg_config_k`` = 16 its relative standard error in
    estimation mode is about 0.4%, so every day stays far inside a 5% bound.
    Sketches are a few tens of kilobytes whatever the traffic, and merge
    across partitions; they can also be stored and unioned across days.
    """
    return (
        events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("event_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_config_k)).alias("sessions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
        )
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding ``share`` or more of the rows with a user, with their estimated row counts.

    Each task keeps a frequent-items sketch of at most 100 / ``share`` users, whatever their number, and only sketches
    are shuffled.  Counts are off by less than a twentieth of ``share`` of all rows.  No user with ``share`` is missed,
    none with less than 0.9 times that is reported.
    """
    tracked, most = round(100 / share), round(1.2 / share) + 1
    found = events.filter(F.col("user_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(user_id, {most}, {tracked})").alias("top")
    )
    return (
        found.select("total", F.explode("top").alias("top"))
        .filter(F.col("top.count") >= 0.95 * share * F.col("total"))
        .select(F.col("top.item").alias("user_id"), F.col("top.count").alias("approx_rows"))
    )


def metric_sketches(rows: DataFrame, metrics: Sequence[str], k: int = 1024) -> DataFrame:
    """A quantile sketch of each metric (KLL): ``metric`` and ``sketch``, a few kilobytes that can be stored.

    With ``k`` = 1024 ranks are off by less than half a percent of the rows.  Nulls are left out.
    """
    sketches = rows.agg(*[F.kll_sketch_agg_double(F.col(m).cast("double"), k).alias(m) for m in metrics])
    return sketches.unpivot([], list(metrics), "metric", "sketch")


def quantile_cuts(sketches: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """``metric``, ``quantile`` and ``value`` from sketches of the same or of different runs, merged by metric."""
    merged = sketches.groupBy("metric").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    cuts = [
        F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value")) for q in quantiles
    ]
    return (
        merged.filter(F.kll_sketch_get_n_double("sketch") > 0)
        .select("metric", F.explode(F.array(*cuts)).alias("cut")).select("metric", "cut.quantile", "cut.value")
    )
