"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize, release


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Every round each id takes the smallest label among its neighbours, then that label's own label, so that chains
    shrink by half or more.  Rounds go on until no label changes.  Labels live in stored tables, never on the driver.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = materialize(
        both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("b"))
        .select("doc_id", F.least("doc_id", "b").alias("component_id"), F.lit(True).alias("changed")),
        "labels",
    )
    while labels.filter("changed").limit(1).count():
        near = (
            both.join(labels.select(F.col("doc_id").alias("b"), "component_id"), "b")
            .groupBy(F.col("a").alias("doc_id")).agg(F.min("component_id").alias("near"))
        )
        taken = labels.join(near, "doc_id").select(
            "doc_id", F.col("component_id").alias("before"), F.least("component_id", "near").alias("now")
        )
        onward = labels.select(F.col("doc_id").alias("now"), F.col("component_id").alias("next"))
        after = taken.join(onward, "now", "left").select(
            "doc_id",
            F.coalesce("next", "now").alias("component_id"),
            (F.coalesce("next", "now") != F.col("before")).alias("changed"),
        )
        stepped = materialize(after, "labels")
        release(labels)
        labels = stepped
    release(both)
    return labels.select("doc_id", "component_id")
