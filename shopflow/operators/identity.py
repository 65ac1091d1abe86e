"""Identity groups: users linked by shared sessions, followed transitively.

Connected components by min-label propagation on the bipartite user-session
graph, with pointer jumping (a user adopts its label's label) so long chains
collapse in logarithmically many rounds.  Only sessions carrying two or more users can link
anyone, so the graph is cut down to those first; every other user is a group
of one.  Each round is two grouped aggregates (combined map-side, so a hot
session or user never meets all its edges in one task) and a join; lineage
is cut every round by writing the labels to the reliable checkpoint folder, and the loop stops when no
label changes (a count, not a collect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def identity_components(events: DataFrame) -> DataFrame:
    """One row per non-null user: ``group_id`` (smallest member id) and ``group_size``."""
    pairs = events.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).select(
        "session_id", "user_id"
    ).distinct()
    shared = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("session_id")
    edges = materialize(pairs.join(shared, "session_id", "left_semi"), "identity-edges")
    labels = materialize(edges.select("user_id").distinct().withColumn("label", F.col("user_id")), "identity-labels")
    while True:
        session_label = edges.join(labels, "user_id").groupBy("session_id").agg(F.min("label").alias("_sl"))
        proposed = edges.join(session_label, "session_id").groupBy("user_id").agg(F.min("_sl").alias("_new"))
        stepped = labels.join(proposed, "user_id", "left").select(
            "user_id", F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label")
        )
        # pointer jumping: take the label's own label, halving chains each round
        jumped = stepped.join(
            stepped.select(F.col("user_id").alias("label"), F.col("label").alias("_jump")), "label", "left"
        ).select("user_id", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"))
        updated = materialize(jumped, "identity-labels")
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "user_id").filter(
            F.col("label") != F.col("_old")
        ).count()
        labels = updated
        if changed == 0:
            break
    users = events.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    grouped = users.join(labels, "user_id", "left").select(
        "user_id", F.coalesce(F.col("label"), F.col("user_id")).alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", F.col("group_size").cast("long"))
