"""Whole paths of sessions through the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.stages import stage_rank
from shopflow.functions.timeexpr import hour_start
from shopflow.operators.events import conform_events
from shopflow.schemas import MONEY_SUM, STAGES
from shopflow.session import materialize


def session_paths(events: DataFrame) -> DataFrame:
    """Each session's stages in order of time, then event id, as ``steps``: one digit per stage, its place in the funnel.

    Repeats of a stage count once.  They are dropped within each hour of a session before the session is gathered, so that
    a busy session doesn't lie whole in one sort, and what is gathered grows with its path, not with its events.
    ``cart_value_inr`` is the session's largest.  Events without a session, a time or a stage are left out.
    """
    dated = events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    staged = conform_events(dated).select(
        "session_id", hour_start(F.col("event_timestamp")).alias("hour"), "event_timestamp", "event_id",
        stage_rank("event_type").cast("string").alias("step"), "cart_value_inr",
    )
    staged = staged.filter(F.col("step").isNotNull()).distinct()  # copies
    hour = Window.partitionBy("session_id", "hour")
    moves = staged.select(
        "session_id",
        F.struct("event_timestamp", "event_id", "step").alias("move"),
        F.max("cart_value_inr").over(hour).alias("cart_value_inr"),
        F.lag("step").over(hour.orderBy("event_timestamp", "event_id")).alias("before"),
    ).filter(F.col("before").isNull() | (F.col("before") != F.col("step")))
    whole = moves.groupBy("session_id").agg(
        F.array_join(F.array_sort(F.collect_list("move")).getField("step"), "").alias("steps"),
        F.max("cart_value_inr").alias("cart_value_inr"),
    )
    # an hour may go on with the stage that the last one ended with
    return whole.withColumn("steps", F.regexp_replace("steps", r"(.)\1+", "$1"))


def path_report(events: DataFrame) -> DataFrame:
    """Per path: its sessions, their share of all sessions with a path, and the sum of their cart values."""
    per_path = materialize(
        session_paths(events).groupBy("steps").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("cart_value_inr").cast(MONEY_SUM).alias("cart_value_inr")
        ),
        "paths",
    )
    total = per_path.agg(F.sum("sessions")).first()[0] or 1
    names = F.array(*[F.lit(stage) for stage in STAGES])
    stages = F.transform(F.split("steps", ""), lambda step: F.get(names, step.cast("int")))
    return per_path.select(
        F.array_join(stages, " > ").alias("path"), "sessions", (F.col("sessions") / total).alias("session_share"), "cart_value_inr"
    )
