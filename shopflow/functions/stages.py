"""Expressions over event types: exact stage tests and stage order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import STAGES


def is_stage(event_type: Column | str, stage: str) -> Column:
    """True when the label equals ``stage`` exactly (case and spaces count); null for a null label.

    A plain equality, so that filters on it reach the Parquet reader.
    """
    col = F.col(event_type) if isinstance(event_type, str) else event_type
    return col == F.lit(stage)


def stage_flag(event_type: Column | str, stage: str) -> Column:
    """1 when the row is ``stage``, else 0, for ``max`` per group."""
    return F.when(is_stage(event_type, stage), 1).otherwise(0)


def stage_rank(event_type: Column | str) -> Column:
    """0-based funnel position of an exact stage label, null for other labels."""
    col = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = F.lit(None).cast("int")
    for i, stage in reversed(list(enumerate(STAGES))):
        expr = F.when(col == F.lit(stage), F.lit(i)).otherwise(expr)
    return expr
