"""Time arithmetic on ``timestamp_ntz`` that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(interval: Column) -> Column:
    """Whole elapsed 24-hour periods in a day-time interval (truncated)."""
    return F.extract(F.lit("DAY"), interval).cast("long")


def interval_seconds(interval: Column) -> Column:
    """A day-time interval as exact decimal seconds (negative when reversed)."""
    return (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), interval).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), interval).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), interval).cast("decimal(20,6)")
    )


def minutes(n: Column | int) -> Column:
    """A day-time interval of ``n`` minutes."""
    return F.make_dt_interval(mins=n if isinstance(n, Column) else F.lit(n))


def days(n: int) -> Column:
    return F.make_dt_interval(days=F.lit(n))


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def hour_start(ts: Column) -> Column:
    """The ``timestamp_ntz`` hour containing ``ts`` (``date_trunc`` would return a
    session-time-zone ``timestamp``)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
