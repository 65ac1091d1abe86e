"""Turn values collected from Spark back into typed literal columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_lit(value: Any, data_type: T.DataType) -> Column:
    """A literal of ``data_type`` that does not depend on the session time zone.

    Timestamps, dates and decimals go through their text form, so a
    ``timestamp_ntz`` keeps its wall-clock value exactly.
    """
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.StructType):
        return F.struct(
            *[
                typed_lit(value[i], f.dataType).alias(f.name)
                for i, f in enumerate(data_type.fields)
            ]
        )
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(data_type)
    if isinstance(value, Decimal):
        return F.lit(str(value)).cast(data_type)
    return F.lit(value).cast(data_type)
