"""Canonical stage labels for feed rows whose spelling varies.

The feed sometimes carries a stage with different case, surrounding or
doubled spaces, no-break spaces or underscores.  A label is mapped to its
canonical stage when, after Unicode NFKC normalisation, replacing underscores
by spaces, collapsing white space and trimming, it equals the stage ignoring
case.  Spark has no NFKC function, so the few non-canonical labels go through
an Arrow-batched pandas UDF while canonical rows never leave the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import STAGES

_BY_FOLDED = {s.lower(): s for s in STAGES}


def canonical_stage_label(label: str | None) -> str | None:
    """The canonical stage for ``label``, or ``label`` itself when none matches."""
    if label is None:
        return None
    text = unicodedata.normalize("NFKC", label).replace("_", " ")
    text = " ".join(text.split())
    return _BY_FOLDED.get(text.lower(), label)


@F.pandas_udf(T.StringType())
def canonical_stage(labels: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_stage_label` over a batch of labels."""
    mapping = {label: canonical_stage_label(label) for label in labels.unique()}
    return labels.map(mapping).astype(object)
