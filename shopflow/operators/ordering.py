"""Exact global positions without funnelling all rows through one task.

A window without ``partitionBy`` sorts every row in a single task.  Instead
the rows are cut into key ranges whose split points are fixed as literals:

1. a range repartition samples the keys and yields one partition per range;
   the minimum key of each partition becomes a split point (a bounded list,
   one value per range);
2. every row is assigned its range by a binary search over those literals,
   so the assignment is deterministic and survives recomputation;
3. rows (or weights) are counted per range and the running offsets are
   fixed as a literal array;
4. a window partitioned by range numbers rows inside each range.

The split points only affect balance, never the result.  Equal keys always
land in one range, and a hot key value cannot exceed one range's share of the
sort because the sort key includes tie-breaking columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.literals import typed_lit
from shopflow.session import default_parallelism, materialize

_KEY = "_order_key"
_RANGE = "_order_range"


def nulls_last_key(columns: Sequence[str | Column]) -> Column:
    """A struct that sorts ascending by ``columns`` with nulls last in each."""
    fields = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def _range_expr(key: Column, splits: list[Column]) -> Column:
    """Index of the range holding ``key``: the number of splits <= key."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= splits[mid - 1], build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(splits))


RANGE_TARGET_BYTES = 64 * 1024 * 1024
# every split point is a literal in the plan; this keeps the plan small
MAX_RANGES = 8192
#: Split points of a stored input come from a sample of about this many bytes per range.
SAMPLE_BYTES = 256 * 1024


def _size_in_bytes(df: DataFrame) -> int:
    """The optimiser's size estimate (no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def range_count(df: DataFrame, cap: int | None = None, target_bytes: int = RANGE_TARGET_BYTES) -> int:
    """Number of key ranges for ``df``: about ``target_bytes`` (64 MB) of input per range.

    Uses the optimiser's size estimate (no job), never fewer ranges than the
    cluster's default parallelism and never more than the shuffle
    partitions (nor ``MAX_RANGES``), so small inputs are not cut into
    hundreds of tiny ranges and large ones still spread over the cluster.
    """
    spark = df.sparkSession
    upper = min(cap or default_parallelism(spark), MAX_RANGES)
    try:
        floor = spark.sparkContext.defaultParallelism
    except Exception:
        floor = upper
    try:
        size = _size_in_bytes(df)
    except Exception:
        return upper
    wanted = -(-size // target_bytes)
    return max(1, min(upper, max(floor, wanted)))


def with_ranges(
    df: DataFrame, key: Column, num_ranges: int | None = None, weight: str | None = None, sample: float = 1.0
) -> tuple[DataFrame, int, list[int]]:
    """Add the order key and a deterministic range index to ``df``.

    One pass range-partitions the keys and returns, per non-empty range, its
    smallest key and its row (or weight) total.  The smallest keys become the
    literal split points; a range's total is exact because a row's range under
    the literals is the partition it was counted in.  Returns the frame, the
    number of ranges and the per-range totals.

    With a ``sample`` share below 1, only that share of the keys is shuffled
    to find the split points.  A second pass over all rows then gives the
    totals, summed up before any shuffle.
    """
    n = num_ranges or range_count(df)
    keyed = df.withColumn(_KEY, key)
    key_type = keyed.schema[_KEY].dataType
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    summary = (
        (keyed if sample >= 1 else keyed.sample(sample, seed=0)).select(_KEY, *([weight] if weight else []))
        .repartitionByRange(n, _KEY)
        .withColumn("_p", F.spark_partition_id())
        .groupBy("_p")
        .agg(F.min(_KEY).alias("m"), total.alias("c"))
        .collect()
    )
    # one bounded row per range partition; range partitions are in key order
    ordered = sorted(summary, key=lambda r: r["_p"])
    splits = [typed_lit(r["m"], key_type) for r in ordered[1:]]
    ranged = keyed.withColumn(_RANGE, _range_expr(F.col(_KEY), splits))
    if sample >= 1:
        counts = [int(r["c"] or 0) for r in ordered] or [0]
    else:
        totals = {r[_RANGE]: int(r["c"] or 0) for r in ranged.groupBy(_RANGE).agg(total.alias("c")).collect()}
        counts = [totals.get(i, 0) for i in range(len(splits) + 1)]
    return ranged, len(splits) + 1, counts


def with_global_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    position_col: str = "position",
    weight: str | Column | None = None,
    num_ranges: int | None = None,
    materialize_input: bool = False,
) -> DataFrame:
    """Add the 0-based position of each row in the global order ``order_by``.

    Nulls sort last in each column.  With ``weight``, the position is the sum
    of the weights of all earlier rows (a running offset), so a row standing
    for ``w`` items occupies positions ``[position, position + w)``.  Rows
    with equal keys take consecutive positions in an arbitrary order.

    The input is read by the range pass and by the final numbering; with
    ``materialize_input`` a derived input (joins, aggregates) is written
    once to the checkpoint folder instead of being recomputed for each read.
    """
    sample = 1.0
    if materialize_input:
        df = materialize(df, "ordered-input", compression="zstd")
        num_ranges = num_ranges or range_count(df, target_bytes=RANGE_TARGET_BYTES // 4)  # files are dense
        sample = min(1.0, num_ranges * SAMPLE_BYTES / max(1, _size_in_bytes(df)))
    w_col = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    ranged, n, counts = with_ranges(
        df.withColumn("_w", w_col.cast("long")), nulls_last_key(order_by), num_ranges, weight="_w", sample=sample
    )
    offsets, running = [], 0
    for c in counts:
        offsets.append(running)
        running += c
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_RANGE) + 1)
    within = Window.partitionBy(_RANGE).orderBy(nulls_last_key(order_by)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keep = [c for c in df.columns]
    # the key repeats columns of the row, so it is made again after the shuffle
    return ranged.drop(_KEY).repartitionById(n, F.col(_RANGE)).select(
        *keep, (offset_of + F.sum("_w").over(within) - F.col("_w")).alias(position_col)
    )
