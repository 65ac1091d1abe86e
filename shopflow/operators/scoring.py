"""Tie-safe quantile scores and fixed-threshold scores.

The quantile score keeps equal values together (unlike ``ntile``) and is
exact (unlike ``percentile_approx``).  For sorted values x0 <= ... <= x(n-1)
and k = 0..q, let i, r = divmod(k(n-1), q); edge k is (x_i, r) when r > 0
and x(i+1) > x_i, else (x_i, 0).  With B = distinct edges - 1, a value v
falls in bin max(#edges with first part < v, 1) - 1 and scores
1 + bin(q-1)/(B-1) rounded half to even.  With at most one distinct value,
or B <= 1, every row scores ceil(q/2).

Only the q+1 order statistics (and their successors) are needed.  They are
found without sorting in one task: values are reduced to a (value, count)
histogram, running counts come from the range helper in
:mod:`shopflow.operators.ordering`, and the few needed positions are looked up
with a join against a tiny broadcast table.  Several columns and several
groups (months, cut-offs) are scored in the same pass: each (column, group)
is its own distribution.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.ordering import with_global_position
from shopflow.session import materialize

_G = "_grp"
_VALUE_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class QuantileSpec:
    """Score column ``out`` from ``value``; descending scores are q + 1 - score."""

    value: str
    out: str
    ascending: bool = True


def _group_key(group_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)


def _stack(df: DataFrame, specs: Sequence[QuantileSpec], group_cols: Sequence[str]) -> DataFrame:
    """One row per (spec, group, non-null value): ``_s``, ``_grp``, ``_v``."""
    return (
        df.select(
            _group_key(group_cols).alias(_G),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("s"), F.col(sp.value).cast(_VALUE_TYPE).alias("v"))
                        for i, sp in enumerate(specs)
                    ]
                )
            ).alias("_sv"),
        )
        .select(F.col("_sv.s").alias("_s"), _G, F.col("_sv.v").alias("_v"))
        .filter(F.col("_v").isNotNull())
    )


def _needed_positions(stats: DataFrame, q: int) -> DataFrame:
    """For k = 0..q: position i and remainder r of edge k (per distribution)."""
    k = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(q))).alias("_k"))
    return k.withColumns(
        {
            "_i": F.expr(f"(_k * (_n - 1)) div {int(q)}").cast("long"),
            "_r": ((F.col("_k") * (F.col("_n") - 1)) % q).cast("long"),
        }
    )


def _order_statistics_by_brackets(stacked: DataFrame, q: int, accuracy: int) -> DataFrame:
    """x_i and x_(i+1) for every needed position, found inside approximate brackets.

    ``percentile_approx`` returns, for a fraction p, a value whose rank is
    within n/accuracy of p·n.  Bracketing k/q by 5/accuracy on each side
    leaves a margin of 4n/accuracy positions, so for n above ``accuracy``
    the bracket encloses positions i and i + 1 of edge k; a distribution of
    at most ``accuracy`` values is bracketed by its minimum and maximum.
    Exact positions come from the count of values below the bracket plus a
    running count inside it; a bracket holds at most about 10n/accuracy (or
    ``accuracy``) distinct values, so its window is small.  Returns one row
    per (distribution, k).
    """
    delta = 5.0 / accuracy
    lo_p = [max(0.0, k / q - delta) for k in range(q + 1)]
    hi_p = [min(1.0, k / q + delta) for k in range(q + 1)]
    as_double = F.col("_v").cast("double")
    stats = stacked.groupBy("_s", _G).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx(as_double, lo_p + hi_p, accuracy).alias("_cuts"),
    )
    small = F.col("_n") <= accuracy
    needed = _needed_positions(stats, q).select(
        "_s",
        _G,
        "_n",
        "_min",
        "_max",
        "_k",
        "_i",
        "_r",
        F.when(small, F.col("_min").cast("double")).otherwise(F.element_at("_cuts", F.col("_k") + 1)).alias("_lo"),
        F.when(small, F.col("_max").cast("double")).otherwise(F.element_at("_cuts", F.col("_k") + q + 2)).alias("_hi"),
    )
    hist = stacked.groupBy("_s", _G, "_v").agg(F.count(F.lit(1)).alias("_c"), F.first(F.col("_v").cast("double")).alias("_dv"))
    # at most q + 1 brackets per distribution: broadcast, probe the histogram in place
    probed = hist.join(F.broadcast(needed.select("_s", _G, "_k", "_lo", "_hi")), ["_s", _G])
    below = probed.filter(F.col("_dv") < F.col("_lo")).groupBy("_s", _G, "_k").agg(F.sum("_c").alias("_below"))
    inside = probed.filter((F.col("_dv") >= F.col("_lo")) & (F.col("_dv") <= F.col("_hi")))
    running = Window.partitionBy("_s", _G, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        inside.join(below, ["_s", _G, "_k"], "left")
        .select("*", (F.coalesce("_below", F.lit(0)) + F.sum("_c").over(running) - F.col("_c")).alias("_at"))
        .join(needed.select("_s", _G, "_k", "_i"), ["_s", _G, "_k"])
    )

    def hit(off: int) -> Column:
        return (F.col("_at") <= F.col("_i") + off) & (F.col("_i") + off < F.col("_at") + F.col("_c"))

    found = placed.groupBy("_s", _G, "_k").agg(
        F.max(F.when(hit(0), F.col("_v"))).alias("_x"),
        F.max(F.when(hit(1), F.col("_v"))).alias("_x1"),
    )
    return needed.join(found, ["_s", _G, "_k"], "left").select("_s", _G, "_n", "_min", "_max", "_k", "_i", "_r", "_x", "_x1")


def _order_statistics_by_ranges(stacked: DataFrame, q: int) -> DataFrame:
    """The same order statistics from exact global running counts (range helper)."""
    hist = stacked.groupBy("_s", _G, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = with_global_position(hist, [F.col("_s"), F.col(_G), F.col("_v")], position_col="_cum", weight="_c")
    stats = placed.groupBy("_s", _G).agg(
        F.sum("_c").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.min("_cum").alias("_start")
    )
    needed = _needed_positions(stats, q)
    found = F.broadcast(needed).join(
        placed.select(F.col("_s").alias("_ps"), F.col(_G).alias("_pg"), "_v", "_cum", "_c"),
        (F.col("_s") == F.col("_ps"))
        & (F.col(_G) == F.col("_pg"))
        & (F.col("_start") + F.col("_i") + 1 >= F.col("_cum"))
        & (F.col("_start") + F.col("_i") < F.col("_cum") + F.col("_c")),
    )
    at = F.col("_start") + F.col("_i")

    def inside(p: Column) -> Column:
        return (F.col("_cum") <= p) & (p < F.col("_cum") + F.col("_c"))

    return found.groupBy("_s", _G, "_n", "_min", "_max", "_k", "_i", "_r").agg(
        F.max(F.when(inside(at), F.col("_v"))).alias("_x"),
        F.max(F.when(inside(at + 1), F.col("_v"))).alias("_x1"),
    )


def _edges_from_rows(rows, q: int):
    """Per distribution: (spec, group, degenerate, sorted edge values), or None if incomplete."""
    by_dist: dict = {}
    for r in rows:
        by_dist.setdefault((r["_s"], r["_grp"]), []).append(r)
    out = []
    for (spec, grp), ks in by_dist.items():
        if len(ks) != q + 1:
            return None
        keys = set()
        for r in ks:
            if r["_x"] is None or (r["_r"] > 0 and r["_x1"] is None):
                return None
            keys.add((r["_x"], r["_r"] if r["_r"] > 0 and r["_x1"] > r["_x"] else 0))
        degenerate = ks[0]["_min"] == ks[0]["_max"]
        out.append((spec, grp, degenerate, [x for x, _ in sorted(keys)]))
    return out


def quantile_edge_table(
    df: DataFrame,
    specs: Sequence[QuantileSpec],
    q: int = 5,
    group_cols: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group: ``_eg`` and, per spec i, ``_q{i}`` = (deg, edges).

    ``deg`` says the distribution has at most one distinct value; ``edges``
    are the sorted edge values (one per distinct edge key).  The few order
    statistics are found in one pass (approximate brackets, then exact
    positions), collected (at most q + 1 rows per distribution) and checked;
    should a bracket ever miss, the exact range method is used instead.
    """
    spark = df.sparkSession
    stacked = _stack(df, specs, group_cols)
    grp_type = stacked.schema[_G].dataType
    edges = _edges_from_rows(_order_statistics_by_brackets(stacked, q, accuracy).collect(), q)
    if edges is None:
        edges = _edges_from_rows(_order_statistics_by_ranges(stacked, q).collect(), q)
    per_group: dict = {}
    for spec, grp, degenerate, values in edges or []:
        per_group.setdefault(grp, [None] * len(specs))[spec] = (degenerate, values)
    dist_type = T.StructType(
        [T.StructField("deg", T.BooleanType()), T.StructField("e", T.ArrayType(T.DecimalType(38, 4)))]
    )
    schema = T.StructType(
        [T.StructField("_eg", grp_type)] + [T.StructField(f"_q{i}", dist_type) for i in range(len(specs))]
    )
    return spark.createDataFrame([(g, *d) for g, d in per_group.items()], schema)


def add_quantile_scores(
    df: DataFrame, specs: Sequence[QuantileSpec], q: int = 5, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add one 1..q quantile score column per spec (per group).  Null values score null.

    The input is read twice (edges, then the scored rows), so it is first
    written once to the reliable checkpoint folder; both reads start there
    instead of recomputing its lineage.
    """
    df = materialize(df, "quantile-input")
    per_group = quantile_edge_table(df, specs, q, group_cols)
    # one row per group: broadcast, so a single group never meets its rows in one task
    out = df.withColumn("_jg", _group_key(group_cols)).join(
        F.broadcast(per_group), F.col("_jg") == F.col("_eg"), "left"
    )
    for i, sp in enumerate(specs):
        out = out.withColumn(sp.out, _score(F.col(sp.value), F.col(f"_q{i}"), q, sp.ascending))
    return out.drop("_jg", "_eg", *[f"_q{i}" for i in range(len(specs))])


def _bin(value: Column, dist: Column) -> Column:
    """0-based right-closed bin of ``value`` among the distinct edges; the first bin holds the minimum."""
    v = value.cast(_VALUE_TYPE)
    below = F.size(F.filter(dist["e"], lambda e: e < v))
    return F.when(value.isNotNull() & dist.isNotNull(), F.greatest(below, F.lit(1)) - 1)


def _score(value: Column, dist: Column, q: int, ascending: bool) -> Column:
    edges = dist["e"]
    n_bins = F.size(edges) - 1
    bin_ = _bin(value, dist)
    spread = F.bround(
        F.lit(1) + F.try_divide(bin_.cast("decimal(10,0)") * F.lit(q - 1), (n_bins - 1).cast("decimal(10,0)")), 0
    ).cast("int")
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(dist.isNull() | dist["deg"] | (n_bins <= 1), F.lit((q + 1) // 2))
        .otherwise(spread if ascending else F.lit(q + 1) - spread)
        .cast("int")
    )


def add_quantile_score(
    df: DataFrame, value: str, out: str, q: int = 5, ascending: bool = True, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 1..q quantile score of ``value`` (per group) as ``out``."""
    return add_quantile_scores(df, [QuantileSpec(value, out, ascending)], q, group_cols)


def add_quantile_bins(
    df: DataFrame, value: str, out: str, q: int = 5, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 0-based quantile bin of ``value`` (repeated edges collapse) as ``out``.

    With at most one distinct value there are no bins and the result is null.
    """
    df = materialize(df, "quantile-input")
    per_group = quantile_edge_table(df, [QuantileSpec(value, out)], q, group_cols)
    out_df = df.withColumn("_jg", _group_key(group_cols)).join(
        F.broadcast(per_group), F.col("_jg") == F.col("_eg"), "left"
    )
    dist = F.col("_q0")
    return out_df.withColumn(out, F.when(~dist["deg"], _bin(F.col(value), dist)).cast("int")).drop("_jg", "_eg", "_q0")


def dense_rank_values(df: DataFrame, value: str, out: str = "dense_rank") -> DataFrame:
    """Global ascending dense rank of ``value`` (1-based; equal values tie; nulls get null).

    Distinct values are numbered with the range helper, so no single task
    sorts the whole column; the ranks are joined back by value.
    """
    distinct = df.select(F.col(value).alias("_dv")).filter(F.col("_dv").isNotNull()).distinct()
    ranked = with_global_position(distinct, ["_dv"], position_col="_pos", materialize_input=True)
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_dv")), "left").select(
        *[F.col(c) for c in df.columns], (F.col("_pos") + 1).cast("long").alias(out)
    )


def threshold_score(value: Column, edges: Sequence[int] = (0, 1, 2, 4, 7)) -> Column:
    """Right-closed fixed bins scored 1..len(edges); null at or below the first edge.

    With the default edges: 1 -> 1, 2 -> 2, 3-4 -> 3, 5-7 -> 4, 8 and up -> 5.
    """
    expr = F.lit(len(edges)).cast("int")
    for i in range(len(edges) - 1, 0, -1):
        expr = F.when(value <= F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return F.when(value.isNull() | (value <= F.lit(edges[0])), F.lit(None).cast("int")).otherwise(expr).cast("int")
