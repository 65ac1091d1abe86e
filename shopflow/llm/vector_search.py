"""Exact search for the vectors of highest inner product.

Distances to a set of pivots bound the distance of any two vectors from below: it is at least the difference of their
distances to a pivot.  With the vectors' lengths this bounds their inner product from above.  Each query looks at
candidates in the order of that bound and stops when no bound left reaches its worst result so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize

PIVOTS = 32
#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 4096, 1024
#: Candidates looked at before a query checks whether it can stop.
STEP = 256


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.asarray(rows["vector"].combine_chunks().flatten(), np.float64).reshape(len(rows), -1)


def _search(pivots: np.ndarray, k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(candidates) and len(queries):
            candidates = candidates.sort_by("vec_id")
            ids, points, wanted = np.asarray(candidates["vec_id"]), _matrix(candidates), _matrix(queries)
            table = np.sqrt(((points[:, None, :] - pivots) ** 2).sum(axis=2)).T.copy()
            squares = (points**2).sum(axis=1)
            repeated = len(np.unique(ids)) < len(ids)
            for query, own in zip(wanted, queries["vec_id"].to_pylist()):
                apart = np.zeros(len(points))
                for distances, distance in zip(table, np.sqrt(((pivots - query) ** 2).sum(axis=1))):
                    np.maximum(apart, np.abs(distances - distance), out=apart)
                # scores are whole numbers, so half a unit covers what rounding may take from a bound
                bounds = (squares + (query**2).sum() - apart**2) / 2 + 0.5
                order = np.argsort(-bounds, kind="stable")
                best = np.zeros((0, 2), np.int64)
                for start in range(0, len(order), STEP):
                    if len(best) == k and bounds[order[start]] < best[-1, 0]:
                        break
                    near = order[start : start + STEP]
                    near = near[ids[near] != own]
                    new = np.stack([np.rint(points[near] @ query).astype(np.int64), ids[near]], axis=1)
                    best = np.concatenate([best, new])
                    best = best[np.lexsort((best[:, 1], -best[:, 0]))]
                    if repeated:
                        best = best[np.sort(np.unique(best[:, 1], return_index=True)[1])]
                    best = best[:k]
                out += [(own, i, score) for score, i in best.tolist()]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return search


def top_inner_products(vectors: DataFrame, query_every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest score for each vector whose ``vec_id`` is divisible by ``query_every``.

    A component x counts as floor(256 * x), and the score is the inner product of these whole numbers, exact while it
    stays below 2**53.  A query is no candidate for itself; equal scores go to the smaller ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows where there are fewer candidates.  Vectors that
    are null or empty, hold a null or non-finite component or have a null ``vec_id`` take no part, and vectors meet
    others of their length only.  A repeated ``vec_id`` stands for one vector: it is asked for once, takes one rank, and
    if its rows differ, the highest score counts.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = materialize(
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("length"), whole.alias("vector")),
        "vectors",
    )
    queries = usable.filter(F.col("vec_id") % query_every == 0).distinct()
    results = None
    for length, n in usable.groupBy("length").count().collect():
        points, wanted = (x.filter(F.col("length") == length) for x in (usable, queries))
        pivots = np.array(
            [row[0] for row in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()]
        )
        rows, columns = n // CANDIDATES + 1, wanted.count() // QUERIES + 1
        part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(rows)).alias("row")
        group = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(columns)).alias("column")
        # every block of candidates meets every block of queries
        blocks = points.select("vec_id", "vector", part, F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
        asked = wanted.select("vec_id", "vector", group, F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))
        found = (
            blocks.withColumn("row", F.col("row").cast("int")).groupBy("row", "column")
            .cogroup(asked.withColumn("column", F.col("column").cast("int")).groupBy("row", "column"))
            .applyInArrow(_search(pivots, k), "query_id long, vec_id long, score long")
        )
        results = found if results is None else results.union(found)
    if results is None:
        results = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    results = results.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
