"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash gives each document a signature: for each of many hash functions (its coordinates), the smallest hash of its
shingles.  Two documents agree on a coordinate with a probability equal to their similarity, so similar documents agree
on most.  Documents are posted under each coordinate-value pair.  Lists that are rare are merged first: of two documents
that agree on at least ``MATCHES`` coordinates, both have a common list among their ``COORDINATES - MATCHES + 1`` rarest
ones, so the long lists of common phrases are skipped and only counted for pairs found elsewhere.

Documents that share a list with the same first document are compared together: agreeing coordinates are counted, first
on a byte of each, and pairs above the threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import words
from shopflow.llm.components import components
from shopflow.session import materialize, release

COORDINATES = 64
#: Documents of similarity 0.8 agree on fewer coordinates than this in about 2 of 10**8 cases.
MATCHES = 32
#: Shingles, and as many for each document as ``DOCUMENT_COST``, that are compared in one group.
GROUP_COST, DOCUMENT_COST = 500_000, 200
#: Up to so many ids (8 bytes each) are broadcast to select texts before these are shuffled.
MAX_SENT_IDS = 2_000_000

_FLIPS = words.scramble(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64))
_FACTORS = words.scramble(np.arange(1, 1 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each; text i has those from ``first[i]`` to ``first[i + 1]``."""
    codes, owners = words.runs(words.words_of(texts, fold_case=True), width)
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    for start, stop in zip(first.tolist(), first[1:].tolist()):
        codes[start:stop].sort()
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return codes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` smallest hashes for each set; an empty set has zeros."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint64)
    filled = np.diff(first) > 0
    if filled.any():
        for k in range(COORDINATES):
            out[filled, k] = np.minimum.reduceat((shingles ^ _FLIPS[k]) * _FACTORS[k], first[:-1][filled])
    return out


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in words.chunks(batch.column("text")):
                shingles, first = shingle_sets(texts, width)
                sums = np.zeros((2, len(texts)), np.uint64)
                filled = np.diff(first) > 0
                if filled.any():
                    sums[0, filled] = np.add.reduceat(shingles, first[:-1][filled])
                    sums[1, filled] = np.add.reduceat(words.scramble(shingles), first[:-1][filled])
                coordinates = signatures(shingles, first).view(np.int64).ravel()
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(np.diff(first)),
                        *(pa.array(x.view(np.int64)) for x in sums),
                        pa.ListArray.from_arrays(offsets, pa.array(coordinates)),
                        pa.array([row.tobytes() for row in coordinates.astype(np.uint8).reshape(-1, COORDINATES)]),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "coordinates", "outline"],
                )

    return sketch


def _apart(cell: pa.Table) -> np.ndarray:
    """One row for ``side`` and one for ``part``, as far as the cell has them; two documents meet if all rows differ."""
    columns = [np.asarray(cell[name]) for name in ("side", "part") if name in cell.column_names]
    return np.array(columns, np.int64).reshape(len(columns), len(cell))


def _promising(percent: int):
    """Documents that some other of their cell can be linked with, by their size and a byte of each coordinate.

    Equal coordinates have equal bytes, so no pair above the threshold is missed.
    """

    def promising(cell: pa.Table) -> pa.Table:
        outlines = np.frombuffer(b"".join(cell["outline"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        sizes = np.asarray(cell["n_shingles"])
        found = np.zeros(len(sizes), bool)
        order = np.argsort(sizes, kind="stable")
        outlines, ordered, apart = outlines[order], sizes[order], _apart(cell)[:, order]
        # sorted by size, those that a document can be linked with follow it closely
        stops = np.searchsorted(ordered, ordered * 100 // percent, "right")
        for i, stop in enumerate(stops.tolist()):
            meet = (apart[:, i + 1 : stop] != apart[:, i : i + 1]).all(axis=0)
            near = np.flatnonzero(((outlines[i + 1 : stop] == outlines[i]).sum(axis=1) >= MATCHES) & meet) + i + 1
            if len(near):
                found[order[i]] = found[order[near]] = True
        return cell.drop_columns(["n_shingles", "outline"]).filter(pa.array(found))

    return promising


def _links(width: int, percent: int):
    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        ids, apart = group["doc_id"].to_numpy(), _apart(group)
        parts = [(shingle_sets(texts, width)) for _, texts in words.chunks(group["text"])]
        shingles = np.concatenate([x for x, _ in parts])
        sizes = np.concatenate([np.diff(x) for _, x in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        coordinates = signatures(shingles, first)
        distinct, numbers = np.unique(shingles, return_inverse=True)
        root, pairs = np.arange(len(ids)), []
        marked = np.zeros(len(distinct), bool)
        for i in range(len(ids) - 1):
            later = slice(i + 1, None)
            matches = (coordinates[later] == coordinates[i]).sum(axis=1)
            meet = (apart[:, later] != apart[:, i : i + 1]).all(axis=0)
            near = np.flatnonzero((matches >= MATCHES) & (root[later] != root[i]) & meet) + i + 1
            if not len(near):
                continue
            marked[numbers[first[i] : first[i + 1]]] = True
            for j in near.tolist():
                if root[j] != root[i]:
                    common = int(np.count_nonzero(marked[numbers[first[j] : first[j + 1]]]))
                    if 100 * common >= percent * int(sizes[i] + sizes[j] - common):
                        low, high = sorted((root[i], root[j]))
                        root[root == high] = low
                        pairs.append((ids[i], ids[j]))
            marked[numbers[first[i] : first[i + 1]]] = False
        # what is connected here is reported as links to its smallest id, which keeps chains short
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[joined], pa.int64()), "b": pa.array(ids[root[joined]], pa.int64())})

    return links


def _compare(documents: DataFrame, sketches: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among documents (``doc_id``) placed in the same cell, which all columns but those of ``_apart`` name."""
    cell = [name for name in placed.columns if name not in ("doc_id", "side", "part")]
    outlines = sketches.select("doc_id", "n_shingles", "outline")
    promising = materialize(
        placed.distinct().join(outlines, "doc_id").select(*placed.columns, "n_shingles", "outline")
        .groupBy(cell).applyInArrow(_promising(percent), placed.schema),
        "promising",
    )
    if promising.count() <= MAX_SENT_IDS:
        # few enough to be sent to where the texts are, so that only theirs are shuffled
        documents = documents.join(F.broadcast(promising.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = promising.join(documents.select("doc_id", "text"), "doc_id")
    return texts.select(*placed.columns, "text").groupBy(cell).applyInArrow(_links(width, percent), "a long, b long")


def _pairs_of_parts(members: DataFrame) -> DataFrame:
    """Cells (``leader``, ``i``, ``j``) in which members that are ``alone`` meet all others of their leader's group.

    Those alone and those linked to the leader are dealt over parts of about ``GROUP_COST`` each.  A cell holds two parts,
    or one whose documents meet each other, so it stays small however many are alone.  Two linked parts need not meet.
    """
    cost = lambda which: F.ceil(F.coalesce(F.sum(F.when(F.expr(which), F.col("cost"))), F.lit(0)) / GROUP_COST)
    dealt = members.groupBy("leader").agg(cost("alone").alias("loners"), cost("not alone").alias("others"))
    own = "if(alone, pmod(xxhash64(doc_id), loners), loners + pmod(xxhash64(doc_id), others))"
    return (
        members.join(dealt.filter("loners > 0"), "leader").withColumn("own", F.expr(own))
        .withColumn("other", F.explode(F.expr("sequence(0, if(alone, loners + others, loners) - 1)")))
        .select(
            "leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id",
            F.expr("if(own = other, doc_id, own)").alias("side"), "part",
        )
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document with the group of near duplicates it belongs to.

    A document's set holds its distinct runs of ``width`` words (A-Z lower-cased; with fewer words, all of them as one
    run).  Documents are linked where 100 * intersection >= ``percent`` * union (50 or more); groups follow links to
    their end.  Documents with equal sets are collapsed first, so a group of copies costs as much as one document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (whether it is that
    id).  Empty, blank and null texts have no shingles and stay alone.  A repeated ``doc_id`` gives a row each time, and
    all its rows share a group.  Rows with a null ``doc_id`` are only held against equal sets, and are kept if no row
    with an id has the same set.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    sketches = materialize(
        documents.mapInArrow(
            _sketches(width), "doc_id long, n_shingles long, set_a long, set_b long, coordinates array<long>, outline binary"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    firsts = sketches.filter("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    first_ids = firsts.select(F.col("first_id").alias("doc_id"))

    posts = sketches.join(first_ids, "doc_id", "left_semi").select("doc_id", F.explode("coordinates").alias("value"))
    shared = posts.groupBy("value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    # lists of one document come first in the order by length, so they take up places before the shared ones
    places = F.greatest(F.lit(0), F.size("lists") - F.lit(MATCHES - 1))
    rarest = materialize(
        posts.join(shared, "value")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("lists"))
        .select("doc_id", F.explode(F.slice("lists", F.lit(1), places)).alias("list"))
        .select("doc_id", F.col("list.value").alias("value")),
        "posts",
    )
    leaders = rarest.groupBy("value").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    cost = F.col("n_shingles") + DOCUMENT_COST
    members = materialize(
        rarest.join(leaders.filter("leader < last"), "value").select("leader", "doc_id").distinct()
        .join(sketches.select("doc_id", "n_shingles").distinct(), "doc_id").select("leader", "doc_id", cost.alias("cost")),
        "members",
    )
    release(rarest)

    # small groups share a cell; large ones are dealt over several, with their leader in each
    cells = (members.agg(F.coalesce(F.sum("cost"), F.lit(0))).first()[0] // GROUP_COST) + 1
    spread = members.groupBy("leader").agg(F.ceil(F.sum("cost") / GROUP_COST).alias("parts"))
    parts = members.join(spread, "leader").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    everywhere = F.explode(F.expr("sequence(0, parts - 1)")).alias("part")
    cell = F.expr(f"pmod(xxhash64(leader, part), {cells})").alias("cell")
    leading = spread.select("leader", F.col("leader").alias("doc_id"), everywhere)
    placed = parts.select("leader", "doc_id", "part").union(leading)
    links = materialize(_compare(documents, sketches, placed.select(cell, "doc_id"), width, percent), "links")
    groups = components(links)

    large = materialize(parts.filter("parts > 1 and doc_id <> leader").select("leader", "doc_id", "cost", "part"), "large-groups")
    if large.limit(1).count():
        # in a group dealt over several cells, those not yet linked to its leader meet all the others
        own = groups.select("doc_id", F.col("component_id").alias("own"))
        leads = groups.select(F.col("doc_id").alias("leader"), F.col("component_id").alias("lead"))
        judged = materialize(
            large.join(own, "doc_id", "left").join(leads, "leader", "left")
            .select(*large.columns, F.expr("coalesce(own, doc_id) <> coalesce(lead, leader)").alias("alone")),
            "judged",
        )
        more = materialize(_compare(documents, sketches, _pairs_of_parts(judged), width, percent), "links")
        groups = components(links.union(more))
        release(more, judged)
    release(links, members, large)

    found = (
        sketches.drop("coordinates", "outline")
        .join(firsts, same_set, "left")
        .join(groups.select(F.col("doc_id").alias("first_id"), "component_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
