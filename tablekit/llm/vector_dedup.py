"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), nearest first.
Vectors that point almost the same way share most of these pivots. An inverted list
holds the vectors of one label that have a certain pair of pivots. Two vectors of a
list are candidates if they share enough pivots in all, and the cosine in double
precision then decides.

Only the rarest of a vector's pivots open lists: two vectors that share ``SHARED`` of
their pivots have at least two of these among the rarest, so no candidate is missed
and the lists of common pivots stay short. Equal vectors enter once, with their count.
A long list is cut into slices, and every pair of slices is compared in a task of its
own, so any group of copies, however large, is followed up whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read
from tablekit.llm.graph import connected_components
from tablekit.llm.vectors import directions, drawn, finite, matrix
from tablekit.session import bounded_broadcast, materialize

# Reference points, and how many of the nearest describe a vector. Of those, near duplicates
# share at least SHARED: in 64 dimensions 99.8 % of the pairs with cosine 0.98 do.
PIVOTS = 512
NEAREST = 8
SHARED = 4
# Pivots are taken from about so many vectors, and any two of them have a cosine below APART,
# so that a large group of copies doesn't get many pivots of its own.
SAMPLE_ROWS = 4096
APART = 0.8
# Vectors of a list that are compared in one task, and how many rows of them at once.
SLICE = 1 << 14
BLOCK = 256


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` reference directions, far apart, the one that is seldom near to others first.

    They come from the sample, then from seeded random directions.
    """
    width = sample.shape[1]
    extra = np.random.default_rng(7).normal(size=(2 * count, width))
    kept = np.empty((0, width))
    for one in directions(np.concatenate([sample, extra])):
        if len(kept) == count:
            break
        if one.any() and (kept @ one < APART).all():
            kept = np.vstack([kept, one])
    near = nearest_pivots(directions(sample), kept, NEAREST)
    return kept[np.argsort(np.bincount(near.ravel(), minlength=len(kept)), kind="stable")]


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the nearest pivots of each row, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :count]


def list_keys(nearest: np.ndarray, shared: int, pivots: int) -> np.ndarray:
    """The inverted lists of each row: its rarest pivots, two at a time (singly where one shared pivot is enough).

    Pivots are numbered from the rarest on, and a list has the number ``first * pivots + last``.
    """
    together = min(2, shared)
    rare = np.sort(nearest, axis=1)[:, :nearest.shape[1] - shared + together]
    picks = list(combinations(range(rare.shape[1]), together))
    return np.stack([rare[:, p[0]] * pivots + rare[:, p[-1]] for p in picks], axis=1)


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) cells that connect rows and columns as all true cells of the matrix would."""
    group, links = np.arange(near.shape[1]), []
    for row in np.flatnonzero(near.any(axis=1)):
        cells = np.flatnonzero(near[row])
        met, first = np.unique(group[cells], return_index=True)
        links += [(row, cells[i]) for i in first]
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return links


def compare(left: dict, right: dict, key: int, pivots: int, shared: int, cosine: float) -> np.ndarray:
    """Which rows of ``left`` link with which of ``right``, among the vectors of the list ``key``.

    Two vectors can meet in several lists. They link in the one of their rarest shared pivots.
    """
    def marks(side: dict) -> np.ndarray:
        out = np.zeros((len(side["nearest"]), pivots), np.float32)
        np.put_along_axis(out, side["nearest"], 1, axis=1)
        return out

    mine, theirs, last = marks(left), marks(right), key % pivots + 1
    near = np.empty((len(mine), len(theirs)), bool)
    for at in range(0, len(mine), BLOCK):
        rows = slice(at, at + BLOCK)
        near[rows] = mine[rows] @ theirs.T >= shared
        near[rows] &= mine[rows, :last] @ theirs[:, :last].T == min(2, shared)
        if near[rows].any():
            near[rows] &= left["units"][rows] @ right["units"].T >= cosine
    return near


def _list_links(batches: Iterator[pa.RecordBatch], pivots: int, shared: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """(a, b, links): b links with a, or b is null and a links with so many rows."""
    for batch in batches:
        out: list[tuple] = []
        members = batch.column("members")
        for i, (key, same) in enumerate(zip(batch.column("key").to_pylist(), batch.column("same").to_pylist())):
            rows = members[i].values
            node, copies, side = (rows.field(c).to_numpy() for c in ("node", "copies", "side"))
            table = {"nearest": matrix(rows.field("nearest")).astype(int), "units": directions(matrix(rows.field("vector")))}
            one, two = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if same else 1))
            near = compare(*({k: v[pick] for k, v in table.items()} for pick in (one, two)), key, pivots, shared, cosine)
            if same:
                np.fill_diagonal(near, False)
            if near.any():
                out += [(node[one[a]], node[two[b]], 0) for a, b in spanning_links(near)]
                out += [(n, None, c) for n, c in zip(node[one], near @ copies[two]) if c]
                if not same:
                    out += [(n, None, c) for n, c in zip(node[two], copies[one] @ near) if c]
        yield pa.RecordBatch.from_pydict(
            {c: pa.array([row[i] for row in out], pa.int64()) for i, c in enumerate(("a", "b", "links"))})


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(a, b, links) for distinct vectors (node, label, copies, vector): links that connect them, and their counts."""
    sample = drawn(vectors, F.xxhash64("vector"), SAMPLE_ROWS).orderBy("node").select("vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    sampled = matrix(sample["vector"].combine_chunks())
    pivots = choose_pivots(np.pad(sampled, ((0, 0), (0, width - sampled.shape[1]))), PIVOTS)
    nearest = min(NEAREST, len(pivots))
    shared = min(SHARED, nearest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            near = nearest_pivots(directions(rows), pivots[:, :rows.shape[1]], nearest)
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in batch.schema.names}
                | {"nearest": pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())),
                   "keys": pa.array(list(list_keys(near, shared, len(pivots)).astype(np.int32)), pa.list_(pa.int32()))})

    kinds = dict(vectors.dtypes)
    described = materialize(vectors.select("node", "label", "copies", "vector").mapInArrow(
        describe, f"node long, label {kinds['label']}, copies long, vector {kinds['vector']}, nearest array<int>, keys array<int>"),
        "described")
    lists = described.withColumn("key", F.explode("keys")).withColumn("size", F.size("vector")).drop("keys")
    at = ["label", "size", "key"]
    long = lists.groupBy(at).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SLICE)
    long = bounded_broadcast(materialize(long.select(*at, F.ceil(F.col("n") / SLICE).cast("int").alias("slices")), "long_lists"))
    cut = lists.join(long, at, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "mine", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    member = F.struct("node", "copies", (F.col("mine") > F.col("other")).cast("int").alias("side"), "nearest", "vector")
    groups = met.groupBy(*at, F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")).agg(
        F.collect_list(member).alias("members")).where(F.size("members") > 1)
    return groups.select("key", (F.col("low") == F.col("high")).alias("same"), "members").mapInArrow(
        partial(_list_links, pivots=len(pivots), shared=shared, cosine=cosine), "a long, b long, links long")


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Rows of one label link if their vectors have at least this ``cosine``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the rows with that id. A row links with nothing if its
    label or vector is null or if the vector is empty, zero or holds a null, NaN or infinite
    component; vectors of different length don't link. Rows may share an id; null ids
    count as larger than all others. An empty table gives an empty result.
    """
    usable = F.col(label_col).isNotNull() & finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    all_rows = rows.select(F.col(id_col).alias("id"), F.when(usable, F.col(label_col)).alias("label"),
                           F.when(usable, F.col(vector_col)).alias("vector"))
    # Two hashes stand for a vector, so that it is not shuffled to find its rows again.
    marks = [F.xxhash64("label", "vector").alias("m1"), F.xxhash64(F.lit(1), "label", "vector").alias("m2")]
    lowest = F.min(F.struct(F.col("id").isNull().alias("none"), "id"))
    single = all_rows.where("vector is not null").groupBy("label", "vector").agg(
        F.count(F.lit(1)).alias("copies"), lowest.alias("lowest"))
    vectors = materialize(single.select(F.monotonically_increasing_id().alias("node"), "*", *marks), "vectors")
    found = materialize(vector_links(vectors, cosine), "vector_links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b is not null"), "a", "b")
    named = vectors.drop("vector", "label").join(parts, "node", "left").join(counts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("lowest").alias("head"))
    heads = materialize(named.join(heads, "component").select(
        "m1", "m2", F.col("head.id").alias("head"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "vector_heads")
    linked = all_rows.where("vector is not null").select("id", *marks).join(heads, ["m1", "m2"]).select(
        "id", "n_links", F.col("head").alias("component_id"))
    alone = all_rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector: those of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
