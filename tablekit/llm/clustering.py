"""K-means clusters of embeddings in exact integers, with vector approximations (a VA-file).

Each component of a vector is also stored as the number of the cell it lies in, a few
bits each. For a centroid, a lookup table gives the least and the greatest squared
distance that a component in a cell can add, so the cells alone put every centroid's
distance into an interval. A centroid whose interval begins beyond the end of another's
can't be the nearest. Only where intervals still overlap are the full vectors fetched
and the distances worked out, and only for the centroids left.

Means are kept up by differences: a vector counts again only when it changes its cluster.
A round is one scan without a shuffle of vectors. It works out the cluster before anew
from the cells, which is cheaper than to write and join a table of all assignments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read
from tablekit.llm.vectors import drawn, finite
from tablekit.session import materialize

# Bits of a cell number. The outermost cells are open, so that any value has a cell.
BITS = 6
# The range of the inner cells comes from about so many vectors.
SAMPLE_ROWS = 4096
FAR = np.iinfo(np.int64).max


def integers(lists: pa.Array) -> np.ndarray:
    """Arrow lists of one length as rows of integers."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(1, len(lists)))


class Cells:
    """A grid of ``2 ** BITS`` cells on each dimension."""

    def __init__(self, sample: np.ndarray) -> None:
        inner = (1 << BITS) - 2
        self.low = sample.min(axis=0)
        self.width = (sample.max(axis=0) - self.low) // inner + 1
        edges = self.low[:, None] + self.width[:, None] * np.arange(inner + 1)
        open_end = np.full((len(self.low), 1), np.inf)
        self.first, self.last = np.hstack([-open_end, edges]), np.hstack([edges - 1, open_end])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.low) // self.width + 1, 0, (1 << BITS) - 1).astype(np.int8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by dimension, cell and centroid."""
        below = self.first[:, :, None] - centroids.T[:, None, :]
        above = self.last[:, :, None] - centroids.T[:, None, :]
        return np.maximum(np.maximum(below, -above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest(cells: np.ndarray, fetch: Callable[[np.ndarray], np.ndarray], centroids: np.ndarray,
            tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each row, the first of equally near ones. ``fetch`` gives the full vectors of rows."""
    least, most = (sum(table[d][cells[:, d]] for d in range(cells.shape[1])) for table in tables)
    possible = least <= most.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(open_rows):
        row, centroid = np.nonzero(possible[open_rows])
        distance = np.full((len(open_rows), len(centroids)), FAR)
        distance[row, centroid] = ((fetch(open_rows)[row] - centroids[centroid]) ** 2).sum(axis=1)
        found[open_rows] = distance.argmin(axis=1)
    return found


def _changes(points: DataFrame, grid: Cells, before: np.ndarray | None, now: np.ndarray) -> DataFrame:
    """(cluster, n, s0, s1, ...): what each cluster gains in vectors and in their sums from one set of centroids to the next."""
    size = now.shape[1]
    sets = [(c, grid.tables(c)) for c in (before, now) if c is not None]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(now), size + 1), np.int64)
        for batch in batches:
            cells, vectors = integers(batch.column("cells")), batch.column("vector")
            *old, new = (nearest(cells, lambda rows: integers(vectors.take(pa.array(rows))), *s) for s in sets)
            moved = np.flatnonzero(old[0] != new) if old else np.arange(len(new))
            if len(moved):
                gained = np.pad(integers(vectors.take(pa.array(moved))), ((0, 0), (1, 0)), constant_values=1)
                np.add.at(total, new[moved], gained)
                if old:
                    np.subtract.at(total, old[0][moved], gained)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)], names)

    names = ["cluster", "n", *(f"s{i}" for i in range(size))]
    parts = points.select("cells", "vector").mapInArrow(partial_sums, ", ".join(f"{c} long" for c in names))
    return parts.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in names[1:]))


def cluster_vectors(rows: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each vector with ``size`` finite components.

    Components count as floor(scale * x). The first centroids are the vectors whose
    ``seed:id`` has the smallest SHA-256. In each round every vector joins the nearest
    centroid by squared distance, the first of equally near ones, and each centroid moves
    to the rounded-down mean of its vectors; one without vectors stays. ``distance`` is to
    the final centroid. Rows with another length, with null, NaN or infinite components or
    without a vector are left out. Fewer vectors than ``clusters`` give as many clusters as
    vectors, and an empty table gives an empty result. Rows may share an id; rows without
    one come last as first centroids. Components must stay below 2 ** 27 in size, so that
    distances fit a long.
    """
    spark = rows.sparkSession
    kept = materialize(rows.where(finite(vector_col) & (F.size(vector_col) == size)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "integers")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    centroids = integers(kept.orderBy(order, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks())
    kind = dict(kept.dtypes)["id"]
    if not len(centroids):
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    sample = drawn(kept, F.xxhash64("vector"), SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    grid = Cells(integers(sample) if len(sample) else centroids)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.of(integers(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int8()))], ["id", "vector", "cells"])

    # Parquet packs the few values of a cell number into as many bits.
    points = materialize(kept.mapInArrow(with_cells, f"id {kind}, vector array<long>, cells array<tinyint>"), "cells")
    sums, before = np.zeros((len(centroids), size + 1), np.int64), None
    for _ in range(rounds):
        for row in _changes(points, grid, before, centroids).collect():
            sums[row.cluster] += np.array(row[1:])
        before = centroids
        filled = sums[:, :1] > 0
        centroids = np.where(filled, sums[:, 1:] // np.where(filled, sums[:, :1], 1), centroids)
    tables = grid.tables(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = integers(batch.column("vector"))
            cluster = nearest(integers(batch.column("cells")), vectors.__getitem__, centroids, tables)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.d for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    about = [(k, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
             for k, d in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components, after five rounds."""
    found = cluster_vectors(read(spark, root, "embeddings"), clusters=40, rounds=5, size=64)
    return found.withColumnRenamed("id", "vec_id")
