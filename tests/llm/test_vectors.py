import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import clustering, vector_dedup


def brute_force(rows, cosine=0.98):
    """(links, smallest reachable id) by position, over all pairs of rows."""
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and any(v)
              and all(x is not None and math.isfinite(x) for x in v)]
    near = {i: [] for i in range(len(rows))}
    for i in usable:
        for j in usable:
            a, b = rows[i], rows[j]
            if i != j and a[2] == b[2] and len(a[1]) == len(b[1]):
                if np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= cosine:
                    near[i].append(j)
    low = [r[0] for r in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in near[i])]) for i in range(len(rows))]
    return [len(near[i]) for i in range(len(rows))], low


def groups_of_copies(rng, width, sizes):
    """Vectors made up for the test: groups around random centres, each at its own distance, and some repeats."""
    rows = []
    for size in sizes:
        centre = rng.normal(size=width)
        spread = rng.uniform(0.02, 0.12)
        rows += [(centre + spread * rng.normal(size=width)).astype(np.float32).tolist() for _ in range(size)]
    return rows + rows[:5] + rows[:5]


@pytest.mark.parametrize("slice_rows", [1 << 14, 16])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(vector_dedup, "SLICE", slice_rows)
    rng = np.random.default_rng(3)
    vectors = groups_of_copies(rng, 32, [1] * 60 + [2] * 20 + [9] * 5 + [60])
    rows = [(i, v, i % 2 if i < 60 else 1) for i, v in enumerate(vectors)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r.id: r for r in found.collect()}
    links, low = brute_force(rows)
    assert len(got) == len(rows)
    assert all(got[i].n_links <= links[i] for i in range(len(rows)))
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(links)
    assert sum(got[i].component_id == low[i] for i in range(len(rows))) >= 0.99 * len(rows)
    assert all(r.kept == (r.id == r.component_id) for r in got.values())


def test_links_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (3, [1.0, 2.0, 3.0], 1), (4, [1.0, 2.0, 3.0], None),
            (5, None, 0), (6, [], 0), (7, [0.0, 0.0, 0.0], 0), (8, [0.0, 0.0, 0.0], 0), (9, [1.0, None, 3.0], 0),
            (10, [nan, 1.0, 1.0], 0), (11, [inf, 1.0, 1.0], 0), (12, [1.0, 2.0], 0), (13, [1e300, 2e300, 3e300], 0),
            (13, [-1.0, -2.0, -3.0], 0), (None, [1.0, 2.0, 3.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1))
    got = sorted((r.id or 99, r.n_links, r.component_id or 99) for r in vector_dedup.near_duplicate_vectors(table).collect())
    linked = {(1, 2, 1), (2, 2, 1), (13, 2, 1), (3, 1, 3), (99, 1, 3), (13, 0, 13)}
    assert got == sorted(linked | {(i, 0, i) for i in (4, 5, 6, 7, 8, 9, 10, 11, 12)})
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_recall_on_given_vectors(spark, sf):
    found = vector_dedup.embedding_near_duplicates(spark, sf)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    rows = [tuple(r) for r in spark.read.parquet(f"{sf}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert found.count() == len(rows)


def plain_kmeans(rows, clusters, rounds, size):
    """(id, cluster, distance) by comparing every vector with every centroid."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[closest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i or -1, closest(v)[1], closest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("count", [1, 5, 700])
def test_clusters_equal_plain_kmeans(spark, monkeypatch, count):
    monkeypatch.setattr(clustering, "SAMPLE_ROWS", 300)
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.3 * rng.normal(size=8)).tolist() for i in range(count)]
    vectors[-1] = [50.0] * 8  # far outside the sampled range
    odd = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, vectors[0], vectors[0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd, 1)] + [(3, [0.25] * 8), (None, [0.5] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = clustering.cluster_vectors(table, clusters=9, rounds=4, size=8).collect()
    expected, centroids = plain_kmeans(rows, 9, 4, 8)
    assert sorted((r.id or -1, r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.inertia == sum(d for *_, d in expected)
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_no_vectors_give_no_clusters(spark):
    table = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(table, clusters=3, rounds=2, size=2).count() == 0


def test_cells_decide_most_clear_cases():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (10, 16))
    vectors = centroids[rng.integers(0, 10, 1000)] + rng.integers(-9, 9, (1000, 16))
    grid, fetched = clustering.Cells(vectors), []

    def fetch(rows):
        fetched.extend(rows)
        return vectors[rows]

    found = clustering.nearest(grid.of(vectors), fetch, centroids, grid.tables(centroids))
    assert (found == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert len(fetched) < 100
