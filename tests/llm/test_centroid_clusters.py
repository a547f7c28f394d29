"""Clusters against plain Lloyd rounds over all vectors."""

import hashlib

import numpy as np
import pytest
from faresight.llm.centroid_clusters import cluster_vectors, loosening, with_inertia
from faresight.llm.queries import vector_clusters


def plain_rounds(vectors, centroids, rounds):
    """Assign and move with Python's whole numbers."""

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        groups = [[v for v, o in zip(vectors, own, strict=True) if o == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("spread", [3, 1000])
def test_clusters_equal_plain_rounds(spark, spread):
    # Small numbers give many ties; repeated first centroids leave a cluster empty.
    draw = np.random.default_rng(spread)
    vectors = (draw.integers(-spread, spread, (700, 5)) + draw.integers(0, 4, (700, 1)) * spread).tolist()
    first = [*vectors[:5], vectors[0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<int>").repartition(5)
    found, centroids = cluster_vectors(rows, np.array(first), 7)
    expected, moved = plain_rounds(vectors, first, 7)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == dict(enumerate(expected))
    assert centroids.tolist() == moved


def test_loosening_covers_every_vector_and_is_less_than_the_full_move():
    draw, full, tight = np.random.default_rng(2), 0.0, 0.0
    for _ in range(200):
        old = draw.normal(0, 100, (4, 3)).round()
        new = old + draw.normal(0, 20, (4, 3)).round()
        radii = draw.uniform(0, 120, 4)
        nearer = loosening(old, new, radii)
        for i in range(4):
            inside = draw.normal(size=(300, 3))
            inside = old[i] + inside / np.linalg.norm(inside, axis=1)[:, None] * draw.uniform(0, radii[i], (300, 1))
            others = [j for j in range(4) if j != i]
            come = [np.linalg.norm(inside - old[j], axis=1) - np.linalg.norm(inside - new[j], axis=1) for j in others]
            assert np.max(come) <= nearer[i] + 1e-9
            full, tight = full + max(np.linalg.norm(new[j] - old[j]) for j in others), tight + nearer[i]
    assert tight < 0.9 * full


def test_odd_vectors(spark, tmp_path):
    # Made-up vectors: wrong lengths, nulls and infinities take no part.
    good = [[float(i == j) for j in range(64)] for i in range(9)]
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(0, good[0], "again")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_clusters(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in found) == [0, *range(9)]
    assert all(r.inertia == sum(x.distance for x in found) and len(r.centroid_sha256) == 64 for r in found)
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_clusters(spark, f"{tmp_path}/none").count() == 0


def test_inertia_and_digests(spark):
    clustered = spark.createDataFrame([(1, 0, 5), (2, 0, 6), (3, 1, 7)], "vec_id long, cluster int, distance long")
    rows = with_inertia(clustered, np.array([[1, -2], [3, 4]])).collect()
    assert [(r.cluster_inertia, r.inertia) for r in rows] == [(11, 18), (11, 18), (7, 18)]
    assert rows[0].centroid_sha256 == hashlib.sha256(b"1,-2").hexdigest()
