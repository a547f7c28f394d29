"""Clusters of vectors around moving centroids, in whole numbers, so that every run gives the same result.

Every vector keeps an upper bound of the distance to its own centroid and a
lower bound of that to any other. While the first is below the second, the
vector stays where it is without a look at its components.

When centroids move, the lower bounds must be loosened. The full distance of a
move is needed only for vectors that lie straight ahead of it. The vectors of
a cluster lie in a sphere around its centroid; in the plane of that centroid
and the other's move, the sphere spans an angle as seen from the other
centroid. The smallest angle between the move and any vector of the sphere
tells how much nearer the other centroid can have come, which is less than its
move and often less than nothing. Vectors whose bounds cross are measured
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.llm.frames import column, cut_lineage

#: Squared distances of vectors with components up to this size fit 64 bits, up to 64 components.
MOST = 1 << 27
#: Share of a distance that rounding may cost over all rounds.
ROUNDING = 1e-9
STATE = "vector binary, cluster int, upper double, lower double"
RESULT = "cluster int, distance long"


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def complete(vector: Column, n_components: int) -> Column:
    """Whether the vector has that many components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == n_components) & finite, F.lit(False))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row for each vector and one column for each centroid."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to its vectors.

    ``radii`` are those of spheres around the old centroids that hold all
    vectors of the clusters.
    """
    old, steps = centroids.astype(float), (moved - centroids).astype(float)
    lengths = np.sqrt(np.square(steps).sum(axis=1))
    nearer = np.full(len(old), -np.inf)
    for i, radius in enumerate(radii):
        toward = old[i] - old
        apart = np.sqrt(np.square(toward).sum(axis=1))
        for j in np.flatnonzero(np.arange(len(old)) != i):
            come = lengths[j]
            if come and radius < apart[j]:
                angle = np.arccos(np.clip(toward[j] @ steps[j] / (apart[j] * come), -1, 1))
                come *= np.cos(max(angle - np.arcsin(radius / apart[j]), 0))
            nearer[i] = max(nearer[i], come)
    return nearer


def _vectors(batch: pa.RecordBatch, n_components: int) -> np.ndarray:
    data = b"".join(batch.column("vector").to_pylist())
    return np.frombuffer(data, dtype=np.int32).reshape(-1, n_components).astype(np.int64)


class _Assign:
    """Assigns vectors to the nearest of ``centroids``, starting from bounds that held before these moved."""

    def __init__(self, centroids: np.ndarray, own_moves: np.ndarray, nearer: np.ndarray):
        self.centroids, self.own_moves, self.nearer = centroids, own_moves, nearer

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            upper, lower = upper + self.own_moves[cluster], lower - self.nearer[cluster]
            unclear = np.flatnonzero(upper * (1 + ROUNDING) >= lower * (1 - ROUNDING))
            if len(unclear):
                distances = squared_distances(_vectors(batch, self.centroids.shape[1])[unclear], self.centroids)
                nearest, rows = distances.argmin(axis=1), np.arange(len(unclear))
                cluster[unclear], upper[unclear] = nearest, np.sqrt(distances[rows, nearest])
                distances[rows, nearest] = np.iinfo(np.int64).max
                lower[unclear] = np.sqrt(distances.min(axis=1))
            changed = {"cluster": cluster, "upper": upper, "lower": lower}
            yield pa.record_batch([pa.array(changed[n]) if n in changed else c for n, c in zip(batch.schema.names, batch.columns, strict=True)], names=batch.schema.names)


def _sums(state: DataFrame, k: int, n_components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each cluster its number of vectors, their sum, and the greatest upper bound."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, radii = np.zeros((k, n_components + 1), dtype=np.int64), np.zeros(k)
        for batch in batches:
            vectors, cluster = _vectors(batch, n_components), batch.column("cluster").to_numpy()
            np.maximum.at(radii, cluster, batch.column("upper").to_numpy())
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                sums[c] += np.append(own.sum(axis=0), len(own))
        clusters, places = np.indices(sums.shape)
        yield pa.record_batch({"cluster": clusters.ravel(), "place": places.ravel(), "total": sums.ravel(), "radius": radii[clusters.ravel()]})

    parts = state.select("vector", "cluster", "upper").mapInArrow(add_up, "cluster long, place long, total long, radius double")
    # One row for each component of each centroid, whatever the number of vectors.
    rows = parts.groupBy("cluster", "place").agg(F.sum("total"), F.max("radius")).collect()
    sums, radii = np.zeros((k, n_components + 1), dtype=np.int64), np.zeros(k)
    for cluster, place, total, radius in rows:
        sums[cluster, place], radii[cluster] = total, radius
    return sums[:, -1], sums[:, :-1], radii


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int, key: str = "vec_id", vector: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) for every vector, and the centroids.

    ``vectors`` holds arrays of whole numbers, as many as a row of the ``first``
    centroids. In each round every vector goes to the nearest centroid (of
    several the first), then each centroid moves to the mean of its vectors,
    rounded down; one without vectors stays. At last vectors are assigned once
    more. ``distance`` is squared. Repeated rows count as often as they come,
    rows with a null key like others, and other columns are left out. A
    component beyond MOST is an error, as distances would no longer fit.
    """
    centroids = np.array(first, dtype=np.int64)
    k, n_components = centroids.shape

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy()
            if len(values) and max(values.max(), -values.min()) > MOST:
                raise ValueError(f"components beyond {MOST} are too large")
            rows = values.astype(np.int32).reshape(-1, n_components)
            n = len(rows)
            packed = pa.array([r.tobytes() for r in rows], type=pa.binary())
            # Bounds that say nothing, so the first assignment measures every vector.
            yield pa.record_batch([batch.column(0), packed, pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, np.inf)), pa.array(np.zeros(n))], names=names)

    keyed = vectors.select(column(vectors, key), column(vectors, vector).cast("array<long>"))
    schema = StructType([keyed.schema[0], *StructType.fromDDL(STATE)])
    names = schema.names
    # From here on every step maps partitions to partitions, so a lost one is made again without a shuffle.
    state = cut_lineage(keyed.mapInArrow(start, schema))
    moves, nearer = np.zeros(k), np.zeros(k)
    for turn in range(rounds + 1):
        assigned = state.mapInArrow(_Assign(centroids, moves, nearer), schema).persist()
        counts, sums, radii = _sums(assigned, k, n_components)
        state.unpersist()
        state = assigned
        if turn == rounds:
            break
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        moves, nearer = np.sqrt(np.square((moved - centroids).astype(float)).sum(axis=1)), loosening(centroids, moved, radii)
        centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            distance = np.square(_vectors(batch, n_components) - centroids[cluster.to_numpy()]).sum(axis=1)
            yield pa.record_batch([batch.column(0), cluster, pa.array(distance)], names=result.names)

    result = StructType([keyed.schema[0], *StructType.fromDDL(RESULT)])
    measured = cut_lineage(state.mapInArrow(measure, result))
    state.unpersist()
    return measured, centroids


def with_inertia(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The clustered vectors with ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Inertia is the sum of squared distances, over the cluster and over all. The
    digest is that of the centroid's components, joined by commas.
    """
    found = {r.cluster: r.total for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertias = F.array(*(F.lit(found.get(i, 0)).cast("long") for i in range(len(digests))))
    return clustered.select(
        "*",
        F.get(inertias, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(found.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"),
    )
