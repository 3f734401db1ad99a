"""Exact k-means clustering of embeddings in whole numbers.

Vectors are turned into integers first, so distances, ties and means are exact and every run gives the same
clusters, on any number of machines. Each round is one pass over the vectors.

A vector remembers its nearest and its second-nearest centroid, an upper bound on the distance to the first
and a lower bound on the distance to all others. After the centroids moved, most vectors keep theirs by the
bounds alone. The others measure both remembered centroids, start from the closer one and go through that
centroid's neighbours, nearest first. A centroid that beats the best two must lie within the sum of their
distances of the start, a ball that shrinks with every closer centroid found; the scan ends at its edge.
Only centroids inside it are measured, and integers decide between them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.workdir import materialize

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1

_STATE = "vec_id bigint, vector array<int>, cluster int, second int, upper double, lower double, distance bigint"
_SUMS = "cluster int, n bigint, sums array<bigint>"
_FINAL = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def run_cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the clusters' inertia."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
) -> DataFrame:
    """One row per usable vector of ``embeddings(vec_id, embedding, ...)`` with its cluster.

    A vector is usable if it has exactly ``dimensions`` components, none NULL or non-finite; others are left out,
    and so are vectors too long for their squared distances to fit 64 bits (of 64 components, one beyond 2,000,000). Component ``x`` counts as
    ``floor(SCALE * x)``. The first centroids are the ``clusters`` vectors whose ids hash lowest with ``seed``;
    rows without ``vec_id`` come last there, and rows that share one by their components. With fewer
    vectors there are fewer clusters. In each of ``rounds`` rounds every vector goes to the nearest centroid,
    of equally near ones to that with the smaller number, and every centroid moves to the mean of its vectors, rounded down;
    one without vectors stays.

    ``distance`` is the squared distance to the final centroid, ``cluster_inertia`` and ``inertia`` are its sums over
    the cluster and over all vectors, ``centroid_sha256`` is the digest of the centroid's components. Repeated
    rows count each time; other columns are ignored. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_whole_vectors(embeddings, dimensions))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), F.col("vector")]
    first = vectors.orderBy(*order).limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    state = vectors.selectExpr("*", "0 cluster", "0 second", "double('inf') upper", "0d lower", "0L distance")
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        state = materialize(state.mapInArrow(_assigned(centroids, moved, False), _STATE))
        means = _means(state, centroids)
        moved = np.sqrt(((means - centroids).astype(float) ** 2).sum(1))
        centroids = means
    state = materialize(state.mapInArrow(_assigned(centroids, moved, True), _STATE).select("vec_id", "cluster", "distance"))
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    final = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    return state.join(F.broadcast(spark.createDataFrame(final, _FINAL)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    largest = math.isqrt((1 << 60) // dimensions)  # so that squared distances fit 64 bits
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < largest, F.lit(False)))
    return embeddings.where(F.size("embedding") == dimensions).where(fits).select(
        "vec_id", scaled.cast("array<int>").alias("vector")
    )


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every cluster, rounded down; only sums per task and cluster are shuffled."""
    parts = state.select("cluster", "vector").mapInArrow(_task_sums(len(centroids)), _SUMS)
    sums = (
        parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    means = centroids.copy()
    for row in sums.collect():  # clusters times dimensions rows
        means[row.cluster, row.place] = int(row.total) // row.n
    return means


def _task_sums(clusters: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(clusters, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            cluster, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            sums = np.zeros((clusters, vectors.shape[1]), np.int64) if sums is None else sums
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                n[c] += len(own)
                sums[c] += own.sum(0)
        if sums is not None:
            used = np.flatnonzero(n)
            columns = [pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(list(sums[used]))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    return add_up


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def _assigned(centroids: np.ndarray, moved: np.ndarray, exact: bool):
    """A task function that moves every vector to its nearest centroid.

    ``moved`` tells how far each centroid went since the last time. With ``exact`` the distances to all
    final centroids are measured, not only bounded.
    """
    search = Search.over(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            cluster, second, upper, lower = (batch.column(i).to_numpy().copy() for i in range(2, 6))
            upper += moved[cluster]
            lower -= moved.max()
            search.update(vectors, cluster, second, upper, lower)
            distance = _distances(vectors, centroids[cluster]) if exact else np.zeros(len(vectors), np.int64)
            changed = [pa.array(x) for x in (cluster, second, upper, lower, distance)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *changed], batch.schema.names)

    return assign


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of both, exact."""
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def _at_most(length: np.ndarray) -> np.ndarray:
    """A little more than ``length``, so that rounding never rules out a centroid."""
    return length * (1 + 1e-9) + 1e-3


@dataclass(frozen=True)
class Search:
    """Centroids, and for each one all of them by distance from it, with these distances."""

    centroids: np.ndarray
    neighbours: np.ndarray
    away: np.ndarray

    @staticmethod
    def over(centroids: np.ndarray) -> Search:
        squared = np.stack([_distances(centroids, c) for c in centroids]) if len(centroids) else np.zeros((0, 0))
        away = np.sqrt(squared.astype(float))
        neighbours = np.argsort(away, 1, kind="stable")
        return Search(centroids, neighbours, np.take_along_axis(away, neighbours, 1))

    def update(
        self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray
    ) -> None:
        """Bring the nearest and second-nearest centroids of ``vectors`` and their bounds up to date, in place."""
        rows = np.flatnonzero(_at_most(upper) >= lower)
        near = _distances(vectors[rows], self.centroids[cluster[rows]])
        upper[rows] = np.sqrt(near)
        unsure = _at_most(upper[rows]) >= lower[rows]
        rows, near = rows[unsure], near[unsure]
        if not len(rows):
            return
        best, other = cluster[rows], second[rows]
        far = _distances(vectors[rows], self.centroids[other])
        swap = (far < near) | ((far == near) & (other < best))
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        # One centroid remembered twice, as before the first round, says nothing about the second-nearest.
        none = np.iinfo(np.int64).max
        far[best == other] = none
        start, reach = best.copy(), np.sqrt(near)
        active = np.arange(len(rows))
        for rank in range(len(self.centroids)):
            ball = _at_most(reach[active] + np.sqrt(far[active]))
            active = active[self.away[start[active], rank] <= ball]
            if not len(active):
                break
            at = self.neighbours[start[active], rank]
            new = (at != best[active]) & (at != other[active])
            here, at = active[new], at[new]
            distance = _distances(vectors[rows[here]], self.centroids[at])
            closer = (distance < near[here]) | ((distance == near[here]) & (at < best[here]))
            beaten, by = here[closer], at[closer]
            other[beaten], far[beaten] = best[beaten], near[beaten]
            best[beaten], near[beaten] = by, distance[closer]
            next_best = ~closer & (distance < far[here])
            other[here[next_best]], far[here[next_best]] = at[next_best], distance[next_best]
        cluster[rows], second[rows] = best, other
        upper[rows] = np.sqrt(near)
        lower[rows] = np.where(far == none, np.inf, np.sqrt(far))
