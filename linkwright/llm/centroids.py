"""Centroid clustering with exact integer results, sped up by n-simplex projection.

Lloyd's method compares every vector with every centroid in every round.  Here a few
pivots span a simplex, and the distances of a vector to them, taken once and kept,
make it the apex of a simplex over that base.  Between two apexes the Euclidean
distance is a lower bound of the true one, and an upper bound when one apex is
mirrored at the base.  Each round finds the bounds between vectors and centroids in
these few dimensions; only centroids whose lower bound does not exceed the least upper
bound are compared exactly, in integers.  The result is that of comparing all.

Vectors never leave the executors: a round returns sums per task and centroid.

Odd rows: vectors of another width, null or with null or non-finite components are left
out; repeated rows count each; fewer vectors than centroids give as many centroids as
vectors; an empty table gives an empty result; components so large that squared
distances overflow 64 bits raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize
from linkwright.llm.vectorops import as_matrix, check_exact, quantise

PIVOTS = 12
#: Least height of a pivot above the span of those before it, as a share of the largest distance.
LEAST_HEIGHT = 1e-3
#: Rounding errors of the projection stay far below this share of a distance.
SLACK = 1e-5


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to one integer point."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """A base of pivots, and the apexes of points over it.

    Pivots are chosen among ``points``, each as high above the ones before as possible.
    """

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        first = np.zeros(len(points)) if len(points) < 2 else squared_distances(points, points[0]).astype(float)
        height, chosen, self.base = first, [0], np.zeros((1, 0))
        to_pivots = [first]
        while len(chosen) < min(most, len(points)):
            best = int(np.argmax(height))
            if height[best] <= LEAST_HEIGHT ** 2 * first.max():
                break
            apex = self._over(np.sqrt([d[best] for d in to_pivots])[None, :])[0]
            self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex])
            chosen.append(best)
            to_pivots.append(squared_distances(points, points[best]).astype(float))
            height = self._over(np.sqrt(np.stack(to_pivots, axis=1)))[:, -1] ** 2
        self.pivots = points[chosen]

    def _over(self, distances: np.ndarray) -> np.ndarray:
        """Apexes from the distances to each pivot: coordinates in the base, then the height."""
        square = distances ** 2
        corners = self.base[1:]
        right = (square[:, :1] + (corners ** 2).sum(axis=1) - square[:, 1:]) / 2
        inside = np.linalg.solve(corners, right.T).T if len(corners) else np.zeros((len(square), 0))
        above = np.maximum(square[:, 0] - (inside ** 2).sum(axis=1), 0)
        return np.column_stack([inside, np.sqrt(above)])

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self._over(np.sqrt(np.stack([squared_distances(rows, p).astype(float) for p in self.pivots], axis=1)))


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of every row (ties: the first), its squared distance, and comparisons made."""
    tops = simplex.project(centroids)
    flat = ((apexes ** 2).sum(axis=1)[:, None] + (tops ** 2).sum(axis=1)) - 2 * apexes @ tops.T
    lower = np.sqrt(np.maximum(flat, 0))
    upper = np.sqrt(np.maximum(flat + 4 * np.outer(apexes[:, -1], tops[:, -1]), 0))
    reach = np.abs(apexes).max(axis=1, initial=0) + np.abs(tops).max(initial=0)
    possible = lower <= (upper.min(axis=1) + SLACK * reach + SLACK)[:, None]
    best = np.full(len(rows), np.iinfo(np.int64).max)
    which = np.zeros(len(rows), np.int64)
    for number, point in enumerate(centroids):
        members = np.flatnonzero(possible[:, number])
        apart = squared_distances(rows[members], point)
        closer = apart < best[members]
        best[members[closer]], which[members[closer]] = apart[closer], number
    return which, best, int(possible.sum())


def _sums(centroids: np.ndarray, simplex: Simplex):
    """Per task and centroid: how many vectors it has, and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            rows = as_matrix(batch.column("v"), centroids.shape[1])
            which, _, _ = nearest(rows, as_matrix(batch.column("apex"), len(simplex.pivots), float), centroids, simplex)
            count += np.bincount(which, minlength=len(centroids))
            np.add.at(total, which, rows)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used.astype(np.int32)), "n": pa.array(count[used]),
            "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    return run


def _assign(centroids: np.ndarray, simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("v"), centroids.shape[1])
            which, apart, _ = nearest(rows, as_matrix(batch.column("apex"), len(simplex.pivots), float), centroids,
                                      simplex)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": pa.array(
                which.astype(np.int32)), "distance": pa.array(apart)})

    return run


def _project(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("v"), simplex.pivots.shape[1])
            check_exact(rows.shape[1], *[2 * max(np.abs(rows).max(initial=0), np.abs(simplex.pivots).max())] * 2)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "v": batch.column("v"),
                "apex": pa.array(list(simplex.project(rows)), pa.list_(pa.float64()))})

    return run


@dataclass
class Clusters:
    """``members`` (vec_id, cluster, distance) and the final centroids, which are few."""

    members: DataFrame
    centroids: np.ndarray


def cluster(vectors: DataFrame, k: int, rounds: int, width: int, seed: str = "", vec_id: str = "vec_id",
            vector: str = "embedding", scale: int = 256) -> Clusters:
    """Cluster vectors of ``width`` components, as integers ``floor(scale * x)``.

    The first centroids are the ``k`` vectors whose ``seed`` and id have the smallest
    SHA-256.  Each of ``rounds`` rounds moves every centroid that has vectors to the
    floor of their mean; then vectors are assigned once more.
    """
    whole = vectors.where(F.size(vector) == width).select(
        F.col(vec_id).alias("vec_id"), quantise(F.col(vector), scale).alias("v")).where("v is not null")
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), width)
    if not len(centroids):
        none = vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long")
        return Clusters(none, centroids)
    check_exact(width, 2 * np.abs(centroids).max(), 2 * np.abs(centroids).max())
    simplex = Simplex(centroids)
    kind = dict(whole.dtypes)["vec_id"]
    kept = materialize(map_arrow(whole, _project(simplex), f"vec_id {kind}, v array<long>, apex array<double>"))
    for _ in range(rounds):
        parts = map_arrow(kept, _sums(centroids, simplex), "cluster int, n long, total array<long>")
        moved = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
        centroids = centroids.copy()
        for r in moved.collect():
            centroids[r.cluster] = np.array(r.total, np.int64) // r.n
    return Clusters(map_arrow(kept, _assign(centroids, simplex), f"vec_id {kind}, cluster int, distance long"), centroids)


def describe(found: Clusters) -> DataFrame:
    """Members with the summed distance of their cluster and of all, and their centroid's digest."""
    members = materialize(found.members)
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
               for i, c in enumerate(found.centroids)]
    names = members.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    table = materialize(sums.join(F.broadcast(names), "cluster").crossJoin(
        F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))))
    return members.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
