"""Clustering and near-duplicate vectors against plain comparisons of all pairs."""

import hashlib
import pickle
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkwright.llm import centroids, smallworld, vector_copies


def made_up(seed: int, n: int, width: int, groups: int = 12, noise: float = 0.2) -> np.ndarray:
    r = np.random.default_rng(seed)
    middle = r.normal(size=(groups, width))
    return middle[r.integers(0, groups, n)] + noise * r.random((n, 1)) * r.normal(size=(n, width))


def plain_clusters(rows: dict[int, np.ndarray], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    middle, every = [rows[i].tolist() for i in ids], {i: v.tolist() for i, v in rows.items()}

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        of = {i: nearest(v)[1] for i, v in every.items()}
        for j in set(of.values()):
            members = [every[i] for i in of if of[i] == j]
            middle[j] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in every.items()}


def test_clusters_equal_plain_rounds(spark):
    vectors = made_up(1, 300, 6)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(5)]
    odd = [(500, None), (501, [1.0] * 5), (502, [None] + [1.0] * 5), (503, [float("nan")] * 6), (504, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = centroids.describe(centroids.cluster(table, 9, 4, 6, seed="2:")).collect()
    plain = plain_clusters({i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}, 9, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == plain and len(found) == len(rows)
    sums = Counter()
    for cluster, distance in plain.values():
        sums[cluster] += distance
    assert all(r.cluster_inertia == sums[r.cluster] and r.inertia == sum(sums.values()) for r in found)


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(4)], "vec_id long, embedding array<float>")
    for table, n in ((same, 4), (same.limit(0), 0)):
        found = centroids.describe(centroids.cluster(table, 9, 2, 2)).collect()
        assert len(found) == n and all(r.distance == 0 and r.cluster == 0 for r in found)


@pytest.mark.parametrize("width, spread", [(3, 10.0), (16, 1.0), (16, 0.0), (40, 1e5)])
def test_bounds_never_exclude_the_nearest(width, spread):
    rows = np.floor(made_up(width, 600, width) * spread).astype(np.int64)
    simplex, middle = centroids.Simplex(rows[:30]), rows[20:60] + 1
    which, apart, compared = centroids.nearest(rows, simplex.project(rows), middle, simplex)
    full = ((rows[:, None] - middle) ** 2).sum(axis=2)
    assert (which == full.argmin(axis=1)).all() and (apart == full.min(axis=1)).all()
    assert spread < 1000 or compared < full.size / 2


def test_overlarge_components_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9] * 4), (2, [-1e9] * 4)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(table, 2, 1, 4).members.collect()


def test_near_copies_equal_all_pairs(spark):
    # Groups from loose to tight, one with a third of all rows, and vectors on their own.
    vectors = np.concatenate([made_up(2, 400, 24, 8, 0.5), made_up(3, 300, 24, 1, 0.02), made_up(4, 200, 24, 200)])
    rows = [(i + 10, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[0].tolist())]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] * 24), (2003, [float("inf")] * 24), (2004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = {r.vec_id: r for r in vector_copies.near_copies(table, 0.9).collect()}
    ids, every = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    near = every @ every.T >= 0.9
    least = ids.copy()
    while True:
        now = np.where(near, least, ids.max()).min(axis=1)
        if (now == least).all():
            break
        least = now
    right = sum(found[i].n_links == n - 1 for i, n in zip(ids, near.sum(axis=1)))
    assert right >= 0.99 * len(ids) and all(found[i].n_links < n for i, n in zip(ids, near.sum(axis=1)))
    assert [found[i].component_id for i in ids] == least.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd) and len(found) == len(rows) + 5


def test_no_vectors_have_no_links(spark):
    assert vector_copies.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_copies_of_the_index_stay_few_and_small():
    rows = np.random.default_rng(9).normal(size=(2000, 64))
    shard = vector_copies.Shard(np.arange(2000), rows, 0.9)
    share = len(pickle.dumps(shard)) / rows.nbytes
    assert share < 2
    for total in (600_000, 2_400_000):
        shards, parts = vector_copies.cuts(total, 64, 12)
        size = total * 64 * 8
        assert share * size / shards < 70e6 and size / parts < 40e6
        assert parts * share * size < 2 * size * size / 30e6


def test_beams_widen_until_the_audit_passes():
    graph = smallworld.SmallWorld(smallworld.unit(np.random.default_rng(7).normal(size=(3000, 48))), 0.97)
    graph.beam = 1
    assert graph.audit(0.9) >= smallworld.RECALL and 1 < graph.beam < 3000
