"""Clusters and bounds against exact arithmetic over all pairs."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tutorscope.llm import simplex_clusters as sc


def _plain(rows, k=16, turns=3):
    """Vectors, their clusters and squared distances, and the centroids, in Python integers."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(turns):
        own = assign()
        for j in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, own) if c == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, c, d) for (i, _), (d, c) in zip(kept, assign())], centroids


def _rows():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(9, 64))
    x = centres[draw.integers(0, 9, 400)] + draw.normal(size=(400, 64)) * 0.3
    rows = [(k, v) for k, v in enumerate(x.astype(np.float32).tolist())]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [nan] * 64, [inf] + [0.0] * 63, [None] + [0.0] * 63, [0.0] * 64, [-0.01] * 64, [900.5] * 64]
    return rows + [(1000 + k, v) for k, v in enumerate(odd)] + rows[5:8] + [(2000 + k, rows[9][1]) for k in range(60)]


def test_clusters_match_exact_arithmetic(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, cluster string, v int").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sc.embedding_clusters(spark, str(tmp_path))
    assert got.columns[:6] == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    got = got.collect()
    wanted, centroids = _plain(rows)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(wanted)
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in wanted if c == r.cluster)
        assert r.inertia == sum(d for *_, d in wanted)
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    assert np.mean([r.n_compared for r in got]) < 8


@pytest.mark.parametrize("x", [[[0] * 64], [[3] * 64] * 20, np.eye(64, dtype=int)[:30] * 50, [[sc.LARGEST] * 64, [-sc.LARGEST] * 64, [0] * 64]])
def test_bounds_never_lose_the_nearest(x):
    x = np.array(x, np.int64)
    simplex = sc.Simplex(x, 8)
    own, distance, _ = sc.nearest(x, simplex.apexes(x), x, simplex.apexes(x))
    every = ((x[:, None] - x) ** 2).sum(2)
    assert (own == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert sc.clustered(spark.createDataFrame([], schema)).count() == 0
    same = sc.clustered(spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], schema)).collect()
    assert [(r.cluster, r.distance) for r in same] == [(0, 0), (0, 0)]
