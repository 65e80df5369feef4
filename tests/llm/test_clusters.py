"""Integer k-means against a plain version in Python, with odd vectors."""

from __future__ import annotations

import hashlib
import math

import pytest

from closingbell.llm import jobs
from closingbell.llm.clusters import cluster_vectors
from closingbell.sources.tables import read_table
from tests.conftest import data_root


def plain_clusters(rows, n_clusters=16, rounds=3, size=64):
    """Members (id, cluster, distance) and centroids of [(id, vector)]."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    ranked = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in ranked[:n_clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c
                     for k, c in enumerate(centroids)]
    return sorted((i, *reversed(nearest(p))) for i, p in points), centroids


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_all_embeddings_match_the_plain_version(spark, tables):
    root = data_root(tables)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    members, centroids = plain_clusters(rows)
    got = jobs.run_embedding_clusters(spark, root).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == members
    inertia = {k: sum(d for _, c, d in members if c == k) for k in range(len(centroids))}
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.1]), (2, [0.0, 0.1]), (3, [-5.0, 5.0]), (4, None), (5, []), (6, [1.0]),
            (7, [nan, 0.0]), (8, [inf, 0.0]), (9, [None, 0.0]), (10, [1e300, 0.0]), (11, [-5.0, 4.9])]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows],
                                  "vec_id long, embedding array<double>, cluster int, point string")
    found = cluster_vectors(frame, n_clusters=2, n_components=2)
    members, centroids = plain_clusters([r for r in rows if r[0] != 10], 2, 3, 2)
    assert sorted(map(tuple, found.members.collect())) == members
    assert {r.cluster: r.centroid for r in found.summary.collect()} == {c: centroids[c] for _, c, _ in members}


def test_empty_table(spark):
    found = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.members.count() == found.summary.count() == 0
