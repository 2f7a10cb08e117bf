"""k-means against a plain version, on vectors made up for these tests."""

import hashlib

import numpy as np
import pytest

from starweave.llm.clusters import VantageTree, cluster_vectors


def plain(vectors, clusters, rounds):
    """Cluster and squared distance of each (id, integer vector), and the centroids."""
    first = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())[:clusters]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in vectors]
        for k in range(len(centroids)):
            own = [v for (_, v), label in zip(vectors, of) if label == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *reversed(nearest(v))) for i, v in vectors], centroids


@pytest.mark.parametrize("spread", [2, 50])
def test_tree_finds_the_first_of_the_nearest(spread):
    draw = np.random.default_rng(1)
    for count in (1, 2, 3, 40):
        centroids, vectors = (draw.integers(-spread, spread, (n, 4)) for n in (count, 500))
        square = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        label, distance = VantageTree(centroids).nearest(vectors)
        assert (label == square.argmin(axis=1)).all() and (distance == square.min(axis=1)).all()


@pytest.mark.parametrize("clusters, rounds", [(5, 4), (1, 3), (3, 0), (500, 2)])
def test_clusters_match_a_plain_version(spark, clusters, rounds):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 3) / 4], 1) for i in range(120)]
    odd = [(900, None, 1), (901, [1.0], 1), (902, [1.0, None, 2.0], 1), (903, [1.0, float("nan"), 2.0], 1), (904, [float("inf")] * 3, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(frame, clusters, rounds, size=3, scale=8).collect()
    want, centroids = plain([(i, [int(np.floor(8 * x)) for x in v]) for i, v, _ in rows], clusters, rounds)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.inertia == sum(d for _, _, d in want) and r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_repeated_missing_and_huge_vectors(spark):
    rows = [(1, [0.5, 0.5])] * 3 + [(None, [9.0, 9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(frame, 2, size=2, scale=2).collect()
    # Both centroids start as copies of one vector; the first goes to the one without an id, which takes it away.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == [(0, 0, 0)] + [(1, 1, 0)] * 3
    assert cluster_vectors(frame.limit(0), size=2).count() == 0
    with pytest.raises(Exception, match="scale the vectors down"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], frame.schema), size=2)
