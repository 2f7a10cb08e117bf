"""k-means over integer vectors, with centroids searched through a vantage-point tree.

Every round builds a tree over the centroids and broadcasts it.  A node holds one
centroid and the range of distances at which the centroids of each subtree lie
from it; by the triangle inequality that bounds how near a subtree can be.  Each
vector visits its own nodes in the order of their bounds and stops when no open
node can hold a centroid as near as the best one so far.  Distances are exact
integers, so results do not depend on how the input is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

#: Largest component whose squared distances fit 64 bits for up to 128 components.
LARGEST = 2**27
#: Bounds held at once: vectors times centroids.
FRONTIER = 1 << 22
#: Rounding that bounds allow for, relative to a distance.
SLACK = 1e-9


class VantageTree:
    """Nearest-centroid search for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: For each node its centroid and, for each side, (child node, nearest, furthest) from that centroid.
        self.nodes: list[tuple[int, list[tuple[int, float, float]]]] = []
        if len(centroids):
            self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        node, (vantage, rest) = len(self.nodes), (int(members[0]), members[1:])
        sides: list[tuple[int, float, float]] = []
        self.nodes.append((vantage, sides))
        away = np.sqrt(((self.centroids[rest] - self.centroids[vantage]) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        for side in np.array_split(order, 2):
            if len(side):
                sides.append((self._build(rest[side]), float(away[side].min()), float(away[side].max())))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each vector; of equally near ones, the smallest number."""
        step = max(1, FRONTIER // len(self.nodes))
        found = [self._search(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return (np.concatenate([np.zeros(0, np.int64), *[f[0] for f in found]]),
                np.concatenate([np.zeros(0, np.int64), *[f[1] for f in found]]))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        label = np.full(len(vectors), len(self.nodes))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        left = np.arange(len(vectors))
        while len(left):
            node = bounds[left].argmin(axis=1)
            low = bounds[left, node]
            open_ = low <= np.sqrt(best[left]) * (1 + SLACK)  # an equally near centroid may have a smaller number
            left, node, low = left[open_], node[open_], low[open_]
            bounds[left, node] = np.inf
            for own in np.unique(node):
                here = node == own
                rows, (vantage, sides) = left[here], self.nodes[own]
                apart = vectors[rows] - self.centroids[vantage]
                square = np.einsum("ij,ij->i", apart, apart)
                nearer = (square < best[rows]) | ((square == best[rows]) & (vantage < label[rows]))
                best[rows[nearer]], label[rows[nearer]] = square[nearer], vantage
                away = np.sqrt(square)
                for child, nearest, furthest in sides:
                    bound = np.maximum(nearest - away, away - furthest) - SLACK * (away + furthest)
                    bounds[rows, child] = np.maximum(low[here], bound)
            left = left[np.isfinite(bounds[left]).any(axis=1)]
        return label, best


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, size).astype(np.int64)


def _pack(scale: int, size: int):
    """Components as 32-bit integers, floor(scale * x)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.floor(batch["_vector"].flatten().to_numpy(zero_copy_only=False) * float(scale))
            if len(flat) and np.abs(flat).max() > LARGEST:
                raise ArithmeticError(f"a component is beyond {LARGEST // scale}; scale the vectors down")
            cells = np.ascontiguousarray(flat.reshape(-1, size), dtype="<i4")
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array([row.tobytes() for row in cells], pa.binary())],
                                             names=["_id", "_packed"])
    return run


def _sums(tree, size: int):
    """For each task, centroid and component the sum over the centroid's vectors, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(tree.value.centroids)
        sums, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            vectors = _unpacked(batch["_packed"], size)
            label, _ = tree.value.nearest(vectors)
            np.add.at(sums, label, vectors)
            members += np.bincount(label, minlength=count)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
            pa.array(sums[used].reshape(-1)), pa.array(np.repeat(members[used], size))],
            names=["cluster", "component", "total", "n"])
    return run


def _assign(tree, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = tree.value.nearest(_unpacked(batch["_packed"], size))
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(label, pa.int32()), pa.array(distance)],
                                             names=["_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors by their nearest centroid: (id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``).

    Components become integers floor(``scale`` * x).  The first centroids are the
    vectors whose ids have the smallest hashes; a round moves each to the floor of
    its vectors' mean, and one without vectors stays.  ``distance`` is squared,
    inertia its sum over the cluster or over all, ``centroid_sha256`` the hash of
    the final centroid's comma-joined components.

    Vectors that are null, do not have ``size`` components, or have one that is
    null or not finite are left out.  Repeated rows count each time.  A row without
    an id is clustered, but starts a centroid only if too few others are there.
    With fewer vectors than ``clusters`` each starts one.  Components beyond
    2**27 / ``scale`` raise an error, as their distances exceed 64 bits.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
    kind = rows.schema["_id"].dataType.simpleString()
    whole = (F.size("_vector") == size) & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    packed = rows.where(whole).mapInArrow(_pack(scale, size), f"_id {kind}, _packed binary").checkpoint()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    first = packed.orderBy(drawn.asc_nulls_last(), "_packed").limit(clusters).select("_packed").toArrow()
    centroids = _unpacked(first["_packed"], size)

    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        sums = packed.mapInArrow(_sums(tree, size), "cluster long, component long, total long, n long")
        for row in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved[row.cluster, row.component] = row.total // row.n
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
        tree.unpersist()
        tree = spark.sparkContext.broadcast(VantageTree(centroids))

    assigned = packed.mapInArrow(_assign(tree, size), f"_id {kind}, cluster int, distance long").checkpoint()
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest() for own in centroids]
    about = spark.createDataFrame(
        [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(  # one row for each cluster
        F.col("_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` by k-means."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
