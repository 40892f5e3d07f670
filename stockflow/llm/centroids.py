"""Cluster vectors of whole numbers around centroids, each found with the threshold algorithm.

Every dimension keeps the centroids sorted by their value. For a vector all these lists are
walked outward from its own values, a step at a time. A centroid's distance is worked out
when a list first reaches it. Centroids that no list has reached are at least as far as the
squared gaps at the ends of the walks add up to, so the search stops as soon as that sum
exceeds the best distance. Equal distances go to the centroid with the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored

CENTROIDS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
LARGEST = 1 << 27
_ROWS_AT_ONCE = 2048
_FAR = np.int64(1) << 62


class CentroidLists:
    """The centroids (a row each), and for every dimension their numbers in order of value."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.sort(centroids, axis=0).T

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and the squared distance to it."""
        parts = [self._nearest(vectors[at : at + _ROWS_AT_ONCE]) for at in range(0, len(vectors), _ROWS_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 2

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dims = self.centroids.shape
        distances = np.full((len(vectors), k), _FAR)
        below = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in range(dims)], 1) - 1
        above = below + 1
        rows, d = np.arange(len(vectors)), np.arange(dims)
        for _ in range(k):
            own = vectors[rows]
            down = np.where(below >= 0, own - self.values[d, below], _FAR)
            up = np.where(above < k, self.values[d, np.minimum(above, k - 1)] - own, _FAR)
            lower = down <= up
            reached = self.order[d, np.where(lower, below, np.minimum(above, k - 1))]
            below, above = below - lower, above + ~lower
            fresh = np.zeros((len(rows), k), bool)
            fresh[np.arange(len(rows))[:, None], reached] = True
            at, centroid = np.nonzero(fresh & (distances[rows] == _FAR))
            distances[rows[at], centroid] = ((own[at] - self.centroids[centroid]) ** 2).sum(1)
            frontier = (np.minimum(down, up) ** 2).sum(1)
            open_ = frontier <= distances[rows].min(1)
            rows, below, above = rows[open_], below[open_], above[open_]
            if not len(rows):
                break
        best = distances.argmin(1)
        return best, distances[np.arange(len(vectors)), best]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; beyond 2^27 either way it counts as 2^27, so that distances stay exact."""
    return F.transform(
        vector,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"),
    )


def complete_vectors(vectors: DataFrame, vector: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """Rows whose vector has ``dimensions`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter((F.size(vector) == dimensions) & finite)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _summed(lists: CentroidLists) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task and centroid, the number of its vectors and their sum in each dimension."""
    k, dims = lists.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            vectors = _matrix(batch, dims)
            cluster, _ = lists.nearest(vectors)
            n += np.bincount(cluster, minlength=k)
            np.add.at(totals, cluster, vectors)
        used = np.flatnonzero(n)
        columns = [np.repeat(used, dims), np.tile(np.arange(dims), len(used)), np.repeat(n[used], dims), totals[used].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dim", "n", "total"])

    return run


def _assigned(lists: CentroidLists, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = lists.nearest(_matrix(batch, lists.centroids.shape[1]))
            columns = [batch["id"].cast(id_type), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, an order that depends on nothing but ``seed``."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(hashed.alias("h"), "vector").orderBy("h", "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def clustered(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of ``vectors`` (``id``, a bigint, and ``vector``, whole numbers, all of one length).

    In each round every vector goes to its nearest centroid, and each centroid that has any
    moves to their mean, rounded down. Returns (``id``, ``cluster``, ``distance``) for a last
    assignment, and the centroids. With fewer than ``k`` rows each starts a cluster; without
    rows there are no centroids. Repeated rows count each time. Only sums for each centroid
    reach the driver.
    """
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids
    for _ in range(rounds):
        parts = vectors.select("vector").mapInArrow(_summed(CentroidLists(centroids)), "cluster bigint, dim bigint, n bigint, total bigint")
        for row in parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[row["cluster"], row["dim"]] = row["total"] // row["n"]
    found = vectors.select("id", "vector").mapInArrow(_assigned(CentroidLists(centroids), pa.int64()), "id bigint, cluster int, distance bigint")
    return found, centroids


def centroid_clusters(embeddings: DataFrame) -> DataFrame:
    """The cluster of every complete vector of ``embeddings`` (vec_id, embedding), with what tells runs apart.

    ``cluster_inertia`` and ``inertia`` sum the squared distances of the cluster and of all
    vectors; ``centroid_sha256`` is the digest of the final centroid. Rows with vectors that are null,
    of another length or not finite have no result. An empty table gives no rows.
    """
    kept = complete_vectors(embeddings, "embedding").select(F.col("vec_id").cast("bigint").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    found, centroids = clustered(stored(kept))
    found = stored(found)
    # A row for each centroid, so small at every size of the input.
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    each = embeddings.sparkSession.createDataFrame(
        [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(each), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
