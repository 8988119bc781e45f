"""Centroid clustering of vectors with exact integer arithmetic.

Vectors are turned into integers, so that sums, centroids and distances are
exact and a rerun on any partitioning gives the same clusters.  Every task
finds nearest centroids by Orchard's search.  The driver holds the centroids
only; vectors stay in a stored table that each round reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.storage import work_dir

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
# Vector components are multiplied by this and rounded down.
SCALE = 256
# Scaled components stay below this, so that squared distances fit 64 bits.
COMPONENT_LIMIT = 1 << 27


class NearestCentroid:
    """Orchard's search over a set of centroids, for many vectors at once.

    Each centroid lists the others by distance from it.  A search walks the
    list of the best centroid so far and changes to the list of any better one
    it meets.  It ends at the first entry strictly beyond twice the distance
    to the best: by the triangle inequality, no later entry can be as near.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (ties: the smaller number) and its squared distance."""
        n, k = len(vectors), len(self.centroids)
        best = np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        active = np.arange(n)
        while len(active):
            # Lists hold squared distances, so twice the distance is four times the square.
            gap = self.gaps[best[active], place[active]]
            active = active[gap // 4 + (gap % 4 > 0) <= distance[active]]
            candidate = self.lists[best[active], place[active]]
            place[active] += 1
            fresh = ~visited[active, candidate]
            rows, met = active[fresh], candidate[fresh]
            visited[rows, met] = True
            away = ((vectors[rows] - self.centroids[met]) ** 2).sum(axis=1)
            nearer = (away < distance[rows]) | ((away == distance[rows]) & (met < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = met[nearer], away[nearer], 0
            active = active[place[active] < k]
        return best, distance


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``parts`` (scaled integers) of the vectors that can be clustered.

    Left out are vectors that are null, have another number of components or
    hold a null or a value that isn't finite.  A component beyond
    ``COMPONENT_LIMIT`` after scaling raises an error instead of a wrong distance.
    """
    finite = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("numbers", lambda x: F.floor(x * SCALE))
    fits = F.forall("numbers", lambda x: F.abs(x * SCALE) < COMPONENT_LIMIT)
    too_large = F.raise_error(F.lit(f"a vector component is {COMPONENT_LIMIT // SCALE} or more"))
    return (
        vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("numbers"))
        .where((F.size("numbers") == dimensions) & finite)
        .select("vec_id", F.when(fits, scaled).otherwise(too_large).alias("parts"))
    )


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest seeded hashes, in that order; at most ``clusters`` of them."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(key.alias("key"), "parts").orderBy("key", "parts").limit(clusters).collect()
    return np.array([row["parts"] for row in rows], np.int64).reshape(len(rows), -1 if rows else 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Per cluster its number of vectors and their componentwise sum; each task sends one row per cluster."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                parts = _matrix(batch.column("parts"))
                found, _ = nearest.search(parts)
                order = np.argsort(found, kind="stable")
                clusters, starts = np.unique(found[order], return_index=True)
                counts += np.bincount(found, minlength=len(centroids))
                sums[clusters] += np.add.reduceat(parts[order], starts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    parts = vectors.select("parts").mapInArrow(partial, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect()


def refine(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move every centroid to the mean of its vectors, rounded down, ``rounds`` times; one without vectors stays."""
    for _ in range(rounds):
        moved = centroids.copy()
        for row in _cluster_sums(vectors, centroids):
            moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's ``cluster`` and squared ``distance`` from its centroid."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = NearestCentroid(centroids)
        for batch in batches:
            if batch.num_rows:
                found, distance = tree.search(_matrix(batch.column("parts")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return vectors.select(F.col("vec_id").cast("long"), "parts").mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_report(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS) -> DataFrame:
    """Every clustered vector with its cluster, and how tight the clusters are.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all vectors) and
    centroid_sha256, a hash of the centroid's components.  Repeated rows each
    give a row; with fewer vectors than ``clusters``, each starts a cluster.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "clusters")
    whole_vectors(vectors, dimensions).write.parquet(f"{folder}/vectors")
    whole = spark.read.parquet(f"{folder}/vectors")
    centroids = first_centroids(whole, clusters, seed)
    if len(centroids):
        centroids = refine(whole, centroids, rounds)
    assign(whole, centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    digests = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per centroid.
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
