"""Cluster embeddings by k-means in whole numbers, so that every run gives the same clusters.

The nearest centroid is found by an equal-average equal-variance search.  With
component sums S and deviations W = sqrt(n * sum of squares - S * S) of two
vectors of n components, n times their squared distance is at least
(S1 - S2)^2 + (W1 - W2)^2.  Centroids are sorted by S and looked at outwards from
the vector's own S: a side is closed once the first term alone is too large, and a
centroid is passed over if both terms are.  Distances to the others are exact.

Vectors never meet in one place.  Every task adds up its own clusters, Spark adds up
the tasks, and only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmeter.session import checkpoint_root

#: Components are cut to this size, so that doubles hold every distance exactly.
LARGEST = 1 << 23


class SortedCentroids:
    """Centroids (rows of whole numbers) by component sum, ready to be searched."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.vectors = centroids[self.number].astype(np.float64)
        self.sums, self.deviations, self.squares = _measures(self.vectors)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every row, the smallest on a tie, and the squared distance to it."""
        components = vectors.shape[1]
        sums, deviations, squares = _measures(vectors)
        least = np.full(len(vectors), np.iinfo(np.int64).max // components)
        cluster = np.full(len(vectors), len(self.number))
        middle = np.searchsorted(self.sums, sums)
        sides = [(middle, 1, np.arange(len(vectors))), (middle - 1, -1, np.arange(len(vectors)))]
        while sides:
            going = []
            for at, step, rows in sides:
                inside = (at >= 0) & (at < len(self.number))
                at, rows = at[inside], rows[inside]
                room = components * least[rows] - (sums[rows] - self.sums[at]) ** 2
                at, rows, room = at[room >= 0], rows[room >= 0], room[room >= 0]
                if not len(rows):
                    continue
                # The gap is taken a little too small, so that rounding rejects no centroid.
                gap = np.abs(deviations[rows] - self.deviations[at]) - 1e-12 * (deviations[rows] + self.deviations[at])
                near = np.maximum(gap, 0) ** 2 <= room
                row, centroid = rows[near], at[near]
                product = np.einsum("ij,ij->i", vectors[row], self.vectors[centroid])
                distance = squares[row] + self.squares[centroid] - 2 * product.astype(np.int64)
                number = self.number[centroid]
                better = (distance < least[row]) | ((distance == least[row]) & (number < cluster[row]))
                least[row[better]], cluster[row[better]] = distance[better], number[better]
                going.append((at + step, step, rows))
            sides = going
        return cluster, least


def _measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, deviation and sum of squares of every row; sums are whole numbers below 2 ** 53 and so exact."""
    sums = vectors.sum(axis=1).astype(np.int64)
    squares = np.einsum("ij,ij->i", vectors, vectors).astype(np.int64)
    return sums, np.sqrt((vectors.shape[1] * squares - sums ** 2).astype(np.float64)), squares


def whole_vectors(embeddings: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, ``scale`` times every component rounded down, of the complete and finite embeddings."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale)))
    return (embeddings.where((F.size("embedding") == components) & finite)
            .select("vec_id", F.transform("embedding", whole).alias("vector")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of every cluster's vectors, rounded down; a centroid without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            if len(batch):
                rows = _matrix(batch)
                cluster, _ = search.nearest(rows)
                for c in np.unique(cluster):
                    members = rows[cluster == c]
                    sums[c] += np.append(members.sum(axis=0), len(members)).astype(np.int64)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "part"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, part long")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect():
        totals[cluster, place] = int(total)
    filled = totals[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = (totals[filled, :-1] // totals[filled, -1:]).astype(np.int64)
    return moved


def cluster_embeddings(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256,
                       salt: str = "2") -> DataFrame:
    """One row per usable embedding: vec_id, cluster, distance (squared), and of its cluster inertia, total inertia and centroid.

    Embeddings that are null, have another number of components, or hold a null or
    a number that is not finite are left out.  The first centroids are the embeddings
    whose ``<salt>:<vec_id>`` has the smallest SHA-256; with fewer embeddings than
    ``clusters`` there are fewer clusters.  Of equally near centroids the one with the
    smaller number wins.  Repeated rows stay repeated, no usable embeddings give an
    empty result, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    vectors = whole_vectors(embeddings, components, scale)
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    if len(centroids):
        for _ in range(rounds):
            centroids = next_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        for batch in batches:
            cluster, distance = search.nearest(_matrix(batch)) if len(batch) else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long").checkpoint()
    sums = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    described = [(c, sums[c], sum(sums.values()), ",".join(map(str, centroids[c]))) for c in sums]
    # One row for each cluster, whatever the number of embeddings.
    found = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
