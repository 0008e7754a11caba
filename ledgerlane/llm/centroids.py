"""Clustering vectors around centroids, exactly and in whole numbers.

A vector's nearest centroid is found by a tournament.  Of two centroids a and b
the nearer one is decided by the side of their bisector that the vector lies on:
``2x(b - a) > b*b - a*a`` means b.  Normals and thresholds of all pairs are
computed once per round, so a vector takes one product for each centroid but the
first, and only the winner's distance is worked out.

Tasks reduce their vectors to one sum per centroid and component.  Only those
totals are shuffled and only the new centroids reach the driver, so a lost
executor repeats a part of one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
COMPONENTS = 64


def usable(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has the given number of components, none null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < F.lit(float("inf")))
    return vectors.filter((F.size(vector) == components) & finite)


def whole(values: np.ndarray) -> np.ndarray:
    """Every component x as floor(1024 * x), in integers that stay exact when squared and summed."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    largest = float(np.abs(scaled).max(initial=0.0))
    if 16 * largest * largest * scaled.shape[-1] < 2.0**63:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)  # Python integers have no limit


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold of every pair: row a, column b tell b from a."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one on a tie, and the squared distance."""
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        side = (vectors * normals[best, rival]).sum(axis=1) - thresholds[best, rival]
        best = np.where(side > 0, rival, best)
    apart = vectors - centroids[best]
    return best, (apart * apart).sum(axis=1)


def _matrix(batch: pa.RecordBatch, components: int) -> np.ndarray:
    return whole(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, components))


def _same_kind(*arrays: np.ndarray) -> list[np.ndarray]:
    """Centroids and vectors in Python integers if either needs them."""
    return [a.astype(object) for a in arrays] if any(a.dtype == object for a in arrays) else list(arrays)


def first_centroids(vectors: DataFrame, k: int, order: Column, vector: str = "embedding") -> np.ndarray:
    """The ``k`` vectors that come first in ``order``; fewer if there are fewer vectors."""
    rows = vectors.select(F.col(vector).alias("vector"), order.alias("place")).orderBy(F.col("place").asc_nulls_last(), "vector").limit(k).collect()
    return whole(np.array([r.vector for r in rows], np.float64).reshape(len(rows), len(rows[0].vector) if rows else 0))


def refine(vectors: DataFrame, centroids: np.ndarray, rounds: int, vector: str = "embedding") -> np.ndarray:
    """Move the centroids ``rounds`` times to the floored mean of the vectors nearest to them."""
    rows = vectors.select(F.col(vector).alias("vector"))
    for _ in range(rounds if len(centroids) else 0):
        current = centroids

        def totals(batches: Iterator[pa.RecordBatch], current: np.ndarray = current) -> Iterator[pa.RecordBatch]:
            k, components = current.shape
            for batch in batches:
                found, own = _same_kind(_matrix(batch, components), current)
                best, _ = nearest(found, own, *bisectors(own))
                for cluster in np.unique(best):
                    members = found[best == cluster]
                    yield pa.record_batch(
                        {
                            "cluster": pa.array(np.full(components, cluster), pa.int32()),
                            "component": pa.array(np.arange(components), pa.int32()),
                            "total": pa.array(members.sum(axis=0).tolist(), pa.int64()),
                            "n": pa.array(np.full(components, len(members)), pa.int64()),
                        }
                    )

        sums = rows.mapInArrow(totals, "cluster int, component int, total long, n long").groupBy("cluster", "component")
        moved = centroids.astype(object)
        for r in sums.agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.sum("n").alias("n")).collect():
            moved[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
        centroids = moved if centroids.dtype == object else moved.astype(np.int64)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, cluster, distance`` of every vector: its nearest centroid and the squared distance.

    Repeated rows are repeated in the result, a null key stays null and a
    table without vectors gives an empty result.  Other columns take no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, own = _same_kind(_matrix(batch, centroids.shape[1]), centroids)
            best, distance = nearest(found, own, *bisectors(own))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(best, pa.int32()), pa.array(distance.tolist(), pa.int64())], [key, "cluster", "distance"])

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    schema = rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return rows.mapInArrow(run, schema)
