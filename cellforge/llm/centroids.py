"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

The nearest centroid comes from a threshold search. Every dimension has a list of the centroids in order of their values. From a
vector's own value the lists are walked outward, always to the closer side, and each centroid met is compared in full. No centroid
still unseen can be nearer than the sum of the squared steps, so the search ends once that sum exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.session import stage_table

BOUND = 1 << 27  # squared distances over 64 dimensions then fit 64 bits
BLOCK = 2048
_FAR = np.int64(1) << 40


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one of a tie, and the squared distance."""
    count, dims = len(centroids), np.arange(centroids.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    found, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    right = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], axis=1) if len(vectors) else np.zeros((0, len(dims)), np.int64)
    left = right - 1
    seen = np.zeros((len(vectors), count), bool)
    open_ = np.arange(len(vectors))
    for _ in range(count):
        mine, low, high = vectors[open_], left[open_], right[open_]
        below = np.where(low >= 0, mine - values[np.maximum(low, 0), dims], _FAR)
        above = np.where(high < count, values[np.minimum(high, count - 1), dims] - mine, _FAR)
        down = below <= above
        met = order[np.where(down, low, high), dims]
        left[open_], right[open_] = low - down, high + ~down
        fresh = np.zeros((len(open_), count), bool)
        np.put_along_axis(fresh, met, True, axis=1)
        fresh &= ~seen[open_]
        seen[open_] |= fresh
        rows, numbers = np.nonzero(fresh)
        exact = np.full(fresh.shape, np.iinfo(np.int64).max)
        exact[rows, numbers] = ((mine[rows] - centroids[numbers]) ** 2).sum(axis=1)
        number = exact.argmin(axis=1)
        best = exact[np.arange(len(open_)), number]
        better = (best < distance[open_]) | ((best == distance[open_]) & (number < found[open_]))
        found[open_[better]], distance[open_[better]] = number[better], best[better]
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        open_ = open_[frontier <= distance[open_]]
        if not len(open_):
            break
    return found, distance


def whole_numbers(batch: pa.RecordBatch, dimensions: int, scale: float) -> tuple[pa.Array, np.ndarray]:
    """Ids and vectors of the rows that can be used, each component as ``floor(scale * x)``."""
    lists = batch.column(1)
    right_size = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
    ids, lists = batch.column(0).filter(right_size), lists.filter(right_size)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    return ids.filter(pa.array(finite)), np.clip(np.floor(values[finite] * scale), -BOUND, BOUND).astype(np.int64)


class Centroids:
    """Clusters of the vectors of a table (id column, list column).

    Used are vectors of exactly ``dimensions`` components, none of them null, NaN or infinite; the others are left out. A component
    x counts as the integer ``floor(scale * x)``, at most 2^27 either way. The first centroids are the ``clusters`` vectors whose
    ids, written after ``seed`` and a colon, have the smallest SHA-256 digests. With fewer vectors there are fewer clusters, with
    none no rows. Repeated rows are vectors of their own.
    """

    def __init__(self, vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: float = 64.0, seed: int = 1,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> None:
        self.rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector"))
        self.dimensions, self.scale = dimensions, scale
        self.centroids = self._first(clusters, seed)
        for _ in range(rounds if len(self.centroids) else 0):
            self._move()

    def _map(self, work: Callable[[Iterator[tuple[pa.Array, np.ndarray]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        dimensions, scale = self.dimensions, self.scale

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return work(whole_numbers(b.slice(k, BLOCK), dimensions, scale) for b in batches for k in range(0, b.num_rows, BLOCK))

        return self.rows.mapInArrow(run, schema)

    def _first(self, clusters: int, seed: int) -> np.ndarray:
        def vectors(blocks):
            for ids, values in blocks:
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "vector": pa.array(list(values), pa.list_(pa.int64()))})

        name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
        first = self._map(vectors, "vec_id bigint, vector array<bigint>").orderBy(F.sha2(name, 256), "vector").limit(clusters).collect()
        return np.array([row["vector"] for row in first], np.int64).reshape(-1, self.dimensions)

    def _move(self) -> None:
        """Put every centroid at the floor of its vectors' mean. Tasks send one sum for each centroid and dimension."""
        centroids = self.centroids

        def sums(blocks):
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, values in blocks:
                found, _ = nearest(values, centroids)
                count += np.bincount(found, minlength=len(centroids))
                np.add.at(total, found, values)
            full = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(full, pa.int32()), "n": pa.array(count[full]), "total": pa.array(list(total[full]), pa.list_(pa.int64()))})

        parts = self._map(sums, "cluster int, n bigint, total array<bigint>").select("cluster", "n", F.posexplode("total").alias("dim", "part"))
        means = parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        moved = centroids.copy()
        for row in means.collect():  # one row for each centroid and dimension
            moved[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
        self.centroids = moved

    def assigned(self) -> DataFrame:
        """Return vec_id, cluster and distance (squared) of every vector that is used."""
        centroids = self.centroids

        def rows(blocks):
            for ids, values in blocks:
                if len(values):
                    found, distance = nearest(values, centroids)
                    yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": pa.array(found, pa.int32()), "distance": pa.array(distance)})

        return self._map(rows, "vec_id bigint, cluster int, distance bigint")


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable embeddings with their cluster, how tight it is, and a digest of its centroid. Sums beyond 64 bits are null."""
    found = Centroids(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    rows = stage_table(found.assigned())
    sums = {row["cluster"]: int(row["total"]) for row in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = [total if total < 1 << 63 else None for total in (*sums.values(), sum(sums.values()))]
    clusters = spark.createDataFrame([
        (k, own, inertia[-1], hashlib.sha256(",".join(map(str, found.centroids[k].tolist())).encode()).hexdigest()) for k, own in zip(sums, inertia)
    ], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
