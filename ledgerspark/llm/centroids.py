"""Clusters vectors around centroids in whole numbers, with scalar lookup tables.

Every component becomes a small whole number, so that sums and ties are exact
and a run gives the same clusters on any cluster.  The vectors are stored once,
in blocks: for each dimension the values that occur in the block, and a code
for each vector.  In each round a block's squared differences are tabulated for
each dimension, occurring value and centroid; a distance is then a sum of table
entries.  Tasks return sums per cluster and dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.materialize import materialize

#: Vectors in a block, which also bounds its tables.
BLOCK = 4096
#: Larger components count as this one; squared distances then fit 64 bits at up to 128 dimensions.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with ``width`` components, all of them finite numbers."""
    parts = F.col("embedding")
    return vectors.select("vec_id", "embedding").where(
        (F.size(parts) == width) & (F.size(F.array_compact(parts)) == width)
        # NaN is larger than infinity here
        & (F.array_max(parts) < float("inf")) & (F.array_min(parts) > float("-inf")))


def whole_numbers(parts: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(parts.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def blocks(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """The vectors in blocks: ids, codes by dimension, and the values that the codes stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                numbers = whole_numbers(part.column("embedding").flatten().to_numpy().reshape(-1, width), scale)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                codes = np.array([codes for _, codes in found], np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([codes.tobytes()]),
                     pa.array([np.concatenate([values for values, _ in found])]),
                     pa.array([np.array([len(values) for values, _ in found])])], ["ids", "codes", "values", "sizes"])

    return vectors.mapInArrow(run, "ids array<long>, codes binary, values array<long>, sizes array<long>")


def read_block(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes ``[dimension, vector]`` of a block and the occurring values of each dimension."""
    sizes = batch.column("sizes")[row].values.to_numpy()
    codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint16).reshape(len(sizes), -1)
    return codes, np.split(batch.column("values")[row].values.to_numpy(), np.cumsum(sizes)[:-1])


def nearest(codes: np.ndarray, values: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller of equals, and the squared distance to it."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for own, occurring, centre in zip(codes, values, centroids.T, strict=True):
        table = (occurring[:, None] - centre) ** 2
        distances += table[own]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def cluster_sums(stored: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, dimension, total, vectors`` over the vectors nearest to each centroid."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                codes, values = read_block(batch, row)
                cluster, _ = nearest(codes, values, centroids)
                order = np.argsort(cluster, kind="stable")
                held, starts = np.unique(cluster[order], return_index=True)
                numbers = np.array([occurring[own] for own, occurring in zip(codes[:, order], values, strict=True)])
                totals[held] += np.add.reduceat(numbers, starts, axis=1).T
                counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), width)), pa.array(np.tile(np.arange(width), k)), pa.array(totals.ravel()),
             pa.array(np.repeat(counts, width))], ["cluster", "dimension", "total", "vectors"])

    per_task = stored.mapInArrow(run, "cluster long, dimension long, total long, vectors long")
    return (per_task.groupBy("cluster", "dimension")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors")))


def assign(stored: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cluster, distance = nearest(*read_block(batch, row), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
                    ) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector that can be clustered.

    ``vectors`` has ``vec_id`` and ``embedding``; a vector takes part if it has
    ``width`` components, none of them null, NaN or infinite.  A component x
    becomes ``floor(scale * x)``.  The first centroids are the ``k`` vectors
    whose ids, hashed with ``seed``, come first; there are fewer if there are
    fewer vectors.  Each of the ``rounds`` moves every centroid to the mean of
    its vectors, rounded down; one without vectors stays.  ``distance`` is
    squared and ``inertia`` is its sum.  Repeated rows count as often as they
    occur, and no rows give no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, width)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(hashed.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = whole_numbers(np.array([r["embedding"] for r in first], np.float64).reshape(-1, width), scale)
    stored = materialize(blocks(whole, width, scale))
    for _ in range(rounds if first else 0):
        # one row for each centroid and dimension
        for r in cluster_sums(stored, centroids).where("vectors > 0").collect():
            centroids[r["cluster"], r["dimension"]] = int(r["total"]) // r["vectors"]
    assigned = materialize(assign(stored, centroids))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
