"""Clusters of whole-number vectors around k centroids, with an exact nearest-centroid search.

The search is the equal-average equal-variance one.  Centroids are sorted by
the sum of their components.  A vector looks outward from its own sum, to both
sides.  For d dimensions, squared distance times d is at least the squared
difference of the sums, so a side ends as soon as that alone is too much.  It
is also at least that plus the squared difference of the spreads, which rejects
most of the centroids left.  Only for the others is the distance worked out, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.llm.staging import staged
from lendwise.llm.topk import scaled_vector
from lendwise.sources.tables import read_table

#: Share by which a bound may be off, as spreads are square roots.
_SLACK = 1e-9


@dataclass
class Clusters:
    """``vectors`` has vec_id, cluster and distance; ``centroids`` has cluster, centroid, size and inertia."""

    vectors: DataFrame
    centroids: DataFrame


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Square root of d times the squared components' sum, less the squared sum."""
    squares = vectors.shape[1] * (vectors * vectors).sum(axis=1) - sums * sums
    return np.sqrt(squares.astype(float))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, each vector's nearest centroid; ties go to the smaller number."""
    dims = vectors.shape[1]
    sums = vectors.sum(axis=1)
    spreads = _spread(vectors, sums)
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    ranked = centroids[order]
    ranked_sums = ranked.sum(axis=1)
    ranked_spreads = _spread(ranked, ranked_sums)

    place = np.searchsorted(ranked_sums, sums)
    cluster, best = np.full(len(vectors), -1), np.zeros(len(vectors), vectors.dtype)
    sides = [[1, place, np.arange(len(vectors))], [-1, place - 1, np.arange(len(vectors))]]
    while any(len(rows) for _, _, rows in sides):
        for side in sides:
            step, at, rows = side
            rows = rows[(at[rows] >= 0) & (at[rows] < len(ranked))]
            gap = sums[rows] - ranked_sums[at[rows]]
            unmet = cluster[rows] < 0
            close = unmet | (gap * gap <= dims * best[rows])
            rows, gap, unmet = rows[close], gap[close], unmet[close]
            side[1], side[2] = at + step, rows

            bound = gap.astype(float) ** 2 + (spreads[rows] - ranked_spreads[at[rows]]) ** 2
            size = spreads[rows] ** 2 + ranked_spreads[at[rows]] ** 2 + 1
            tried = rows[unmet | (bound <= dims * best[rows].astype(float) + _SLACK * size)]
            apart = vectors[tried] - ranked[at[tried]]
            distance, number = (apart * apart).sum(axis=1), order[at[tried]]
            nearer = (cluster[tried] < 0) | (distance < best[tried])
            nearer |= (distance == best[tried]) & (number < cluster[tried])
            cluster[tried[nearer]], best[tried[nearer]] = number[nearer], distance[nearer]
    return cluster, best


def _whole_numbers(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in a type that no step of the search can overflow."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids))
    kind = np.int64 if (2 * vectors.shape[1] * largest) ** 2 < 2**62 else object
    return vectors.astype(kind), centroids.astype(kind)


def _found(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors, whole = _whole_numbers(vectors, centroids)
            yield batch, vectors, *nearest(vectors, whole)


def _summed(centroids: np.ndarray):
    """Per batch and cluster: the number of its vectors and their components' sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, cluster, _ in _found(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            numbers, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
            sums = [[str(x) for x in row] for row in np.add.reduceat(vectors[order], starts, axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(sizes), pa.array(sums)], ["cluster", "size", "sums"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _found(batches, centroids):
            columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance.tolist(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by its vectors' mean, rounded down; one without vectors stays."""
    parts = vectors.mapInArrow(_summed(centroids), "cluster long, size long, sums array<string>")
    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*totals).alias("sums")).collect():
        moved[row["cluster"]] = [int(total) // row["size"] for total in row["sums"]]
    return moved


def clusters(vectors: DataFrame, first: Column, k: int = 40, rounds: int = 5) -> Clusters:
    """Group vectors by their nearest of ``k`` centroids after ``rounds`` rounds of moving them.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; all
    must have the same length.  The k rows with the smallest values of
    ``first`` are the first centroids, numbered from 0 in that order; ties go by
    vec_id and vector.  Each round assigns every vector and replaces every
    centroid by its vectors' mean, rounded down.  The vectors are then assigned
    once more.

    Rows without a vector take no part; repeated rows count each time.  With
    fewer than k rows, each is a centroid; with none, both results are empty.
    A squared distance beyond a long is an error.  Only centroids and their
    sums, k vectors each, reach the driver.
    """
    kept = staged(vectors.where("vector IS NOT NULL").select("vec_id", "vector", first.alias("first")), "vectors")
    start = [row["vector"] for row in kept.orderBy("first", "vec_id", "vector").limit(k).collect()]
    centroids = np.array(start or np.zeros((0, 1)), np.int64)
    rows = kept.select("vec_id", "vector")
    for _ in range(rounds if start else 0):
        centroids = _means(rows, centroids)
    found = staged(rows.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    sizes = found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    moved = vectors.sparkSession.createDataFrame(
        [(i, row) for i, row in enumerate(centroids.tolist())], "cluster int, centroid array<long>"
    )
    summary = moved.join(sizes, "cluster", "left").na.fill(0, ["size", "inertia"])
    return Clusters(found, summary)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 finite components with its cluster, and how tight the clusters are."""
    vectors = read_table(spark, folder, "embeddings").where(F.size("embedding") == 64)
    vectors = vectors.select("vec_id", scaled_vector(F.col("embedding")).alias("vector"))
    found = clusters(vectors, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    centroids = found.centroids.select(
        "cluster",
        F.sum("inertia").over(Window.partitionBy()).alias("total"),
        F.col("inertia").alias("cluster_inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    described = found.vectors.join(F.broadcast(centroids), "cluster").withColumnRenamed("total", "inertia")
    return described.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
