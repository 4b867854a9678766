"""Centroid clustering of vectors on a grid of whole numbers, with exact arithmetic.

Components become whole numbers, and few different ones occur in a dimension.  Each round
therefore tabulates the squared difference of every occurring number to every centroid,
dimension by dimension, and a distance is a sum of table entries.  Sums are whole numbers,
so the clusters don't depend on the order or the partitioning of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.texts import read_corpus
from lendscope.sources.tables import store_table

#: Steps of the grid in one unit.
GRID_STEPS = 256
#: Grid numbers stay below this, so that a squared distance fits a 64-bit integer.
GRID_END = 1 << 27


def on_grid(vector: Column, steps: int = GRID_STEPS) -> Column:
    """Each component rounded down to the grid; for vectors that pass ``fits_grid``."""
    return F.transform(vector, lambda x: F.floor(steps * x.cast("double")).cast("int"))


def fits_grid(vector: Column, dimensions: int, steps: int = GRID_STEPS) -> Column:
    """Whether a vector has so many components, none of them NULL, non-finite or too large."""
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < GRID_END / steps))


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equals, and its squared distance."""
    total = np.zeros((len(rows), len(centroids)), dtype=np.int64)
    for numbers, centres in zip(rows.T, centroids.T, strict=True):
        occurring, place = np.unique(numbers, return_inverse=True)
        table = (occurring[:, None] - centres) ** 2
        total += table[place]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(rows)), cluster]


def _matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def cluster_sums(grid: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and componentwise sum of each non-empty cluster: one row per task and cluster,
    added up by Spark."""
    shared = grid.sparkSession.sparkContext.broadcast(centroids)
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dimensions), dtype=np.int64)
        for batch in batches:
            rows = _matrix(batch.column("point"), dimensions)
            cluster = nearest_centroids(rows, shared.value)[0]
            for c in np.unique(cluster):
                members = rows[cluster == c]
                sizes[c] += len(members)
                sums[c] += members.sum(axis=0)
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": held.astype(np.int32), "size": sizes[held], "sums": list(sums[held])})

    parts = grid.select("point").mapInArrow(add, "cluster int, size long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(dimensions)]
    found = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*totals).alias("sums"))
    return {r["cluster"]: (r["size"], [int(x) for x in r["sums"]]) for r in found.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of each vector.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors that are NULL,
    have another length, or hold a NULL, non-finite or huge component (2^19 or more) take no
    part.  The first centroids are the vectors whose seeded ids have the smallest hashes; with
    fewer vectors, all of them.  Each of ``rounds`` rounds moves every non-empty centroid to the
    mean of its vectors, rounded down; ties go to the smaller cluster number.  Repeated ids
    are rows of their own.  An inertia beyond a 64-bit integer is NULL.
    """
    spark = vectors.sparkSession
    kept = vectors.where(fits_grid(F.col("embedding"), dimensions)).select("vec_id", on_grid(F.col("embedding")).alias("point"))
    grid = store_table(spark, kept, "grid_vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = grid.orderBy(draw, "point").select("point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        for cluster, (size, sums) in cluster_sums(grid, centroids).items():
            centroids[cluster] = [total // size for total in sums]

    shared = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("cluster int, distance long")
    def assign(points: pa.Array) -> pa.Array:
        cluster, distance = nearest_centroids(_matrix(points, dimensions), shared.value)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    assigned = store_table(spark, grid.select("vec_id", assign("point").alias("near")).select("vec_id", "near.*"), "vector_clusters")
    # One row per centroid.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    fitting = lambda total: int(total) if total < 1 << 63 else None
    total = fitting(sum(inertia.values()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, fitting(own), total, digests[c]) for c, own in inertia.items()]
    report = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_centroid_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """40 clusters of the corpus vectors."""
    return cluster_vectors(read_corpus(spark, sf_dir, "embeddings"))
