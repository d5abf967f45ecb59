"""Clusters of vectors around centroids, in whole numbers and with lookup tables.

Components are scaled and rounded down to integers, so that sums and distances
are exact and results don't depend on how the data is split. Vectors are stored
in blocks, each with a list of the integers that occur in each dimension. Per
round, a table gives the squared difference between each of these and each
centroid; a distance is then a sum of looked-up values.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek import config

#: Vectors of a block. Its lookup tables have at most as many rows as the block has components.
BLOCK_ROWS = 16_384
#: Vectors with a larger integer component are left out, so that sums of squares fit 64 bits.
LARGEST = 1 << 20


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and components (integers) of the vectors that can be clustered."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = ((F.size("embedding") == dimensions)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), parts.alias("components"))


def in_blocks(numbers: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: ids, the occurring (dimension, value) entries, and each component's entry."""
    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        parts = table["components"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        entries, codes = np.unique(parts + LARGEST + np.arange(dimensions) * 2 * LARGEST, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([part.tobytes()], pa.binary()) for part in (
                table["vec_id"].to_numpy(), entries, codes.astype(np.int32))], ["ids", "entries", "codes"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                waiting.append(batch.slice(at, BLOCK_ROWS))
                rows += waiting[-1].num_rows
                if rows >= BLOCK_ROWS:
                    yield block(waiting)
                    waiting, rows = [], 0
        if rows:
            yield block(waiting)

    return numbers.mapInArrow(gather, "ids binary, entries binary, codes binary")


def nearest(entries: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and its squared distance."""
    dimension, value = np.divmod(entries, 2 * LARGEST)
    table = (value[:, None] - LARGEST - centroids.T[dimension]) ** 2
    distances = np.zeros((len(codes), len(centroids)), np.int64)
    for column in codes.T:
        distances += table[column]
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(codes)), cluster]


def visit(blocks: DataFrame, centroids: np.ndarray, report, schema: str) -> DataFrame:
    """Assign each block's vectors and return what ``report`` makes of them."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, entries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["entries"], np.int64)
                codes = np.frombuffer(row["codes"], np.int32).reshape(len(ids), -1)
                columns = report(ids, entries, codes, *nearest(entries, codes, centroids))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return blocks.mapInArrow(assign, schema)


def totals(ids, entries, codes, cluster, distance) -> dict[str, np.ndarray]:
    """Per cluster and dimension of a block: the sum of components and the number of vectors."""
    values, found = entries % (2 * LARGEST) - LARGEST, np.unique(cluster)
    sums = np.stack([values[codes[cluster == c]].sum(0) for c in found])
    return {"cluster": np.repeat(found, codes.shape[1]), "dimension": np.tile(np.arange(codes.shape[1]), len(found)),
            "total": sums.ravel(), "n": np.repeat(np.bincount(cluster)[found], codes.shape[1])}


def members(ids, entries, codes, cluster, distance) -> dict[str, np.ndarray]:
    return {"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign vectors to ``clusters`` centroids after ``rounds`` rounds of moving these to their vectors' mean.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Rows
    take part if they have an id and ``dimensions`` finite components; others
    get no row, nor do vectors with a component of LARGEST / scale or more.
    Repeated rows each count. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``, and with fewer vectors than clusters
    there are fewer centroids. Means are rounded down; a centroid without
    vectors stays. Returns vec_id, cluster, distance (squared, in units of
    1 / scale), and centroid (the cluster's components).
    """
    config.pickle_by_value(sys.modules[__name__])
    numbers = whole_numbers(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.orderBy(order, "components").limit(clusters).collect()
    if not first:
        return numbers.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                              F.col("components").alias("centroid"))
    centroids = np.array([row.components for row in first], np.int64)
    blocks = config.cut_lineage(in_blocks(numbers, dimensions), "blocks")
    for _ in range(rounds):
        moved = visit(blocks, centroids, totals, "cluster long, dimension long, total long, n long")
        for row in moved.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            centroids[row.cluster, row.dimension] = row.total // row.n
    assigned = visit(blocks, centroids, members, "vec_id long, cluster int, distance long")
    places = vectors.sparkSession.createDataFrame(
        [(k, c) for k, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return assigned.join(F.broadcast(places), "cluster").select("vec_id", "cluster", "distance", "centroid")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the summed distances of its cluster and of all."""
    found = config.cut_lineage(cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "assigned")
    per_cluster = found.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"),
        F.first(F.sha2(F.array_join("centroid", ","), 256)).alias("centroid_sha256"))
    # One row per cluster, whatever the size of the table.
    everything = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    return found.join(F.broadcast(per_cluster.withColumn("inertia", everything)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
