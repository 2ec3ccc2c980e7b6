"""Cluster vectors around centroids, with zone maps along a space-filling curve.

The vectors are sorted along a Hilbert curve through all of their components
and cut into blocks of neighbours.  Each block keeps the least and greatest
value of every component: its box.  In every round a block first compares the
centroids with its box.  A centroid whose least distance to the box exceeds
another one's greatest distance is nearest to none of the vectors; the others
are compared with each vector.  So the result is that of comparing everything,
and blocks of vectors that lie close together skip most centroids.

All arithmetic is on whole numbers, so neither the number of tasks nor a
repeated task changes the result.  Only sums by cluster reach the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.llm.tables import corpus_table
from thermalert.llm.whole_vectors import as_matrix, inner_products, is_finite_vector, whole_components
from thermalert.session import checkpointed

CLUSTERS, ROUNDS, COMPONENTS = 40, 5, 64
BLOCK = 128
PARTITION_BYTES = 64 << 20
BLOCKS = "vec_ids array<long>, vectors binary, low array<int>, high array<int>"
MEMBERS = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def hilbert_order(cells: np.ndarray) -> np.ndarray:
    """Positions along the Hilbert curve through a grid of four cells a side, as bytes that sort in its order.

    ``cells`` has a row for each point and a column for each dimension.  A
    point's coordinates are turned and mirrored level by level into the frame
    in which the curve enters its part of the grid.
    """
    x = cells.T.astype(np.uint8)
    for i in range(len(x)):
        upper = x[i] >= 2
        swapped = np.where(upper, 0, (x[0] ^ x[i]) & 1)
        x[0] ^= np.where(upper, 1, swapped).astype(np.uint8)
        x[i] ^= swapped.astype(np.uint8)
    x = np.bitwise_xor.accumulate(x, axis=0)
    x ^= x[-1] >> 1
    return np.packbits(np.concatenate([x >> 1, x & 1]).T, axis=1)


def _quartiles(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """The number of vectors, and three cuts for each component that would quarter normally distributed values."""
    parts = [F.get("vector", F.lit(i)) for i in range(length)]
    n, means, spreads = vectors.agg(F.count("*"), F.array(*map(F.avg, parts)), F.array(*map(F.stddev_pop, parts))).first()
    return n, np.array(means) + np.array([[-0.6745], [0.0], [0.6745]]) * np.array(spreads)


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring vectors packed together, with the box around them."""
    for batch in batches:
        vectors = as_matrix(batch["vector"]).astype(np.int32)
        starts = np.arange(0, len(vectors), BLOCK)
        if len(starts):
            ids = pa.ListArray.from_arrays(pa.array(np.append(starts, len(vectors)), pa.int32()), batch["vec_id"])
            packed = pa.array([vectors[i : i + BLOCK].tobytes() for i in starts], pa.binary())
            low, high = (pa.array(list(f.reduceat(vectors, starts)), pa.list_(pa.int32())) for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([ids, packed, low, high], ["vec_ids", "vectors", "low", "high"])


def curve_blocks(vectors: DataFrame, length: int) -> DataFrame:
    """All vectors in blocks along the curve; equal ones may fill many blocks and partitions."""
    n_vectors, cuts = _quartiles(vectors, length)

    @F.pandas_udf("binary")
    def place(own: pd.Series) -> pd.Series:
        cells = (np.stack(own)[None] > cuts[:, None]).sum(axis=0) if len(own) else np.zeros((0, length))
        return pd.Series([key.tobytes() for key in hilbert_order(cells)], dtype=object)

    slots = vectors.sparkSession.sparkContext.defaultParallelism
    n = max(slots, n_vectors * length * 4 // PARTITION_BYTES)
    order = ["place", F.xxhash64("vec_id")]
    placed = vectors.select("vec_id", "vector", place("vector").alias("place"))
    sorted_rows = placed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return checkpointed(sorted_rows.select("vec_id", "vector").mapInArrow(to_blocks, BLOCKS))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box."""
    least = np.maximum(0, np.maximum(low - centroids, centroids - high))
    greatest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((least**2).sum(axis=1) <= (greatest**2).sum(axis=1).min())


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block its nearest centroid, the first of equal ones, and the squared distance."""
    near = candidates(low, high, centroids)
    own = centroids[near]
    distances = (vectors**2).sum(axis=1)[:, None] - 2 * inner_products(vectors, own) + (own**2).sum(axis=1)
    first = distances.argmin(axis=1)
    return near[first], distances[np.arange(len(vectors)), first]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of every block of a batch."""
    lows, highs = as_matrix(batch["low"]), as_matrix(batch["high"])
    for ids, packed, low, high in zip(batch["vec_ids"], batch["vectors"], lows, highs, strict=True):
        vectors = np.frombuffer(packed.as_py(), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
        yield ids.values, vectors, *nearest(vectors, low, high, centroids)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the vectors and distances of each cluster within a task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, inertia, total = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, vectors, cluster, distance in _assigned(batch, centroids):
                np.add.at(count, cluster, 1)
                np.add.at(inertia, cluster, distance)
                np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "n": count[used], "inertia": inertia[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))}
        )

    return add_up


def _cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, inertia and componentwise sums of every cluster that has members."""
    parts = blocks.mapInArrow(_sums(centroids), "cluster int, n long, inertia long, total array<long>")
    total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(centroids.shape[1])])
    return {r[0]: tuple(r[1:]) for r in parts.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), total).collect()}


def cluster_vectors(
    embeddings: DataFrame, start_order: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = COMPONENTS
) -> DataFrame:
    """Each usable vector's cluster and squared distance after some rounds of moving centroids to their members' mean.

    ``embeddings`` has ``vec_id`` and ``embedding``; more columns are ignored.
    The ``clusters`` vectors that come first by ``start_order`` are the first
    centroids; with fewer vectors there are fewer clusters.  Vectors with
    another ``length``, or that are null or hold null or non-finite components, are
    left out.  Repeated rows count each, and rows without ``vec_id`` take part.
    """
    usable = embeddings.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") == length))
    vectors = usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("vector"))
    first = vectors.orderBy(start_order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return embeddings.sparkSession.createDataFrame([], MEMBERS)
    centroids = np.array([r.vector for r in first], np.int64)
    blocks = curve_blocks(vectors, length)
    for _ in range(rounds):
        for cluster, (n, _, total) in _cluster_sums(blocks, centroids).items():
            centroids[cluster] = np.array(total) // n
    return _members(blocks, centroids)


def _members(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    sums = _cluster_sums(blocks, centroids)
    inertia = np.array([sums[i][1] if i in sums else 0 for i in range(len(centroids))], np.int64)
    whole, spark = int(inertia.sum()), blocks.sparkSession

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": distance, "cluster_inertia": inertia[cluster]}
                )

    members = blocks.mapInArrow(assign, "vec_id long, cluster int, distance long, cluster_inertia long")
    digests = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    digests = digests.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    # As many rows as there are clusters.
    joined = members.join(F.broadcast(digests), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, started from the vectors whose hashed ids come first."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(corpus_table(spark, base_dir, "embeddings"), order)
