"""Cluster embeddings around centroids with exact integer arithmetic on bit planes.

Every vector has 64 components, each an integer. The bits of one place value over all components, a bit
plane, fit one 64-bit word. Two vectors' dot product is the sum, over all pairs of their planes, of the
planes' place values times the number of bits set in both words; that is exact, and so are the squared distances
and centroids made from it, whatever order Spark adds them in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.session import new_workspace

COMPONENTS = 64
# A component x counts as floor(SCALE * x).
SCALE = 1024
# With more bits, sign included, a squared distance would not fit 64 bits.
MAX_PLANES = 28
CENTROIDS = 8
ROUNDS = 10


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes, lowest first, of rows of integers; the last plane holds the signs."""
    packed = [np.packbits((values >> plane & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for plane in range(planes)]
    return np.concatenate(packed, axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The rows of integers behind bit planes."""
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for plane, worth in enumerate(place_values(planes.shape[1])):
        words = np.ascontiguousarray(planes[:, plane : plane + 1]).astype("<u8")
        values += worth * np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").astype(np.int64)
    return values


def place_values(planes: int) -> list[int]:
    return [1 << plane for plane in range(planes - 1)] + [-(1 << (planes - 1))]


def dot_products(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The dot product of each row with ``other``: one row of planes, or as many as ``rows`` has."""
    other = np.atleast_2d(other)
    total = np.zeros(len(rows), np.int64)
    for i, a in enumerate(place_values(rows.shape[1])):
        for j, b in enumerate(place_values(other.shape[1])):
            total += a * b * np.bitwise_count(rows[:, i] & other[:, j]).astype(np.int64)
    return total


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, planes) of the vectors that can be clustered, each with as many planes as its batch needs."""
    for batch in batches:
        lists = batch.column(1)
        full = np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == COMPONENTS)
        lists = lists.take(pa.array(full))
        x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
        sound = np.isfinite(x).all(axis=1)
        scaled = np.floor(x[sound] * SCALE)
        if len(scaled) and np.abs(scaled).max() >= 1 << (MAX_PLANES - 1):
            raise ValueError(f"components must be smaller than {(1 << (MAX_PLANES - 1)) // SCALE} for exact distances")
        values = scaled.astype(np.int64)
        count = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
        planes = to_planes(values, count) if len(values) else np.zeros((0, count), np.uint64)
        bounds = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * count)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(full[sound])), pa.ListArray.from_arrays(bounds, pa.array(planes.view(np.int64).ravel()))],
            names=["vec_id", "planes"],
        )


def _same_width(lists: pa.ListArray) -> np.ndarray:
    """Planes of all rows as one array; rows with fewer planes repeat their signs."""
    widths, words = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint64)
    first = np.concatenate([[0], np.cumsum(widths)])[:-1]
    return words[first[:, None] + np.minimum(np.arange(widths.max()), widths[:, None] - 1)]


def _nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and the squared distance to it."""
    other = to_planes(centroids, int(max(centroids.max(), -1 - centroids.min())).bit_length() + 1)
    own = dot_products(planes, planes)
    distances = np.stack([own + int((c * c).sum()) - 2 * dot_products(planes, p) for c, p in zip(centroids, other)], axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = _nearest(_same_width(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def _summed(centroids: np.ndarray):
    """(cluster, component, total, n) of each task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            planes = _same_width(batch.column(1))
            cluster, _ = _nearest(planes, centroids)
            values = from_planes(planes)
            found = np.unique(cluster)
            sums = np.stack([values[cluster == c].sum(axis=0) for c in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, COMPONENTS).astype(np.int32)), pa.array(np.tile(np.arange(COMPONENTS, dtype=np.int32), len(found))),
                 pa.array(sums.ravel()), pa.array(np.repeat(np.bincount(cluster)[found], COMPONENTS))],
                names=["cluster", "component", "total", "n"],
            )

    return run


def _moved(planes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floored mean of its vectors; one without vectors stays."""
    sums = planes.mapInArrow(_summed(centroids), "cluster int, component int, total long, n long").groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for row in sums.collect():  # At most 64 rows for each centroid.
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(embeddings: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for ``embeddings`` (vec_id, embedding).

    Vectors without exactly 64 components, or with one that is null or not finite, are left out. The first
    centroids are the vectors with the smallest hashes of seed and id. ``distance`` is the squared distance to
    the vector's centroid, ``inertia`` its sum over all vectors. Fewer vectors than centroids make fewer clusters, and
    none make an empty result. Rows that repeat a vec_id count one by one; a NULL vec_id hashes as empty text.
    A component of 131,072 or more is an error, since distances would no longer be exact.
    """
    spark = embeddings.sparkSession
    stage = new_workspace(spark, "clusters")
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors.mapInArrow(_packed, "vec_id long, planes array<long>").write.parquet(f"{stage}/planes")
    planes = spark.read.parquet(f"{stage}/planes")

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = planes.orderBy(draw, "planes").limit(centroids).collect()
    means = np.concatenate([from_planes(np.array([r["planes"]], np.int64).view(np.uint64)) for r in first]) if first else np.zeros((1, COMPONENTS), np.int64)
    for _ in range(rounds if first else 0):
        means = _moved(planes, means)

    planes.mapInArrow(_assigned(means), "vec_id long, cluster int, distance long").write.parquet(f"{stage}/assigned")
    assigned = spark.read.parquet(f"{stage}/assigned")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, mean.tolist())).encode()).hexdigest() for mean in means]
    facts = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)]
    described = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
