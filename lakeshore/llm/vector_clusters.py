"""k-means over vectors of integers, with a nearest-centroid search that stops early.

Vectors and centroids pass through the Walsh-Hadamard transform, which keeps distances (up
to a constant factor) in whole numbers. Its coefficients are compared from coarse to fine:
the squared differences add up to the distance and only grow, so a centroid that is already
further away than another one in full is out. What is left after the last coefficient has
its exact distance. Sums of a cluster's coefficients are turned back into sums of its
vectors, so every centroid is exact too and results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import packed, saved, small_batches

# Components within this bound keep every squared distance in a 64-bit integer.
LARGEST = 1 << 24


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, from coarse to fine; rows hold a power of two of integers.

    The first 2**k coefficients describe a row by 2**k averages over neighbouring components.
    In this order the transform undoes itself: applied twice, it gives the row times its length.
    """
    n, size = vectors.shape
    steps = int(log2(size))
    out = vectors.reshape(n, *[2] * steps)
    for axis in range(1, steps + 1):
        one, two = np.take(out, 0, axis), np.take(out, 1, axis)
        out = np.stack([one + two, one - two], axis)
    return out.transpose(0, *range(steps, 0, -1)).reshape(n, size)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) for each row; ties go to the smaller number.

    Both arguments are coefficients.
    """
    size = vectors.shape[1]
    edge = max(1, size // 8)
    far = np.zeros((len(vectors), len(centroids)), np.int64)
    for k in range(edge):
        far += (vectors[:, k, None] - centroids[:, k]) ** 2
    # The full distance to one likely centroid is the mark that all others must not exceed.
    limit = ((vectors - centroids[far.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(far <= limit[:, None])
    total = far[row, number]
    while edge < size:
        part = slice(edge, edge * 2)
        total = total + ((vectors[row, part] - centroids[number, part]) ** 2).sum(1)
        left = total <= limit[row]
        row, number, total = row[left], number[left], total[left]
        edge *= 2
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    np.minimum.at(best, row, total)
    first = total == best[row]
    row, number = row[first], number[first]
    chosen = np.full(len(vectors), len(centroids), np.int64)
    np.minimum.at(chosen, row, number)
    return chosen, best // size


def _coefficients(batch: pa.RecordBatch) -> np.ndarray:
    """The coefficients that a batch of packed rows holds."""
    values = b"".join(batch.column("coefficients").to_pylist())
    return np.frombuffer(values, np.int32).reshape(batch.num_rows, -1).astype(np.int64)


def integer_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, coefficients) of the vectors with ``size`` finite components, as floor(scale * x)."""
    vector = F.col(vector_col).cast("array<double>")
    good = (F.size(vector) == size) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(good, vector).alias("vector")).where("vector is not null")

    def turn(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), packed(list(transform(whole).astype(np.int32)))], ["vec_id", "coefficients"]
            )

    return rows.mapInArrow(turn, "vec_id long, coefficients binary")


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each is the floor of the mean of the vectors nearest to it."""
    size = centroids.shape[1]
    compared = transform(centroids)

    def add(batches):
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _coefficients(batch)
            number, _ = nearest(vectors, compared)
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(vectors[order], first)
                counts += np.bincount(number, minlength=len(counts))
        place = np.arange(centroids.size)
        columns = [place // size, place % size, sums.ravel(), np.repeat(counts, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "n"])

    parts = rows.mapInArrow(add, "cluster long, place long, total long, n long")
    told = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    told = told.sort_values(["cluster", "place"])
    sums = transform(told["total"].to_numpy(np.int64).reshape(centroids.shape)) // size
    counts = told["n"].to_numpy(np.int64).reshape(centroids.shape)
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def clusters(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: str = "2",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``k`` centroids.

    Returns a table (vec_id, cluster, distance) and the centroids as rows of integers.
    Vectors must hold ``size`` components (a power of two); others, and those with null or
    non-finite components, are left out. Components count as floor(scale * x), those beyond
    16,777,216 either way as that limit. The first centroids are the vectors whose
    ``seed``:id has the smallest SHA-256, or all if there are fewer than ``k``. Each round
    moves every centroid to the floor of its vectors' mean; one without vectors stays.
    ``distance`` is squared. Repeated rows all count; an empty table gives no centroid and no row.
    """
    small_batches(vectors.sparkSession)
    rows = saved(integer_vectors(vectors, size, scale, id_col, vector_col), "vector-clusters")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "coefficients").limit(k).select("coefficients").toArrow()
    start = np.frombuffer(b"".join(first.column(0).to_pylist()), np.int32).reshape(-1, size)
    centroids = transform(start.astype(np.int64)) // size
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(rows, centroids)
    compared = transform(centroids)

    def assign(batches):
        for batch in batches:
            number, distance = nearest(_coefficients(batch), compared)
            columns = [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole table of embeddings, with the inertia of each and of all, and a digest of its centroid."""
    found, centroids = clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = saved(found, "vector-clusters")
    # One row for each centroid, so this side is small however many vectors there are.
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    whole = sum(inertia.values())
    told = [
        (number, inertia.get(number, 0), whole, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for number, row in enumerate(centroids.tolist())
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    about = F.broadcast(spark.createDataFrame(told, schema))
    return found.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
