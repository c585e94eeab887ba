"""Clusters of vectors against a plain k-means in whole numbers."""

import hashlib
from math import floor, isfinite

import numpy as np

from lakeshore.llm.vector_clusters import clusters, embedding_clusters, nearest, transform


def brute_force(rows, k=40, rounds=5, size=64, seed="2"):
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    return sorted((i, n, d) for (i, _), (d, n) in zip(kept, assigned())), centroids


def test_search_finds_the_nearest_and_the_first_of_ties():
    draw = np.random.default_rng(1)
    for spread in (2, 400, 1 << 24):
        vectors, centroids = (draw.integers(-spread, spread, (n, 64)) for n in (200, 30))
        centroids[9] = centroids[4]
        far = ((vectors[:, None] - centroids) ** 2).sum(2)
        number, distance = nearest(transform(vectors), transform(centroids))
        assert (number == far.argmin(1)).all() and (distance == far.min(1)).all()
        assert (transform(transform(vectors)) == vectors * 64).all()


def test_matches_plain_clustering_on_odd_rows(spark):
    draw = np.random.default_rng(4)
    centers = draw.normal(size=(6, 8))
    rows = [(k, [float(x) for x in centers[k % 6] + draw.normal(size=8) * 0.2]) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(60)] + [(7, rows[7][1]), (500, [0.0] * 8)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] * 8), (904, [float("nan")] * 8), (905, [float("-inf")] * 8)]
    schema = "vec_id long, embedding array<double>, cluster string, vector string"
    df = spark.createDataFrame([(*r, "x", None) for r in rows + odd], schema)
    for k in (5, 1000):
        found, centroids = clusters(df, k=k, size=8)
        want, means = brute_force(rows + odd, k=k, size=8)
        assert sorted(map(tuple, found.collect())) == want and centroids.tolist() == means
    found, centroids = clusters(df.where("vec_id >= 900"), size=8)
    assert found.collect() == [] and len(centroids) == 0


def test_embeddings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        want, centroids = brute_force(rows)
        out = embedding_clusters(spark, folder).collect()
        assert sorted((r.vec_id, r.cluster, r.distance) for r in out) == want
        for r in out:
            assert r.inertia == sum(d for *_, d in want) and r.cluster_inertia == sum(d for _, n, d in want if n == r.cluster)
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
