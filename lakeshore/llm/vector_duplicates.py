"""Near-duplicate vectors by counting collisions on many random lines.

Close vectors stay close on every line. Each vector is projected on a set of counting lines, and two
vectors collide on a line if one lies in the window around the other. Pairs that collide
on enough lines are verified by their cosine; window and count follow from the cosine and
the recall asked for.

Collisions are counted within buckets, not over the whole table. A bucket takes the vectors of the same
cells on several further lines. Vectors are dealt several times, by other lines each time, so that
close ones meet at least once with the recall asked for. A pair counts only in the first bucket
that its vectors share. Crowded buckets are split into blocks, and each pair of blocks has a task of its own.
"""

from __future__ import annotations

from math import ceil, comb, log, pi
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import mix, packed, saved, small_batches
from lakeshore.llm.similarity_join import linked_groups

COUNTING_LINES = 16
# Half the window around a vector on a counting line and the width of a bucket's cells, as multiples
# of the typical distance that two vectors at the limit have on a line.
WINDOW, CELL = 2.0, 8.0
# Unrelated vectors share about this part of the cells of a line.
CHANCE = 0.57


def lines(dimension: int, count: int, seed: int) -> np.ndarray:
    """Fixed random directions of length 1, one per column."""
    drawn = np.random.default_rng(seed).normal(size=(dimension, count))
    return drawn / np.linalg.norm(drawn, axis=0)


def spread(dimension: int, cosine: float) -> float:
    """Standard deviation of the distance on a random line between vectors at the cosine."""
    return (2 * (1 - cosine) / dimension) ** 0.5


def least_collisions(recall: float) -> int:
    """On how many of the counting lines vectors at the limit collide with at least this probability."""
    hit = 2 * NormalDist().cdf(WINDOW) - 1
    total = 0.0
    for count in range(COUNTING_LINES, 0, -1):
        total += comb(COUNTING_LINES, count) * hit**count * (1 - hit) ** (COUNTING_LINES - count)
        if total >= recall:
            return count
    return 0


class Deal(NamedTuple):
    """How often vectors are dealt, by how many lines each time, and into how many buckets."""

    times: int
    lines: int
    buckets: int


def deal_for(count: int, slab: int, recall: float) -> Deal:
    """Buckets of about a quarter of ``slab`` vectors; one for all if they fit in."""
    if count <= slab:
        return Deal(1, 0, 1)
    buckets = ceil(4 * count / slab)
    cells = ceil(log(buckets) / -log(CHANCE))
    meet = (1 - (2 / pi) ** 0.5 / CELL) ** cells
    return Deal(ceil(log(1 - recall) / log(1 - meet)), cells, buckets)


def collision_links(
    node: np.ndarray, weight: np.ndarray, vectors: np.ndarray, places: np.ndarray, buckets: np.ndarray, own: int,
    cosine: float, width: float, least: int, strip: int = 256,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, number of links, one node of its group) of the linked vectors of two blocks.

    The first ``own`` rows are one block and the others the second; without others, the block
    is compared with itself. ``places`` are the vectors' places on the counting lines, ``buckets``
    their buckets in earlier deals: pairs that share one of those were counted there.
    """
    if len(node) and (buckets == buckets[:1]).all(0).any():
        return node[:0], weight[:0], node[:0]
    other = own if own < len(node) else 0
    links, group = np.zeros(len(node)), np.arange(len(node))
    kind = np.min_scalar_type(len(node))
    windows = []
    for line in places.T:
        order = np.argsort(line[other:], kind="stable")
        rank = np.empty(len(order), kind)
        rank[order] = np.arange(len(order))
        low, high = (np.searchsorted(line[other:][order], line[:own] + side, how) for side, how in ((-width, "left"), (width, "right")))
        windows.append((rank, low.astype(kind)[:, None], (high - low).astype(kind)[:, None]))
    for at in range(0, own, strip):
        part = slice(at, min(own, at + strip))
        count = np.zeros((part.stop - at, len(node) - other), np.uint8)
        for rank, low, size in windows:
            # Ranks below the window wrap around and exceed its size.
            count += rank - low[part] < size[part]
        linked = count >= least
        if not other:
            linked[np.arange(part.stop - at), np.arange(at, part.stop)] = False
        near = np.flatnonzero(linked.any(0))
        linked[:, near] &= vectors[part] @ vectors[other + near].T >= cosine
        mine, theirs = np.nonzero(linked)
        for earlier in buckets.T:
            met = earlier[at + mine] == earlier[other + theirs]
            linked[mine[met], theirs[met]] = False
            mine, theirs = mine[~met], theirs[~met]
        links[part] += np.bincount(mine, weight[other + theirs], part.stop - at)
        if other:
            links[other:] += np.bincount(theirs, weight[at + mine], len(node) - other)
        for k in np.unique(mine):
            groups = np.append(group[other:][linked[k]], group[at + k])
            if groups.min() < groups.max():
                group[np.isin(group, groups)] = groups.min()
    keep = np.flatnonzero(links)
    return node[keep], links[keep].astype(np.int64), node[group[keep]]


def _links(nodes: DataFrame, count: int, dimension: int, cosine: float, recall: float, slab: int) -> DataFrame:
    """(node, links, hub) for every pair of blocks in which a vector of this dimension has links."""
    # Half of the misses allowed may come from dealing and half from counting.
    share = (1 + recall) / 2
    deal, least, step = deal_for(count, slab, share), least_collisions(share), spread(dimension, cosine)

    def dealt(batches):
        counting, dealing = lines(dimension, COUNTING_LINES, 7), lines(dimension, deal.times * deal.lines, 8)
        draw = np.random.default_rng(9)
        shift = draw.random(deal.times * deal.lines)
        factor = draw.integers(1, 1 << 62, deal.lines, dtype=np.int64) | 1
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(-1, dimension)
            cells = np.floor(vectors @ dealing / (CELL * step) + shift).astype(np.int64).reshape(len(vectors), deal.times, deal.lines)
            buckets = (mix((cells * factor).sum(2).view(np.uint64)) % np.uint64(deal.buckets)).astype(np.int64)
            places = packed(list((vectors @ counting).astype(np.float32)))
            for time in range(deal.times):
                columns = [pa.array(np.full(len(vectors), time, np.int32)), pa.array(buckets[:, time]), packed(list(buckets[:, :time])), places]
                columns += [batch.column(name) for name in ("node", "weight", "vector")]
                yield pa.RecordBatch.from_arrays(columns, ["time", "bucket", "earlier", "places", "node", "weight", "vector"])

    def compare(key, rows):
        first, second = key[2].as_py(), key[3].as_py()
        rows = rows.sort_by("block")
        own = int((rows.column("block").to_numpy() == first).sum())
        if first < second and own in (0, rows.num_rows):
            rows = rows.slice(0, 0)
        vectors, places, earlier = (
            np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(rows.num_rows, size)
            for name, kind, size in (("vector", np.float64, dimension), ("places", np.float32, COUNTING_LINES), ("earlier", np.int64, key[0].as_py()))
        )
        ids = (rows.column(name).to_numpy() for name in ("node", "weight"))
        found = collision_links(*ids, vectors, places, earlier, min(own, rows.num_rows), cosine, WINDOW * step, least)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["node", "links", "hub"])

    schema = "time int, bucket long, earlier binary, places binary, node long, weight long, vector binary"
    rows = nodes.select("node", "weight", "vector").mapInArrow(dealt, schema)
    crowded = rows.groupBy("time", "bucket").count().where(F.col("count") > slab)
    blocks = F.coalesce(F.ceil(F.col("count") / (0.75 * slab)), F.lit(1)).cast("int")
    rows = rows.join(crowded, ["time", "bucket"], "left").withColumn("blocks", blocks).withColumn("block", F.expr("cast(pmod(node, blocks) as int)"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"first": F.least("block", "with"), "second": F.greatest("block", "with")}).drop("count", "blocks", "with")
    return rows.groupBy("time", "bucket", "first", "second").applyInArrow(compare, "node long, links long, hub long")


def vector_groups(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    slab: int = 4000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine reaches ``cosine``.

    Returns (vec_id, n_links, component_id, kept): how many other vectors are linked, the
    smallest id reachable by links, and whether the vector is that one. Links at the very
    limit are found with at least about ``recall``, closer ones nearly always, and none below
    it. ``slab`` is the number of vectors compared with as many others at a time, at most.
    Vectors that are null, zero or hold null or non-finite components link with nothing, as do
    vectors of another length. Equal vectors are compared once; repeated rows all count.
    """
    small_batches(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    good = F.size(vector) > 0
    good &= ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(good, vector).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")
    )

    def scaled(batches):
        for batch in batches:
            units = []
            for values in batch.column("vector").to_pylist():
                values = np.array(values) / np.abs(values).max()
                units.append(values / np.linalg.norm(values))
            columns = [batch.column("node"), batch.column("id"), batch.column("weight"), pa.array([len(u) for u in units], pa.int32()), packed(units)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "id", "weight", "dimension", "vector"])

    schema = "node long, id long, weight long, dimension int, vector binary"
    nodes = saved(nodes.select("node", "id", "weight", "vector").mapInArrow(scaled, schema), "vector-groups")

    sizes = nodes.groupBy("dimension").count().collect()
    parts = [_links(nodes.where(F.col("dimension") == r.dimension), r["count"], r.dimension, cosine, recall, slab) for r in sizes]
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = saved(found, "vector-groups")

    labels = linked_groups(found.where("node != hub").selectExpr("node a", "hub b"))
    told = nodes.select("node", "id", "weight").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    told = told.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    told = told.join(told.groupBy("label").agg(F.min("id").alias("component_id")), "label")
    told = told.select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(told, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole table of embeddings."""
    return vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
