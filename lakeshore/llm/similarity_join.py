"""Exact Jaccard join of documents over their word shingles.

The Jaccard distance is a metric, so pivots can split the documents into Voronoi regions
that are joined apart from each other. Unrelated texts are all at distance 1 from one
another, which makes documents useless as pivots: everything would lie on every border.
The pivots here are sets of one shingle. A text's nearest pivots are its own shingles;
ties go to the first in one global order, in which widespread shingles come last. By the
triangle inequality, two texts within the distance limit lack few of each other's shingles,
so a text that is copied to a short window of its first pivots meets every partner in at
least one region.

Inside the regions the join recurses. First every text meets the most central text
of its regions, the one whose shingles most others share: the original among its edited
copies. This settles groups of near copies in linear time. Only texts of one region that
are still in different groups meet in pairs. Where a region has many of these, its texts
are dealt out again with such crowded pivots last in the order, as long as that helps.

The first pivot that two texts share also bounds their distance from below: all pivots
before it are missing in the other text. A pair is only formed where these leave room for
the similarity, so texts that share nothing but widespread phrases hardly ever meet. Every
link is verified on whole texts.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore.llm.blocks import (
    WordHasher,
    hash_filter,
    in_sample,
    may_hold,
    saved,
    shingle_sets,
    texts_of,
)
from lakeshore.operators.graph import connected_components


# Dealing a text out again moves its whole window, some hundreds of pivots. That pays only where
# a region has more partners than this for it.
CROWD = 500
SAMPLE = 12_000


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall in each of equal ranges, of which there is one for every two to four hashes.

    The number of ranges is a power of two, so neighbours can be added up to compare sets of unlike sizes.
    """
    bits = max(6, (len(shingles) // 4).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int16)


def may_be_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets with these cell counts can reach the similarity: a cell shares at most its smaller count."""
    width = min(len(x), len(y))
    shared = np.minimum(x.reshape(width, -1).sum(axis=1), y.reshape(width, -1).sum(axis=1)).sum()
    return 100 * shared >= percent * (x.sum() + y.sum() - shared)


def _exploded(texts: DataFrame, size: int, key: str) -> DataFrame:
    """(key, n, pivot) for every distinct shingle of every text; n is their number in the text."""

    def sets(batches):
        hasher = WordHasher()
        for batch in batches:
            found = [x.view(np.int64) for x in shingle_sets(*hasher(batch.column("text")), size)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, pa.list_(pa.int64()))], [key, "shingles"])

    rows = texts.select(key, "text").mapInArrow(sets, f"{key} long, shingles array<long>")
    return rows.select(key, F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("pivot"))


def _common_shingles(texts: DataFrame, size: int, sample: int) -> np.ndarray:
    """Shingles found in several of a bounded sample of documents, rarest first.

    They only decide the order of the pivots, so the sample cannot change the result.
    """
    chosen = texts.where(in_sample(F.col("doc_id"), texts.count(), sample)).where(F.length("text") < 20_000)
    counts = _exploded(chosen.dropDuplicates(["text"]), size, "doc_id").groupBy("pivot").count()
    common = counts.where("count > 2").toPandas().sort_values(["count", "pivot"])
    return common["pivot"].to_numpy(np.int64).view(np.uint64)


class PivotOrder:
    """The global order of shingles: by hash, then the common ones from rare to frequent, then crowded pivots.

    ``crowded`` is a filter of hashes; those that it lets pass by chance come last for all texts alike.
    """

    def __init__(self, common: np.ndarray, crowded: np.ndarray | None = None):
        self.common, self.by_hash, self.crowded = common, np.argsort(common), crowded
        self.known = common[self.by_hash]

    def window(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """The first pivots of a sorted set: every set that reaches the similarity has one of them among its own."""
        n = len(shingles)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
            is_common = self.known[at] == shingles
            shingles = np.concatenate([shingles[~is_common], self.common[np.sort(self.by_hash[at[is_common]])]])
        if self.crowded is not None:
            last = may_hold(self.crowded, shingles)
            shingles = np.concatenate([shingles[~last], shingles[last]])
        return shingles[: n - -(-n * percent // 100) + 1].view(np.int64)


def profiles(texts: DataFrame, order: PivotOrder, size: int, percent: int) -> DataFrame:
    """Per document: its set's id (``node``, null if empty) and size and, once for each set
    in a task, the pivots of its window and its cell counts."""

    def profile(batches):
        hasher, seen = WordHasher(), set()
        for batch in batches:
            nodes, sizes, pivots, cells = [], [], [], []
            for shingles in shingle_sets(*hasher(batch.column("text")), size):
                n = len(shingles)
                node = int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                nodes.append(node if n else None)
                sizes.append(n)
                if not n or node in seen:
                    pivots.append(None)
                    cells.append(None)
                    continue
                seen.add(node)
                cells.append(cell_counts(shingles))
                pivots.append(order.window(shingles, percent))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(pivots, pa.list_(pa.int64())),
                    pa.array(cells, pa.list_(pa.int16())),
                ],
                ["doc_id", "row_key", "node", "n", "pivots", "cells"],
            )

    schema = "doc_id long, row_key long, node long, n long, pivots array<long>, cells array<smallint>"
    return texts.mapInArrow(profile, schema)


def _shared_pivots(windows: DataFrame) -> DataFrame:
    """(pivot, node, n, place, low, high, holders) of the pivots that several of the sets (node, n, pivots) have in their windows."""
    rows = windows.select("node", "n", F.posexplode("pivots").alias("place", "pivot"))
    of_pivot = Window.partitionBy("pivot")
    counts = {"low": F.min("node").over(of_pivot), "high": F.max("node").over(of_pivot), "holders": F.count(F.lit(1)).over(of_pivot)}
    return rows.withColumns(counts).where("low < high")


def _regions(shared: DataFrame) -> DataFrame:
    """(region, node, n, place, weight): pivots whose regions hold the same texts become one region.

    A passage that some texts share gives all its pivots the same holders. Regions are told
    apart by their first and last set and their size; should two unlike ones agree in these,
    they are joined as one, which loses no pair. ``place`` is that of the first such pivot and
    ``weight`` the number of holders of all of them.
    """
    region = F.xxhash64("low", "high", "holders").alias("region")
    return shared.groupBy(region, "node", "n").agg(F.min("place").alias("place"), F.sum("holders").alias("weight"))


def _dealt_again(nodes: DataFrame, texts: DataFrame, homes: DataFrame, order: PivotOrder, size: int, percent: int, job: str) -> DataFrame:
    """Shared pivots of the given sets under another order. Only windows are moved, not texts."""
    needed = saved(nodes.distinct().join(homes, "node"), job)
    bits = hash_filter(needed, "row_key")

    def windows(batches):
        hasher = WordHasher()
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits, batch.column("row_key").to_numpy(zero_copy_only=False))))
            sets = shingle_sets(*hasher(batch.column("text")), size)
            columns = [batch.column("row_key"), pa.array([len(x) for x in sets], pa.int64()), pa.array([order.window(x, percent) if len(x) else None for x in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "n", "pivots"])

    dealt = texts.select("row_key", "text").mapInArrow(windows, "row_key long, n long, pivots array<long>")
    return saved(_shared_pivots(dealt.join(needed, "row_key").dropDuplicates(["row_key"])), job)


def _texts_by_node(nodes: DataFrame, texts: DataFrame, homes: DataFrame, job: str) -> DataFrame:
    """(node, text) for the given sets; ``homes`` names one row for each. Other texts are not moved."""
    needed = saved(nodes.distinct().join(homes, "node"), job)
    bits = hash_filter(needed, "row_key")

    def pass_needed(batches):
        for batch in batches:
            keep = may_hold(bits, batch.column("row_key").to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(keep)).select(["row_key", "text"])

    asked = texts.select("row_key", "text").mapInArrow(pass_needed, "row_key long, text string").join(needed, "row_key")
    return saved(asked.dropDuplicates(["row_key"]).select("node", "text"), job)


def _verified(pairs: DataFrame, texts: DataFrame, homes: DataFrame, size: int, percent: int, job: str) -> DataFrame:
    """The pairs (a, b) of sets whose texts reach the similarity."""
    asked = _texts_by_node(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts, homes, job)

    def similar(batches):
        hasher = WordHasher()
        for batch in batches:
            sets = [shingle_sets(*hasher(batch.column(name)), size) for name in ("text_a", "text_b")]
            keep = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    joined = pairs.join(asked.toDF("a", "text_a"), "a").join(asked.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, label) of every linked set: the smallest set id of its group."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("hub"))
    return connected_components(ends, "node", "hub").withColumnRenamed("component", "label")


def _unsettled(regions: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of regions that still hold texts of different groups, with the groups' labels."""
    told = regions.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = told.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return told.join(mixed.where("low < high").select("region"), "region")


def _room(x: str, y: str, percent: int) -> str:
    """Whether two texts can reach the similarity if this is the first pivot that they share.

    All pivots before this one are missing in the other text, so neither can share more than
    what it holds from here on. This also keeps texts of very unlike sizes apart.
    """
    return f"least({x}.n - {x}.place, {y}.n - {y}.place) * {100 + percent} >= {percent} * ({x}.n + {y}.n)"


def _met(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in one region but different groups, a being the larger set."""
    met = regions.alias("x").join(regions.alias("y"), "region").where(
        f"x.label != y.label and struct(x.n, x.node) > struct(y.n, y.node) and {_room('x', 'y', percent)}"
    )
    return met.selectExpr("x.node a", "y.node b").distinct()


def _within_cells(pairs: DataFrame, sets: DataFrame, percent: int, job: str) -> DataFrame:
    """The pairs whose counts of shingles per cell leave room for the similarity."""
    asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), job)
    cells = sets.select("node", "cells").join(asked, "node", "left_semi").dropDuplicates(["node"])

    def possible(batches):
        for batch in batches:
            counts = ([c.values.to_numpy() for c in batch.column(name)] for name in ("cells_a", "cells_b"))
            keep = [may_be_similar(x, y, percent) for x, y in zip(*counts)]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    both = pairs.join(cells.toDF("a", "cells_a"), "a").join(cells.toDF("b", "cells_b"), "b")
    return both.select("a", "b", "cells_a", "cells_b").mapInArrow(possible, "a long, b long")


def _components(told: DataFrame, labels: DataFrame) -> DataFrame:
    """Give every document the smallest id among the documents of its set's group, and the group's label."""
    nodes = told.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
    nodes = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = nodes.groupBy("label").agg(F.min("id").alias("component_id"))
    nodes = nodes.join(groups, "label").select("node", "label", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return told.join(nodes, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), "row_key", "label"
    )


def jaccard_groups(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    crowd: int = CROWD,
    sample: int = SAMPLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (doc_id, n_shingles, component_id): the number of distinct shingles and the
    smallest document id that a chain of links reaches. Texts with fewer than ``size``
    words are one shingle; null, empty or blank texts have none, link with nothing and are
    their own component. Repeated rows stay repeated, and rows that share an id but not a text
    are compared by their own texts. A row with a null id links like others, but gives no
    component its id.

    ``crowd`` is the number of texts beyond which a region is dealt out again, ``sample`` that
    of documents which tell common shingles; they change the work, not the result.
    """
    return _grouped(docs, size, percent, crowd, sample, id_col, text_col).drop("row_key", "label")


def _row_key(id_col: str, text_col: str) -> Column:
    """Equal for rows that agree in id and text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def _grouped(docs: DataFrame, size: int, percent: int, crowd: int, sample: int, id_col: str, text_col: str) -> DataFrame:
    """The result of ``jaccard_groups`` with each row's key and the label of its group (null without words)."""
    texts = texts_of(docs, id_col, text_col).withColumn("row_key", _row_key("doc_id", "text"))
    job = "jaccard-groups"
    common = _common_shingles(texts, size, sample)
    told = saved(profiles(texts, PivotOrder(common), size, percent), job)
    homes = told.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key"))
    sets = told.where("pivots is not null")
    shared = saved(_shared_pivots(sets), job)
    regions = saved(_regions(shared), job)

    central = F.sum("weight").over(Window.partitionBy("node")) / F.col("n")
    hubs = regions.withColumn("central", central).groupBy("region").agg(F.max(F.struct("central", "node", "n", "place")).alias("hub"))
    first = regions.alias("x").join(hubs, "region").where(f"hub.node != x.node and {_room('x', 'hub', percent)}")
    first = first.groupBy("node", "hub.node").agg(F.count(F.lit(1)).alias("met")).toDF("a", "b", "met")
    first = first.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    first = saved(_within_cells(saved(first, job), sets, percent, job), job)
    links = saved(_verified(first, texts, homes, size, percent, job), job)
    labels = saved(linked_groups(links), job)

    unsettled = saved(_unsettled(regions, labels), job)
    pairs, crowded, before = None, None, float("inf")
    while True:
        many = saved(unsettled.groupBy("region").count().where(F.col("count") > crowd), job)
        rows = many.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        # Texts that hold little but crowded pivots stay together under any order and meet where they are.
        done = rows == 0 or 2 * rows > before
        few = _met(unsettled if done else unsettled.join(many, "region", "left_anti"), percent)
        pairs = few if pairs is None else pairs.union(few)
        if done:
            break
        before, found = rows, shared.where(F.col("holders") > crowd).select("pivot")
        crowded = saved((found if crowded is None else crowded.union(found)).distinct(), job)
        nodes = unsettled.join(many, "region", "left_semi").select("node")
        shared = _dealt_again(nodes, texts, homes, PivotOrder(common, hash_filter(crowded, "pivot")), size, percent, job)
        unsettled = saved(_unsettled(_regions(shared), labels), job)
    pairs = pairs.distinct()
    tried = first.unionByName(first.selectExpr("b a", "a b"))
    pairs = pairs.join(tried, ["a", "b"], "left_anti")
    pairs = saved(_within_cells(saved(pairs, job), sets, percent, job), job)
    if pairs.limit(1).count():
        links = links.unionByName(_verified(pairs, texts, homes, size, percent, job))
        labels = linked_groups(saved(links, job))
    return _components(told, labels)


def near_duplicates_dropped(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    All columns stay. Rows are told apart by id and text, so of two rows that share an id only
    the one whose text is a copy goes. Of repeated rows, one stays; rows with a null id all stay.
    """
    job = "near-duplicates"
    groups = _grouped(docs, size, percent, CROWD, SAMPLE, id_col, text_col).where("doc_id is not null")
    groups = saved(groups.select("doc_id", "row_key", F.coalesce("label", "row_key").alias("label")), job)
    firsts = groups.groupBy("label").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("first"))
    told = groups.groupBy("label", "row_key").agg(F.count(F.lit(1)).alias("rows")).join(firsts, "label")
    gone = saved(told.where("row_key != first or rows > 1").select(F.col("row_key").alias("__key"), (F.col("row_key") == F.col("first")).alias("__first")), job)
    keyed = docs.withColumn("__key", F.when(F.col(id_col).isNotNull(), _row_key(id_col, text_col)))
    once = keyed.join(gone, "__key", "left_anti")
    repeated = keyed.join(gone.where("__first"), "__key", "left_semi").dropDuplicates(["__key"])
    return once.unionByName(repeated).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole table of documents."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))
