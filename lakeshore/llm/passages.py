"""Passages that occur in several documents, allowing small edits.

A min-hash of a run of words is the smallest hash of its shingles. Splitting a text at its
smallest hash, and both sides again, gives a Cartesian tree; each node stands for all runs
around it that share its min-hash, which makes one compact window for very many runs. Only
nodes that are wide enough for a passage count. Windows of different documents with equal
min-hashes are joined; pairs whose windows agree under enough hash functions are verified on
their words.

A min-hash may fall on a widespread phrase, whose many holders would hide a passage's real
ones. So windows of different hash functions that overlap by a whole passage are also joined
on both min-hashes together. Where even these are crowded, every run as long as a passage is
joined on all of its words.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore.llm.blocks import WordHasher, distinct, hash_filter, may_hold, mix, runs, saved, texts_of

HASHES = 3
SHINGLE = 5
# Holders of a key that all meet when each meets the first and the previous one.
ALL_MEET = 3


def compact_windows(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash of every tree node at least ``width`` wide.

    All texts are split at once, one level of their trees after another. Ties fall at random
    places, so that the trees of repetitive texts stay flat.
    """
    places = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    draw = np.random.default_rng(5).permutation(len(hashes))
    place_of = np.argsort(draw)
    ranked = hashes & ~places | draw.astype(np.uint64)
    found = []
    while True:
        wide = end - start >= width
        start, end = start[wide], end[wide]
        if not len(start):
            return np.concatenate(found) if found else np.empty(0, np.int64)
        order = np.argsort(start)
        start, end = start[order], end[order]
        bounds = np.stack([start, end], 1).ravel()
        least = np.minimum.reduceat(np.append(ranked, ~np.uint64(0)), bounds)[::2]
        center = place_of[(least & places).astype(np.int64)]
        found.append(center)
        start, end = np.concatenate([start, center + 1]), np.concatenate([center, end])


def overlap_keys(hashes: list[np.ndarray], start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where runs of ``width`` shingles begin, and the keys of the windows that overlap there.

    There is one key for each two hash functions: both smallest hashes of the run, combined.
    """
    count = np.maximum(end - start - width + 1, 0)
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    if not len(at):
        return at, [np.empty(0, np.uint64)] * (HASHES * (HASHES - 1) // 2)
    least = []
    for values in hashes:
        reach = 1
        while 2 * reach <= width:
            values = np.minimum(values[:-reach], values[reach:])
            reach *= 2
        least.append(np.minimum(values[at], values[at + width - reach]))
    pairs = combinations(range(HASHES), 2)
    return at, [mix(least[i] + mix(least[j] + np.uint64(HASHES * i + j + 1))) for i, j in pairs]


def _shingles(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a batch, their hashes under every function, first words, and each text's range of shingles."""
    words, first = hasher(texts)
    shingles = runs(words, SHINGLE)
    hashes = [mix(shingles + np.uint64(k + 1)) for k in range(HASHES)]
    return shingles, hashes, first, first[:-1], np.maximum(first[:-1], first[1:] - SHINGLE + 1)


def _held(keys: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different (key, owner)."""
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)]
    return key[new], owner[new]


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """(key, doc_id, agreeing): min-hashes of the windows of each text, alone and combined.

    ``agreeing`` is the number of hash functions that a key stands for.
    """

    def windows(batches):
        hasher = WordHasher()
        for batch in batches:
            _, hashes, first, start, end = _shingles(hasher, batch.column("text"))
            found = []
            for values in hashes:
                center = compact_windows(values, start, end, width)
                found.append((*_held([values[center]], [np.searchsorted(first, center, side="right") - 1]), 1))
            at, combined = overlap_keys(hashes, start, end, width)
            owner = np.searchsorted(first, at, side="right") - 1
            for key in combined:
                new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)]
                found.append((*_held([key[new]], [owner[new]]), 2))
            keys, owners, agreeing = zip(*found)
            rows = batch.column("doc_id").take(pa.array(np.concatenate(owners)))
            agreeing = np.repeat(np.array(agreeing, np.int8), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), rows, pa.array(agreeing)], ["key", "doc_id", "agreeing"])

    return texts.mapInArrow(windows, "key long, doc_id long, agreeing byte")


def _whole_runs(texts: DataFrame, width: int, crowded: np.ndarray) -> DataFrame:
    """(key, doc_id): hashes of all words of the runs whose combined min-hashes are all crowded."""
    places = (*range(0, width - 1, SHINGLE), width - 1)

    def whole(batches):
        hasher = WordHasher()
        for batch in batches:
            shingles, hashes, first, start, end = _shingles(hasher, batch.column("text"))
            at, combined = overlap_keys(hashes, start, end, width)
            at = at[np.logical_and.reduce([may_hold(crowded, key) for key in combined])]
            key, owner = _held([runs(shingles, places)[at]], [np.searchsorted(first, at, side="right") - 1])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(owner))], ["key", "doc_id"])

    return texts.mapInArrow(whole, "key long, doc_id long")


def shared_stretches(shared: np.ndarray, words: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of at least ``words`` words whose shingles are shared, but for small edits.

    An edited word breaks up to five shingles, so gaps of up to ten are bridged while
    ``percent`` of all words remain covered. Of a stretch that is covered less, the longest
    parts that reach it count.
    """
    at = np.flatnonzero(shared)
    if not len(at):
        return []
    covered = np.append(0, np.cumsum(np.minimum(np.diff(at), SHINGLE)))
    surplus, spare = 100 * covered - percent * at, (100 - percent) * SHINGLE
    cuts = np.flatnonzero(np.diff(at) > 2 * SHINGLE + 1)
    found, parts = [], list(zip(np.append(0, cuts + 1), np.append(cuts + 1, len(at))))
    while parts:
        a, b = parts.pop()
        if a == b or at[b - 1] + SHINGLE - at[a] < words:
            continue
        least = np.minimum.accumulate(surplus[a:b])
        begin = a + np.searchsorted(-least, -(surplus[a:b] + spare))
        k = int(np.argmax(at[a:b] - at[begin]))
        start, end = int(at[begin[k]]), int(at[a + k]) + SHINGLE
        if end - start >= words:
            found.append((start, end))
            parts += [(a, begin[k]), (a + k + 1, b)]
    return sorted(found)


def repeated_passages(
    docs: DataFrame, words: int = 50, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of at least ``words`` words that also occur in another document.

    Returns (doc_id, start_word, end_word, other_id): word positions, end exclusive, and the
    smallest id among the documents that it was compared with. Stretches of one document
    that overlap are joined. Every document is compared with the first and the previous one of
    each key, not with all, so a passage's holders are found in linear time. Every passage that
    another document repeats word for word is found, edited ones with high probability. Null and
    short texts have no passages; rows with a null id are left out and repeated ids count once.
    """
    job = "repeated-passages"
    texts = texts_of(docs, id_col, text_col).where("doc_id is not null")
    width = words - SHINGLE + 1
    by_key = Window.partitionBy("key").orderBy("doc_id")
    head, last = F.first("doc_id").over(by_key), F.lag("doc_id").over(by_key)
    place = F.row_number().over(by_key)
    near = saved(_windows(texts, width).select("key", "doc_id", "agreeing", head.alias("head"), last.alias("last"), place.alias("place")).where("place > 1"), job)
    met = near.select("doc_id", "agreeing", F.explode(F.array_distinct(F.array("head", "last"))).alias("other"))
    met = met.where("other != doc_id").groupBy("doc_id", "other").agg(F.sum("agreeing").alias("agreeing"))
    met = met.where(F.col("agreeing") >= HASHES - 1).select("doc_id", "other")

    crowded = hash_filter(near.where((F.col("place") == ALL_MEET + 1) & (F.col("agreeing") > 1)).select("key"), "key")
    whole = _whole_runs(texts, width, crowded).select("doc_id", head.alias("other")).where("other != doc_id")
    pairs = saved(met.union(whole).distinct(), job)

    needed = pairs.select(F.explode(F.array("doc_id", "other")).alias("doc_id")).distinct()
    bits = hash_filter(needed.select(F.xxhash64("doc_id").alias("h")), "h")

    def pass_needed(batches):
        for batch in batches:
            keep = may_hold(bits, batch.column("h").to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(keep)).select(["doc_id", "text"])

    asked = saved(texts.withColumn("h", F.xxhash64("doc_id")).mapInArrow(pass_needed, "doc_id long, text string"), job)
    # Both joins below use one shuffle of these texts, by id.
    asked = asked.groupBy("doc_id").agg(F.min("text").alias("text"))

    def verify(batches):
        hasher = WordHasher()
        for batch in batches:
            sides = []
            for name in ("text", "other_text"):
                hashes, first = hasher(batch.column(name))
                whole = runs(hashes, SHINGLE)
                sides.append([whole[a : max(a, b - SHINGLE + 1)] for a, b in zip(first, first[1:])])
            rows = []
            for doc, other, mine, theirs in zip(batch.column("doc_id").to_pylist(), batch.column("other").to_pylist(), *sides):
                both = np.intersect1d(distinct(mine), distinct(theirs), assume_unique=True)
                for owner, partner, own in ((doc, other, mine), (other, doc, theirs)):
                    rows += [(owner, a, b, partner) for a, b in shared_stretches(np.isin(own, both), words, percent)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "end_word", "other_id"])

    both = pairs.join(asked, "doc_id").join(asked.toDF("other", "other_text"), "other")
    found = both.select("doc_id", "other", "text", "other_text").mapInArrow(
        verify, "doc_id long, start_word long, end_word long, other_id long"
    )
    found = found.groupBy("doc_id", "start_word", "end_word").agg(F.min("other_id").alias("other_id"))
    earlier = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.coalesce(F.col("start_word") >= reached, F.lit(True)).cast("int"))
    found = found.withColumn("passage", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return found.groupBy("doc_id", "passage").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id")
    ).drop("passage")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole table of documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
