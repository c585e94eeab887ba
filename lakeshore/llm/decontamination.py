"""Find benchmark passages in documents, tolerating substituted words.

Spaced seeds hash some of the words of a short window and ignore the others, so a passage
with a changed word still agrees on the seeds whose mask skips it. Hashes of documents and
benchmark items are joined, and each hit is verified by comparing the words on both sides
of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import WordHasher, hash_filter, may_hold, packed, runs, saved, texts_of

# The words of a window that each mask compares; the others may differ.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 2, 3, 4, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 1 + MASKS[0][-1]


def _seeded(texts: DataFrame, short: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """(doc_id, words, seeds): each text's word hashes and its seeds with their positions.

    Items too short for a mask, whose numbers of words are ``short``, have one seed that compares
    all their words; documents have such a seed at every position. Without ``bits``, the
    texts are items. With it, only seeds that may be in that filter count, and texts without any go.
    """
    shapes = [*MASKS, *(tuple(range(n)) for n in short)]

    def seeded(batches):
        hasher = WordHasher()
        for batch in batches:
            words, first = hasher(batch.column("text"))
            sizes = np.repeat(np.diff(first), np.diff(first))
            left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
            hashes, at = [], []
            for k, shape in enumerate(shapes):
                found, span = runs(words, shape) + np.uint64(k), 1 + shape[-1]
                fits = left[: len(found)] >= span
                if bits is not None:
                    fits &= may_hold(bits, found)
                elif span < SPAN:
                    fits &= sizes[: len(found)] == span
                at.append(np.flatnonzero(fits))
                hashes.append(found[at[-1]])
            hashes, at = np.concatenate(hashes), np.concatenate(at)
            order = np.argsort(at, kind="stable")
            hashes, at = hashes[order].view(np.int64), at[order]
            bounds = np.searchsorted(at, first)
            rows = np.arange(len(batch)) if bits is None else np.flatnonzero(np.diff(bounds))
            at -= np.repeat(first[:-1], np.diff(bounds))
            seeds = pa.StructArray.from_arrays([pa.array(hashes), pa.array(at)], ["seed", "at"])
            offsets = np.append(bounds[rows], len(at))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    packed([words[first[d] : first[d + 1]] for d in rows]),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), seeds),
                ],
                ["doc_id", "words", "seeds"],
            )

    return texts.mapInArrow(seeded, "doc_id long, words binary, seeds array<struct<seed:long,at:long>>")


def _short_sizes(texts: DataFrame) -> list[int]:
    """The numbers of words, below a mask's span, that some text has."""

    def sizes(batches):
        hasher = WordHasher()
        for batch in batches:
            counts = np.unique(np.diff(hasher(batch.column("text"))[1]))
            yield pa.RecordBatch.from_arrays([pa.array(counts[(counts > 0) & (counts < SPAN)], pa.int64())], ["size"])

    return [row.size for row in texts.mapInArrow(sizes, "size long").distinct().collect()]


def _words(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """(row_key, doc_id, words) of the rows whose key may be in the filter."""

    def hashed(batches):
        hasher = WordHasher()
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits, batch.column("row_key").to_numpy(zero_copy_only=False))))
            words, first = hasher(batch.column("text"))
            columns = [batch.column("row_key"), batch.column("doc_id"), packed([words[a:b] for a, b in zip(first, first[1:])])]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "doc_id", "words"])

    return texts.mapInArrow(hashed, "row_key long, doc_id long, words binary")


def _longest_match(same: np.ndarray, percent: int) -> tuple[int, int]:
    """The longest stretch in which at least ``percent`` of the flags hold; it starts and ends with one."""
    above = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    lowest = np.minimum.accumulate(above)
    start = len(lowest) - np.searchsorted(lowest[::-1], above, side="right")
    length = np.arange(len(above)) - start
    end = int(np.argmax(length))
    low = int(start[end])
    hits = np.flatnonzero(same[low:end])
    return (low + int(hits[0]), low + int(hits[-1]) + 1) if len(hits) else (0, 0)


def _matches(same: np.ndarray, percent: int, least: int) -> list[tuple[int, int]]:
    """All separate stretches of at least ``least`` flags that ``_longest_match`` finds, longest first."""
    found, open_parts = [], [(0, len(same))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low >= least and same[low:high].sum() * 100 >= least * percent:
            a, b = _longest_match(same[low:high], percent)
            if b - a >= least:
                found.append((low + a, low + b))
                open_parts += [(low, low + a), (low + b, high)]
    return found


def passages(words: np.ndarray, item: np.ndarray, shifts: list[int], percent: int, least: int) -> list[tuple[int, int, int]]:
    """(start, end, agreeing words) of the item's passages among the words.

    ``shifts`` are the places where the item may begin, also before the first word. Passages that overlap are one.
    """
    agree = np.zeros(len(words), bool)
    found = []
    for shift in shifts:
        low, high = max(0, shift), min(len(words), shift + len(item))
        same = words[low:high] == item[low - shift : high - shift]
        for a, b in _matches(same, percent, least):
            agree[low + a : low + b] |= same[a:b]
            found.append((low + a, low + b))
    merged: list[list[int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return [(a, b, int(agree[a:b].sum())) for a, b in merged]


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 12,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages of benchmark items in documents.

    Returns (doc_id, item_id, start_word, end_word, same_words): word positions in the
    document, end exclusive, and how many words agree. A passage counts if it has
    ``min_words`` words and ``percent`` of them agree in place. Items of fewer words than
    that must occur in full, and those of fewer than eight without any change; leave items out
    of ``benchmark`` that are too common to tell anything. Every passage has a row; those of one item that
    overlap are one. Null and empty texts match nothing. Repeated documents and items
    count once; rows with a null id are left out.
    """
    job = "benchmark-overlaps"
    tests = texts_of(benchmark, "item_id", "text")
    short = sorted(_short_sizes(tests))
    items = saved(_seeded(tests, short), job).withColumnRenamed("doc_id", "item_id").where("item_id is not null")
    item_seeds = items.select("item_id", (F.length("words") / 8).cast("long").alias("size"), F.explode("seeds").alias("s"))
    item_seeds = item_seeds.select("item_id", "size", "s.seed", F.col("s.at").alias("to"))
    bits = hash_filter(item_seeds, "seed")

    # Most texts hold some seed that the filter lets pass by chance, so words are only fetched for real hits.
    texts = texts_of(docs, id_col, text_col).where("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    suspects = _seeded(texts.select(F.col("row_key").alias("doc_id"), "text"), short, bits).select(
        F.col("doc_id").alias("row_key"), F.explode("seeds").alias("s")
    )
    seeds = suspects.select("row_key", "s.seed", "s.at")
    hits = seeds.join(item_seeds, "seed").groupBy("row_key", "item_id", "size").agg(F.collect_set(F.col("at") - F.col("to")).alias("shifts"))
    hits = saved(hits, job)
    suspected = _words(texts, hash_filter(hits.select("row_key").distinct(), "row_key"))

    def overlaps(batches):
        for batch in batches:
            found = []
            for doc, item, shifts, low, words, other in zip(*(batch.column(k).to_pylist() for k in range(6))):
                words, other = np.frombuffer(words, np.uint64), np.frombuffer(other, np.uint64)
                places = passages(words, other, [shift - low for shift in shifts], percent, min(min_words, len(other)))
                found += [(doc, item, low + a, low + b, same) for a, b, same in places]
            columns = list(zip(*found)) or [[]] * 5
            names = ["doc_id", "item_id", "start_word", "end_word", "same_words"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    # Of each text, only the words that an item may cover go on.
    low = F.greatest(F.lit(0).cast("long"), F.array_min("shifts"))
    high = F.array_max("shifts") + F.col("size")
    pairs = hits.join(suspected.dropDuplicates(["row_key"]), "row_key").select(
        "doc_id", "item_id", "shifts", low.alias("low"), F.substring("words", (low * 8 + 1).cast("int"), ((high - low) * 8).cast("int")).alias("words")
    )
    pairs = pairs.join(items.select("item_id", F.col("words").alias("other")).dropDuplicates(["item_id"]), "item_id")
    return (
        pairs.select("doc_id", "item_id", "shifts", "low", "words", "other")
        .mapInArrow(overlaps, "doc_id long, item_id long, start_word long, end_word long, same_words long")
        .distinct()
    )


def contaminated_dropped(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark passage; rows with a null id stay, all columns too."""
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, text_col=text_col)
    found = saved(found.select(F.col("doc_id").alias(id_col)).distinct(), "benchmark-overlaps")
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole table of documents."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlaps(*tables)
