"""Draw the documents of a corpus that look most like a target corpus.

Words and word n-grams are hashed into buckets. A bucket's gain says how much more frequent it
is in the target than in the corpus, smoothed by one in every bucket; a document's weight is
the sum of its features' gains. Adding a fixed random number with a Gumbel distribution to
each weight and taking the largest sums draws documents without replacement in proportion to
their importance. The texts of a whole Arrow batch are joined into one, so that a single
regular-expression pass finds all words; n-grams that reach across two documents are left out.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import saved, texts_of
from lakeshore.operators.sequence import global_row_number

# ASCII digits and letters and all other characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.match(bytes([b]))) for b in range(256)])
SENTINEL = b"\n"


def features(texts: list[str | None], order: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each feature, number of the text that it is from, number of words of each text).

    Features are all runs of 1 to ``order`` words of one text, joined by a space.
    """
    parts = [(text or "").encode().lower() for text in texts]
    whole = SENTINEL + SENTINEL.join(parts)
    words = WORD.findall(whole)
    solid = IN_WORD[np.frombuffer(whole, np.uint8)]
    begins = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    text = np.searchsorted(np.cumsum([1, *(len(part) + 1 for part in parts)]), begins, side="right") - 1
    hashes = list(map(crc32, words))
    slots, owners = [np.array(hashes, np.int64) % buckets], [text]
    for n in range(2, order + 1):
        # A run's checksum goes on from that of its first words.
        hashes = [crc32(b" " + word, before) for word, before in zip(words[n - 1 :], hashes)]
        inside = text[n - 1 :] == text[: len(hashes)]
        slots.append((np.array(hashes, np.int64) % buckets)[inside])
        owners.append(text[: len(hashes)][inside])
    return np.concatenate(slots), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def feature_counts(texts: DataFrame, order: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a table of texts; each task counts its own part first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(features(batch.column("text").to_pylist(), order, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    told = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[told["bucket"].to_numpy(np.int64)] = told["n"].to_numpy(np.int64)
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in thousandths, rounded down."""
    buckets = len(corpus)
    over = (target + 1.0) * float(corpus.sum() + buckets)
    under = (corpus + 1.0) * float(target.sum() + buckets)
    return np.floor(1000 * np.log(over / under)).astype(np.int64)


def _luck(doc_id: Column, seed: str) -> Column:
    """A fixed random number with a Gumbel distribution for each id, in thousandths, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    order: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "2024",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Weigh all documents by their likeness to the texts of ``target`` and draw ``percent`` of them.

    Returns (doc_id, n_features, weight, score, rank). Documents of at least ``least_words``
    words take part; ``percent`` of these, the highest scores, are ranked from 1, all others have no
    rank. Ties go to the smaller id. Null and empty texts have no features and weight 0.
    Repeated rows are drawn like any other; so are rows with a null id, which share their luck.
    """
    texts = texts_of(docs, id_col, text_col)
    wanted = target.select(F.col(text_col).cast("string").alias("text"))
    gain = gains(feature_counts(texts, order, buckets), feature_counts(wanted, order, buckets))

    def weigh(batches):
        for batch in batches:
            slot, text, words = features(batch.column("text").to_pylist(), order, buckets)
            weight = np.bincount(text, gain[slot], batch.num_rows).astype(np.int64)
            columns = [batch.column("doc_id"), np.bincount(text, minlength=batch.num_rows), weight, words >= least_words]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_features", "weight", "eligible"])

    weighed = texts.mapInArrow(weigh, "doc_id long, n_features long, weight long, eligible boolean")
    scored = saved(weighed.withColumn("score", F.col("weight") + _luck(F.col("doc_id"), seed)), "target-sampling")
    drawn = scored.where("eligible").count() * percent // 100
    ahead = scored.select("*", (~F.col("eligible")).alias("out"), (-F.col("score")).alias("behind"))
    placed = global_row_number(ahead, ["out", "behind", "doc_id"], "place")
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank")
    return placed.select("doc_id", "n_features", "weight", "score", rank)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the whole table of documents by likeness to the benchmark's texts."""
    return importance(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
