"""Shared parts of the corpus operators: word hashes over Arrow batches, bounded hash
filters, samples of a bounded size and tables saved between steps."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import zones

BATCH_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# White space is ASCII space and 0x09-0x0D; A-Z count as a-z.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BYTE_VALUES = np.where(WHITE, np.uint64(0), mix(LOWER.astype(np.uint64) + np.uint64(1)))
BASE = 0x9E3779B97F4A7C15
PLACES = mix(np.arange(1, 129, dtype=np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """64-bit hashes of all words of a batch of texts.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A word's
    hash is a polynomial over its bytes, so that all words of a block come from one sum.
    """

    def __init__(self, block: int = 1 << 19):
        self.block = block
        self._powers(block * 2)

    def _powers(self, n: int) -> None:
        factors = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        self.power, self.inverse = np.multiply.accumulate(factors, axis=1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word, index of the first word of each text and, last, their number)"""
        data, offsets = text_bytes(texts)
        solid = ~WHITE[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = solid[heads]
        starts = np.flatnonzero(begins)
        hashes = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + self.block)))
            low, high = starts[i], starts[j] if j < len(starts) else len(data)
            if high - low > len(self.power):
                self._powers(int(high - low))
            terms = BYTE_VALUES[data[low:high]] * self.power[: high - low]
            at = starts[i:j] - low
            hashes[i:j] = np.add.reduceat(terms, at) * self.inverse[at]
            i = j
        return mix(hashes), np.searchsorted(starts, offsets)


def runs(words: np.ndarray, places: int | tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``places`` (or the next n) from every position that has them all."""
    places = tuple(range(places)) if isinstance(places, int) else places
    n = max(0, len(words) - places[-1])
    total = np.zeros(n, np.uint64)
    for k in places:
        total += words[k : k + n] * PLACES[k]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than numpy's own function on short arrays."""
    values = np.sort(values)
    return values[np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))] if len(values) else values


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` words in a row for each text of a batch.

    Fewer words count as one run; no words give none.
    """
    whole = runs(words, size)
    return [
        distinct(whole[a : b - size + 1]) if b - a >= size else runs(words[a:b], int(b - a)) if b > a else whole[:0]
        for a, b in zip(first, first[1:])
    ]


def packed(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes of the session's Arrow batches, whose default is large for Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, text string) of the documents; other columns do not matter."""
    small_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a step's table to a fresh folder on the shared storage and read it from there.

    This cuts the lineage: a lost executor costs the later steps nothing of this one.
    """
    path = zones.run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_sample(key: Column, rows: int, wanted: int) -> Column:
    """Whether a row belongs to a fixed sample of about ``wanted`` of all ``rows`` rows."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < min(1_000_000, ceil(1_000_000 * wanted / max(rows, 1)))


def hash_filter(df: DataFrame, column: str, most_bits: int = 26) -> np.ndarray:
    """A bit for each value's hash, as bytes: says for sure which values ``df`` lacks.

    It takes about 16 bits for each row and 2**most_bits bits (8 MB) at most; beyond that it
    lets more values pass, so callers must join what passes. One row for each 64 bits
    comes to the driver.
    """
    rows = df.count()
    bits = min(most_bits, max(16, (16 * rows).bit_length()))
    slot = F.col(column).bitwiseAND((1 << bits) - 1)
    words = (
        df.where(F.col(column).isNotNull())
        .select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values may be in the filter; those it denies are not."""
    slot = values.view(np.uint64) & np.uint64(len(bits) * 8 - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
