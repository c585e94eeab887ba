"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language says which character n-grams are typical for it. The filters
are stored bit-sliced: each slot holds one bit for every language, so a look-up of an
n-gram's slots returns the set of its languages. Per text, the bits of each language are
counted and corrected for the filter's false positives; the best covered language wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore.llm.blocks import in_sample, mix, small_batches, text_bytes

SLOT_BITS = 20
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of four bytes, the index of each text's first one, and their number per text.

    Runs that reach into the next text stay in the array, behind those that count.
    """
    data, offsets = text_bytes(texts)
    data = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return grams, offsets[:-1], np.diff(offsets) - 3


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(grams.astype(np.uint64))
    return hashes & np.uint64((1 << SLOT_BITS) - 1), hashes >> np.uint64(64 - SLOT_BITS)


def _padded(text: Column) -> Column:
    """Lower-cased text with its edges marked, so that even one letter makes a run of four bytes."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit("  "))


@dataclass
class LanguageFilters:
    """``slots`` has a row of masks for every 64 languages."""

    languages: list[str]
    slots: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language's filter holds, without false positives."""
        grams, first, n = _grams(texts)
        one, two = _slots(grams)
        shares = np.zeros((len(self.languages), len(first)))
        bounds = np.stack([first, first + n], 1).ravel()
        for k in range(len(self.languages)):
            if k % 64 == 0:
                masks = self.slots[k // 64][one] & self.slots[k // 64][two]
            bit = self.slots.dtype.type(k % 64)
            hits = np.add.reduceat((masks >> bit & 1).astype(np.uint8), bounds, dtype=np.int64)[::2] if len(first) else 0
            filled = np.mean(self.slots[k // 64] >> bit & 1)
            shares[k] = np.where(n > 0, np.clip((hits / np.maximum(n, 1) - filled**2) / (1 - filled**2), 0, 1), 0)
        return shares


def fit(labelled: DataFrame, per_language: int = 2000, most_grams: int = 50_000) -> LanguageFilters:
    """Learn filters from (doc_id, text, lang) on a sample of about ``per_language`` texts each.

    A language's filter holds an n-gram if it is among the language's ``most_grams`` most
    frequent ones and at least a third as frequent there as in any other language.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows, key=lambda name: (-rows[name], name))
    chosen = F.lit(False)
    for name in languages:
        chosen |= (F.col("lang") == name) & in_sample(F.col("doc_id"), rows[name], per_language)

    def count(batches):
        for batch in batches:
            grams, first, n = _grams(batch.column("text"))
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                own = [grams[a : a + k] for a, k in zip(first[names == name], n[names == name])]
                found, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found)), pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                )

    sample = labelled.where(chosen).select(_padded(F.col("text")).alias("text"), "lang")
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = Window.partitionBy("lang")
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(total))
    counts = counts.withColumn("place", F.row_number().over(total.orderBy(F.desc("n"), "gram")))
    typical = F.col("share") * 3 >= F.max("share").over(Window.partitionBy("gram"))
    kept = counts.withColumn("typical", typical).where(F.col("typical") & (F.col("place") <= most_grams))
    kept = kept.select("lang", "gram").toPandas()

    kind = np.uint8 if len(languages) <= 8 else np.uint64
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), kind)
    for k, name in enumerate(languages):
        for slot in _slots(kept["gram"][kept["lang"] == name].to_numpy(np.int64)):
            slots[k // 64][slot] |= kind(1 << k % 64)
    return LanguageFilters(languages, slots)


def _asked(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    """What a prediction needs of each text, beside other columns."""
    small_batches(docs.sparkSession)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(*others, _padded(F.col(text_col)).alias("text"), has_letter)


def _predicted(batch: pa.RecordBatch, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and coverage of each text of a batch."""
    names = np.array([*filters.languages, UNKNOWN], object)
    shares = filters.coverage(batch.column("text"))
    known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(filters.languages) > 0)
    best = np.where(known, shares.argmax(0) if len(shares) else 0, len(filters.languages))
    cover = np.where(known, shares.max(0, initial=0), 0.0)
    return names[best], cover / np.maximum(shares.sum(0), 1e-9), cover


def languages_of(
    docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict the language of every text.

    Returns (doc_id, lang_pred, score, coverage): score is the winner's share of all
    languages' coverage, coverage the share of the text's n-grams typical for it. Texts
    that are null or without a letter, and all texts if no language was learned, are
    ``und`` with score 0. Ties go to the language with more training texts.
    """

    def predict(batches):
        for batch in batches:
            language, score, cover = _predicted(batch, filters)
            columns = [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score), pa.array(cover)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "coverage"])

    asked = _asked(docs, text_col, F.col(id_col).cast("long").alias("doc_id"))
    return asked.mapInArrow(predict, "doc_id long, lang_pred string, score double, coverage double")


def held_out(id_col: str = "doc_id") -> Column:
    """The fixed quarter of documents that no language model here learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def without_language_dropped(docs: DataFrame, min_coverage: float = 0.15) -> DataFrame:
    """Drop documents whose text is in none of the languages that the table's labels name.

    These have no letter, or hardly any n-gram typical for a language. All columns stay.
    """
    filters = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))

    def keep(batches):
        for batch in batches:
            language, _, cover = _predicted(batch, filters)
            yield batch.filter(pa.array((language != UNKNOWN) & (cover >= min_coverage))).select(["row"])

    asked = _asked(docs, "text", F.struct("*").alias("row"))
    return asked.mapInArrow(keep, asked.select("row").schema).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of the whole table of documents, learned from three quarters of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    told = languages_of(docs, fit(docs.where(~held_out()).select("doc_id", "text", "lang")))
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "coverage")
