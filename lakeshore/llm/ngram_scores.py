"""Language-model scores from the corpus's own n-gram counts, with stupid backoff.

Counting and scoring are relational. Documents are dealt into blocks; each block lists its
different n-grams with their counts, and these lists are dealt by hash into buckets, where
the counts of the whole corpus add up. The totals are joined back to the blocks that asked
for them, and each block sums the scores of its documents. Rows carry lists of hashes rather
than single n-grams, so a frequent n-gram is one entry per block wherever it goes. Empty lists
are not sent, so there are never more rows than n-grams, however many blocks a corpus has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import BYTE_VALUES, WordHasher, distinct, runs, text_bytes, texts_of

BLOCK_BYTES = 8 << 20
# Bits of a hash that tell the n-grams of one bucket apart. Buckets hold a few million n-grams at
# any size of the corpus, so about one in ten million shares its count with another.
BUCKET_BITS = 44


def planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones and so on.

    The upper bytes of small values are runs of zeros that way, which shuffles compress to nothing.
    """
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for x in data]


def _grams(texts: pa.ChunkedArray, order: int, spare: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all runs of 1 to ``order`` words of a block, and each text's first word.

    Hashes go without their ``spare`` lowest bits. Runs that reach into the next text are counted
    out by the hash 0.
    """
    words, first = WordHasher()(texts.combine_chunks())
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    grams = [runs(words, n) >> np.uint64(spare) for n in range(1, order + 1)]
    for n, hashes in enumerate(grams, 1):
        hashes[left[: len(hashes)] < n] = 0
    return grams, first


def _word_count(texts: DataFrame) -> int:
    def count(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            solid = BYTE_VALUES[data] > 0
            begins = solid & ~np.append(False, solid[:-1])
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[heads] = solid[heads]
            yield pa.RecordBatch.from_arrays([pa.array([int(begins.sum())])], ["n"])

    return texts.select("text").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def backoff_scores(
    docs: DataFrame, backoff: float = 0.4, least: int = 2, id_col: str = "doc_id", text_col: str = "text", order: int = 3
) -> DataFrame:
    """Score every text under the model of all texts with n-grams of up to ``order`` words.

    A word scores count(n-gram) / count(n-gram without the word) for the longest n-gram ending
    in it that occurs ``least`` times in the corpus, and in the end its own share of all words.
    Each step to a shorter n-gram costs the factor ``backoff``; the first words of a text start
    with what they have before them. Returns (doc_id, n_words, score, mean_score): natural
    logarithms summed over the text and per word. Null, empty and blank texts have no words
    and score 0. Repeated rows are counted and scored like all others.
    """
    texts = texts_of(docs, id_col, text_col)
    total = _word_count(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    spare = max(0, 65 - BUCKET_BITS - n.bit_length())
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).groupBy("block")

    def ask(key, rows):
        grams = np.concatenate(_grams(rows.column("text"), order, spare)[0])
        grams.sort()
        new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
        grams, counts = grams[new], np.diff(new, append=len(grams))
        bucket = (grams >> np.uint64(32 - spare)) * np.uint64(n) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        lists = [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(bucket)))]
        columns = [
            pa.array(bucket[starts].astype(np.int32)),
            pa.array([key[0].as_py()] * len(starts), pa.int32()),
            pa.array([planes(np.diff(grams[x], prepend=np.uint64(0))) for x in lists], pa.binary()),
            pa.array([planes(counts[x]) for x in lists], pa.binary()),
        ]
        return pa.table(columns, ["bucket", "block", "grams", "counts"])

    def add_up(rows):
        lists = [np.cumsum(gaps) for gaps in from_planes(rows.column("grams").to_pylist())]
        ends = np.cumsum([len(x) for x in lists])
        grams = np.concatenate(lists)
        del lists
        entry = np.searchsorted(distinct(grams), grams)
        totals = np.bincount(entry, np.concatenate(from_planes(rows.column("counts").to_pylist())))
        answers = [planes(totals[x]) for x in np.split(entry, ends[:-1])]
        return pa.table([rows.column("block"), rows.column("bucket"), pa.array(answers, pa.binary())], ["block", "bucket", "totals"])

    def score(rows, answers):
        grams, first = _grams(rows.column("text"), order, spare)
        parts = from_planes(answers.sort_by("bucket").column("totals").to_pylist())
        counts = np.concatenate([np.empty(0), *parts])
        every = distinct(np.concatenate(grams))
        seen = [counts[np.searchsorted(every, x)] for x in grams]
        length = np.diff(first)
        before = np.minimum(np.arange(len(grams[0])) - np.repeat(first[:-1], length), order - 1)
        scores = np.log(seen[0] / total) + np.log(backoff) * before
        for n in range(1, order):
            at = np.flatnonzero((seen[n] >= least) & (grams[n] > 0))
            scores[at + n] = np.log(seen[n][at] / seen[n - 1][at]) + np.log(backoff) * (before[at + n] - n)
        sums = np.diff(np.append(0, np.cumsum(scores))[first])
        columns = [rows.column("doc_id"), pa.array(length), pa.array(sums), pa.array(sums / np.maximum(length, 1))]
        return pa.table(columns, ["doc_id", "n_words", "score", "mean_score"])

    asked = blocks.applyInArrow(ask, "bucket int, block int, grams binary, counts binary")
    answered = asked.groupBy("bucket").applyInArrow(add_up, "block int, bucket int, totals binary").groupBy("block")
    return blocks.cogroup(answered).applyInArrow(score, "doc_id long, n_words long, score double, mean_score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole table of documents under their own trigram model."""
    return backoff_scores(spark.read.parquet(f"{folder}/documents.parquet"))
