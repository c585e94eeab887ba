"""Text quality from a small convolutional network over bytes.

Learned filters slide over overlapping chunks that together cover the whole document. The
strongest answer of each filter in a chunk is kept, the chunk's answers are weighed into one
value, and the mean over all chunks gives the document's probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import in_sample, small_batches, text_bytes

CHUNK, STEP = 256, 192
TAPS, CHANNELS, FILTERS = 7, 6, 16
BLOCK = 1 << 16


def _chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of overlapping chunks over all places where a filter fits."""
    length = np.diff(offsets) - (TAPS - 1)
    n = 1 + np.maximum(0, -(-(length - CHUNK) // STEP))
    text = np.repeat(np.arange(len(n)), n)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    return start, np.minimum(start + CHUNK, offsets[text] + length[text]), text


@dataclass
class ByteNetwork:
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """What each filter says at each place."""
        seen = np.lib.stride_tricks.sliding_window_view(self.bytes[data], TAPS, axis=0)
        return seen.reshape(len(seen), -1) @ self.filters + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of every text, from all of its chunks."""
        data, offsets = text_bytes(texts)
        if len(offsets) == 1:
            return np.empty(0)
        start, end, text = _chunks(offsets)
        values = np.empty(len(start))
        first = 0
        while first < len(start):
            last = max(first + 1, int(np.searchsorted(end, start[first] + BLOCK)))
            answers = self.answers(data[start[first] : end[last - 1] + TAPS - 1])
            bounds = np.stack([start[first:last], end[first:last]], 1).ravel() - start[first]
            answers = np.concatenate([answers, answers[-1:]])
            strongest = np.maximum.reduceat(answers, bounds)[::2]
            values[first:last] = np.maximum(strongest, 0) @ self.out + self.shift
            first = last
        mean = np.bincount(text, values) / np.bincount(text)
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def fit(data: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> ByteNetwork:
    """Learn the network from chunks of bytes (one row each) and their labels by Adam."""
    draw = np.random.default_rng(11)
    weights = [
        draw.normal(0, 0.5, (256, CHANNELS)), draw.normal(0, 0.2, (CHANNELS * TAPS, FILTERS)), np.zeros(FILTERS),
        draw.normal(0, 0.2, FILTERS), np.zeros(1),
    ]
    weights = [w.astype(np.float32) for w in weights]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(data))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            codes, step = data[rows], step + 1
            letters, filters, bias, out, shift = weights
            seen = np.lib.stride_tricks.sliding_window_view(letters[codes], TAPS, axis=1).reshape(len(rows), -1, CHANNELS * TAPS)
            answers = seen @ filters + bias
            best = answers.argmax(1)
            strongest = np.take_along_axis(answers, best[:, None], 1)[:, 0]
            active = np.maximum(strongest, 0)
            wrong = (1 / (1 + np.exp(-(active @ out + shift))) - labels[rows]) / len(rows)
            back = wrong[:, None] * out * (strongest > 0)
            chosen = seen[np.arange(len(rows))[:, None], best]
            to_bytes = np.zeros_like(letters)
            spread = (back[:, :, None] * filters.T).reshape(len(rows), FILTERS, CHANNELS, TAPS)
            places = codes[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(TAPS)]
            np.add.at(to_bytes, places, spread.swapaxes(2, 3))
            slopes = [to_bytes, np.einsum("bfi,bf->if", chosen, back), back.sum(0), wrong @ active, wrong.sum(keepdims=True)]
            pace = rate * (1 - epoch / epochs)
            for k, slope in enumerate(slopes):
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope**2
                weights[k] = weights[k] - pace * (speed[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-7)
    weights = [w.astype(np.float32) for w in weights]
    return ByteNetwork(*weights[:4], float(weights[4][0]))


def _padded(text: Column) -> Column:
    """Text with zero bytes behind it, so that a filter fits even an empty one."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\0" * TAPS))


def learned(labelled: DataFrame, most_texts: int = 4000, per_text: int = 4) -> ByteNetwork | None:
    """Fit a network on (doc_id, text, quality).

    It learns from a fixed sample of about ``most_texts`` texts and up to ``per_text`` chunks,
    evenly spread over each. Without labelled texts there is no network.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.where("quality is not null")
    chosen = rows.where(in_sample(F.col("doc_id"), rows.count(), most_texts))

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            start, end, text = _chunks(offsets)
            low = np.searchsorted(text, np.arange(len(batch)))
            high = np.searchsorted(text, np.arange(len(batch)), side="right")
            taken = [k for a, b in zip(low, high) for k in np.unique(np.linspace(a, b - 1, per_text).astype(int))]
            chunks = [data[start[k] : end[k] + TAPS - 1].tobytes().ljust(CHUNK + TAPS - 1, b"\0") for k in taken]
            labels = batch.column("quality").to_numpy(zero_copy_only=False)[text[taken]]
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary()), pa.array(labels, pa.int32())], ["chunk", "quality"])

    sample = chosen.select(_padded(F.col("text")).alias("text"), F.col("quality").cast("int").alias("quality"))
    found = sample.mapInArrow(cut, "chunk binary, quality int").toPandas()
    if not len(found):
        return None
    data = np.frombuffer(b"".join(map(bytes, found["chunk"])), np.uint8).reshape(len(found), -1)
    return fit(data, found["quality"].to_numpy(np.float32))


def quality_scores(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability that a text is good, over its whole length.

    Null texts count as empty. Without a network, every score is 0.5.
    """
    small_batches(docs.sparkSession)

    def score(batches):
        for batch in batches:
            scores = network.scores(batch.column("text")) if network else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    asked = docs.select(F.col(id_col).cast("long").alias("doc_id"), _padded(F.col(text_col)).alias("text"))
    return asked.mapInArrow(score, "doc_id long, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The fixed fifth of documents that the network never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole table of documents, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    told = quality_scores(docs, learned(docs.select("doc_id", "text").join(labels, "doc_id")))
    return told.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
