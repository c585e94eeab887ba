"""Pack tokenized documents into training sequences of a fixed length.

The packing follows the minimum-bin-slack rule: for each sequence, a subset-sum over the
available lengths, kept as a bitset, finds the fullest feasible combination, which is then
removed. Only lengths matter for this, so the plan is made on the number of pieces of each
length, a table no longer than a sequence whatever the corpus holds, and a combination is
removed as often as its pieces last. Tasks then look up the places of their own pieces.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore.llm.blocks import saved, texts_of

# How the vocabulary file's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(path: str):
    """An encoder for a byte-level BPE vocabulary in a tokenizer's JSON file.

    It gives the ids of that tokenizer, several times as fast: ids are merge ranks there,
    and tiktoken merges by rank.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    # The file writes bytes as printable characters: those that print stand for themselves, the others count up from 256.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = tokenizer["model"]["vocab"]
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Tokens:
    """Token ids of texts; what the fast encoder cannot take, such as a million spaces in a row, the tokenizer itself encodes."""

    def __init__(self, path: str):
        self.path, self.fast, self.whole = path, byte_encoder(path), None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            self.whole = self.whole or Tokenizer.from_file(self.path)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(texts: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Tokenize documents and cut those longer than ``length``.

    Returns (doc_id, piece, start, length, ids, part, rank): ids are little-endian unsigned
    32-bit integers; rank counts the pieces of one length within the part of the table that
    one task wrote.
    """

    def pieces(batches):
        tokens, ranks, part = Tokens(tokenizer), Counter(), TaskContext.get().partitionId()
        names = ["doc_id", "piece", "start", "length", "ids", "part", "rank"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(tokens(text or ""), end_id).astype("<u4")
                start, stop = 0, len(ids) % length or length
                while start < len(ids):
                    n = stop - start
                    rows.append((doc, (start + length - 1) // length, start, n, ids[start:stop].tobytes(), part, ranks[n]))
                    ranks[n] += 1
                    start, stop = stop, stop + length
                if len(rows) > 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids binary, part int, rank long"
    return texts.mapInArrow(pieces, schema)


def fullest_combination(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``; longer pieces are preferred."""
    reached, steps = 1, []
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        left, share = min(counts[length], room // length), 1
        while left:
            share = min(share, left)
            steps.append((length, share, reached))
            reached |= reached << length * share & (2 << room) - 1
            left -= share
            share *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += share
            total -= length * share
    return chosen


def combinations(counts: dict[int, int], room: int) -> Iterator[tuple[Counter, int]]:
    """Sequence after sequence as (lengths, how often): the longest piece left with what fills it best."""
    left = dict(counts)
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination(left, room - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[n] // k for n, k in chosen.items())
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        yield chosen, times


def placed(pieces: DataFrame, room: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length, a part and a rank."""
    per_part = saved(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "packing")
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, its pieces in order fill one combination's slots after another's.
    given, slots, sequences = Counter(), [], 0
    for chosen, times in combinations(counts, room):
        offset = 0
        for length, share in sorted(chosen.items(), reverse=True):
            slots.append((length << 48 | given[length], share, sequences, offset))
            given[length] += share * times
            offset += length * share
        sequences += times
    first, share, sequence, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        key = length << 48 | rank
        slot = np.searchsorted(first, key, side="right") - 1
        copy, within = np.divmod(key - first[slot], share[slot])
        return pd.DataFrame({"sequence_id": sequence[slot] + copy, "offset": offset[slot] + within * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "rank")], "place.*")


def tokenized(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents; see ``token_pieces``.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_pieces(texts_of(docs, id_col, text_col), tokenizer, length, end_id)


def pack(docs: DataFrame, length: int = 1024, **options) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the rule finds.

    Every document ends with ``end_id``. Only longer documents are cut, and only their first
    piece may be shorter. Returns (doc_id, piece, start, length, ids, sequence_id, offset).
    Null texts count as empty and give one token; rows with null ids and repeated rows are
    packed like all others. ``options`` are those of ``tokenized``.
    """
    return placed(saved(tokenized(docs, length=length, **options), "packing"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), ids being little-endian 32-bit integers."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))


def piece_places(docs: DataFrame, length: int = 1024) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in their place."""
    pieces = tokenized(docs, length=length).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return placed(saved(pieces, "packing"), length).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the whole table of documents."""
    return piece_places(spark.read.parquet(f"{folder}/documents.parquet"))
