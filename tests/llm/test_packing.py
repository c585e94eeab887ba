"""Packing: exact round trip of ids, gapless sequences and a near-minimal number of them."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakeshore.llm.packing import byte_encoder, combinations, pack, packed_documents, sequences

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    texts = ["a<|endoftext|>b", "it's  two\n\n lines\t", "é😀 x  y", "12 3a", "", " ", "a" * 3000, "\x1c \x85 don'T"]
    encoder = byte_encoder(FILE)
    assert [[*encoder.encode(t, allowed_special="all"), 2] for t in texts] == reference_ids(texts)


def check_layout(rows, room):
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= room
    total = sum(r.length for r in rows)
    return len(used), -(-total // room)


def test_pieces_join_to_the_documents(spark):
    texts = ["short", None, "", "two words", "two words", "word " * 40, "é" * 100, "a b c d e f g h i j k l m n o", "a" + " " * 1_000_000 + "b"]
    df = spark.createDataFrame([(k if k != 3 else None, t, 1, b"x") for k, t in enumerate(texts)], "doc_id long, text string, offset int, ids binary")
    packed = pack(df, length=16)
    rows = packed.collect()
    check_layout(rows, 16)
    for k, want in enumerate(reference_ids(texts)):
        own = sorted((r for r in rows if r.doc_id == (k if k != 3 else None)), key=lambda r: r.piece)
        assert [r.piece for r in own] == [*range(len(own))] and all(r.length == 16 for r in own[1:])
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in rows)
    assert pack(df.limit(0)).collect() == []


def test_documents_fill_their_sequences(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = packed_documents(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").limit(40).collect()
    for doc, ids in zip(docs, reference_ids([d.text for d in docs])):
        for r in (r for r in rows if r.doc_id == doc.doc_id):
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    n, least = check_layout(rows, 1024)
    assert n <= least * 1.02 + 1


def test_combinations_use_every_piece_once():
    counts = {n: (n * 7919) % 50 + 1 for n in range(1, 1025)}
    used = {}
    for chosen, times in combinations(counts, 1024):
        assert sum(n * k for n, k in chosen.items()) <= 1024
        for n, k in chosen.items():
            used[n] = used.get(n, 0) + k * times
    assert used == counts
