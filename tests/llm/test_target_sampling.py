"""Importance resampling against a plain count of every feature."""

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

from lakeshore.llm.target_sampling import documents_like_benchmark, importance

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(docs, target, percent=10, order=1, buckets=10_000, least=20, seed="2024"):
    def features(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        return len(words), [crc32(" ".join(words[k : k + n]).encode()) % buckets for n in range(1, order + 1) for k in range(len(words) - n + 1)]

    held = [(doc, *features(text)) for doc, text in docs]
    s, t = Counter(b for *_, found in held for b in found), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    out = {}
    for doc, words, found in held:
        weight = sum(floor(1000 * log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), words]
    order_of = sorted((-row[2], doc) for doc, row in out.items() if row[3] >= least)
    ranks = {doc: k + 1 for k, (_, doc) in enumerate(order_of[: len(order_of) * percent // 100])}
    return {doc: (*row[:3], ranks.get(doc)) for doc, row in out.items()}


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_matches_plain_counts_on_awkward_texts(spark):
    texts = [None, "", "!?", "One two", "İstanbul éa 9", "a\nb\0c", "x", *(f"{'oak elm fir ' * (k % 9)} {'ash yew' * k} w{k}" for k in range(80)), "big " * 50_000]
    docs = list(enumerate(texts))
    target = ["oak elm", "elm fir oak", None, "w7"]
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, rank string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for order, percent in ((1, 10), (3, 50)):
        assert found(importance(df, wanted, percent, order, 500)) == brute_force(docs, target, percent, order, 500)
    assert found(importance(df.limit(0), wanted)) == {}
    assert found(importance(df, wanted.limit(0)))[0][:2] == (0, 0)


def test_repeated_rows_are_drawn_each(spark):
    df = spark.createDataFrame([(k, "oak elm " * 15) for k in (1, 1, 2, None, None)], "doc_id long, text string")
    ranks = [r["rank"] for r in importance(df, df.select("text"), percent=80).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4]


def test_matches_plain_counts_on_documents(spark, small_dir):
    docs, target = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.collect()])
    assert found(documents_like_benchmark(spark, small_dir)) == want
