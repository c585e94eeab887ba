"""Backoff scores against counting in plain Python."""

from collections import Counter
from math import isclose, log

from lakeshore.llm import ngram_scores
from lakeshore.llm.ngram_scores import backoff_scores, document_scores


def split(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ")


def check(rows, texts, order=3):
    lists = [[w for w in split(t) if w] for _, t in texts]
    counts = Counter(tuple(x[k : k + n]) for x in lists for n in range(1, order + 1) for k in range(len(x) - n + 1))
    size = sum(map(len, lists))
    want = []
    for (i, _), x in zip(texts, lists):
        total = 0.0
        for k in range(len(x)):
            start = longest = max(0, k - order + 1)
            while start < k and counts[tuple(x[start : k + 1])] < 2:
                start += 1
            total += log(0.4) * (start - longest) + log(counts[tuple(x[start : k + 1])] / (counts[tuple(x[start:k])] if start < k else size))
        want.append((i or -1, len(x), total))
    found = sorted((r.doc_id or -1, r.n_words, r.score) for r in rows)
    assert len(found) == len(want)
    assert all(a[:2] == b[:2] and isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(found, sorted(want)))


def test_odd_rows_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 40)
    texts = [(1, "a b c a b"), (2, None), (3, ""), (4, " \n"), (5, "A"), (6, "b c a"), (6, "b c a"), (7, "é x"), (None, "c a b"), (8, "q " * 50_000)]
    df = spark.createDataFrame([(*t, 1, b"") for t in texts], "doc_id long, text string, block int, grams binary")
    for order in (1, 2, 3, 5):
        check(backoff_scores(df, order=order).collect(), texts, order)
    assert backoff_scores(df.limit(0)).collect() == [] and backoff_scores(df.where("doc_id = 2")).first().score == 0


def test_longer_context_tells_texts_apart(spark):
    """The pairs "b c" and "b e" are about as frequent, but only "c" follows "a b" often."""
    texts = [*((k, "a b c") for k in range(3)), *((k, "d b e") for k in range(3, 6)), (6, "a b c"), (7, "a b e")]
    df = spark.createDataFrame([*texts, (8, "d b e")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in backoff_scores(df).collect()}
    assert scores[6] > scores[7] + 0.5


def test_documents(spark, small_dir):
    texts = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    check(document_scores(spark, small_dir).collect(), texts)
