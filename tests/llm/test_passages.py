"""Repeated passages planted in made-up documents, and all exact ones in the test tables."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from lakeshore.llm.passages import compact_windows, document_passages, repeated_passages, shared_stretches

pick = random.Random(9)


def prose(n):
    return [f"w{pick.randrange(3000)}" for _ in range(n)]


def test_compact_windows_are_the_wide_nodes():
    hashes = np.random.default_rng(4).integers(0, 1 << 62, 300).astype(np.uint64)

    def nodes(a, b):
        if b - a < 12:
            return []
        k = a + int(np.argmin(hashes[a:b]))
        return [k, *nodes(a, k), *nodes(k + 1, b)]

    assert sorted(compact_windows(hashes, np.array([0, 90]), np.array([90, 300]), 12)) == sorted(nodes(0, 90) + nodes(90, 300))


def test_thinly_covered_ends_do_not_cost_a_passage():
    shared = np.zeros(100, bool)
    shared[:46] = shared[[56, 67, 78]] = True
    (start, end), = shared_stretches(shared, 50, 80)
    assert start == 0 and 50 <= end < 83
    assert shared_stretches(shared[:46], 50, 80) == [(0, 50)] and shared_stretches(shared[1:46], 50, 80) == []


def test_planted_passages(spark):
    exact, edited, short = prose(60), prose(100), prose(30)
    variant = [w if k % 30 != 15 else "other" for k, w in enumerate(edited)]
    docs = {1: prose(80) + exact + prose(9), 2: exact + prose(200), 7: prose(5) + exact, 3: prose(40) + edited, 4: variant, 5: short + prose(90), 6: prose(90) + short}
    schema = "doc_id long, text string, other_id string, passage int"
    df = spark.createDataFrame([*((k, " ".join(t), None, 1) for k, t in docs.items()), (8, None, "x", 1), (9, "", "x", 1), (None, "a", "x", 1)], schema)
    found = {r.doc_id: (r.start_word, r.end_word) for r in repeated_passages(df.unionByName(df)).collect()}
    assert found == {1: (80, 140), 2: (0, 60), 7: (5, 65), 3: (40, 140), 4: (0, 100)}
    assert repeated_passages(df.limit(0)).collect() == []


def test_widespread_phrases_hide_no_partner(spark):
    """Ten passages, each in two documents; many others hold one half of them."""
    phrases = [prose(25) for _ in range(5)]
    docs = [prose(60) + phrases[k % 5] + prose(60) for k in range(200)]
    want = {}
    for k, (x, y) in enumerate(combinations(phrases, 2)):
        for doc, before in ((9 * k + 5, 30), (9 * k + 105, 40)):
            docs[doc] = prose(before) + x + y + prose(30)
            want[doc] = (before, before + 50)
    df = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id long, text string")
    assert {r.doc_id: (r.start_word, r.end_word) for r in repeated_passages(df).collect()} == want


def test_all_exact_passages_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts, holders = {}, {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or "").split()
        texts[r.doc_id] = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        for k in range(len(words) - 49):
            holders.setdefault(hash(tuple(words[k : k + 50])), set()).add(r.doc_id)
    want = {i for ids in holders.values() if len(ids) > 1 for i in ids}
    found = document_passages(spark, folder).collect()
    assert want and want <= {r.doc_id for r in found}
    shingles = Counter(s for own in texts.values() for s in set(own))
    for r in found:
        own = texts[r.doc_id][r.start_word : r.end_word - 4]
        assert r.end_word - r.start_word >= 50 and 2 * sum(shingles[s] > 1 for s in own) >= len(own)


def test_both_sides_of_the_comparison_share_one_shuffle_of_the_texts(spark):
    passage = prose(80)
    docs = spark.createDataFrame([(i, f"{prose(30)} {passage} {prose(30)}") for i in range(4)], "doc_id long, text string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeated_passages(docs)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in found.collect()} == {0, 1, 2, 3}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("ReusedExchange") == 1
