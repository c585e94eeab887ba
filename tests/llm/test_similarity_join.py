"""The shingle join against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from lakeshore.llm.similarity_join import (
    cell_counts,
    document_groups,
    jaccard_groups,
    may_be_similar,
    near_duplicates_dropped,
)

SCHEMA = "doc_id long, text string, n long, node string, label string"


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        lowered = lowered.replace(white, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(sets[i]), root(i)) for i in ids}


def result(df):
    rows = df.collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}, len(rows)


@pytest.mark.parametrize("crowd", [40, 2])
def test_matches_brute_force_on_edited_copies(spark, crowd):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    passage = [pick.choice(words) for _ in range(12)]
    rows = []
    for base in range(25):
        text = [pick.choice(words) for _ in range(pick.choice([4, 6, 9, 30, 80]))] + passage * (base % 2)
        for _ in range(pick.choice([1, 2, 5, 12])):
            copy = list(text)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    df = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    found, n = result(jaccard_groups(df, crowd=crowd))
    assert n == len(rows) and found == brute_force(rows)


def test_odd_rows(spark):
    rows = [
        (1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo "), (6, "two one"),
        (7, "é" * 20_000 + " a b c d e f"), (8, "x " * 30_000), (9, "x x x x x x"), (10, "x x x x x x"),
    ]
    df = spark.createDataFrame([(*r, None, None, "z") for r in rows], SCHEMA)
    found, _ = result(jaccard_groups(df))
    assert found == brute_force(rows)
    repeated = jaccard_groups(df.unionByName(df)).collect()
    assert len(repeated) == 20 and {r.component_id for r in repeated if r.doc_id == 5} == {4}
    assert jaccard_groups(df.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text), (2, text + " end"), (2, text + " end"), (9, "other words"), (None, "no id"), (5, None)]
    df = spark.createDataFrame([(*r, 4, "x", None) for r in rows], SCHEMA)
    kept = near_duplicates_dropped(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 5, 9]


def test_matches_brute_force_on_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found, _ = result(document_groups(spark, small_dir))
    assert found == brute_force(rows)


@pytest.mark.parametrize("n", [1, 30, 250, 520, 3000])
def test_cell_counts_never_rule_out_similar_sets(n):
    draw = np.random.default_rng(n)
    pool = np.unique(draw.integers(0, 1 << 64, 2 * n, np.uint64, endpoint=False))
    for shared in range(0, n + 1, max(1, n // 20)):
        x, y = pool[:n], pool[n - shared : 2 * n - shared]
        similar = 100 * shared >= 80 * (len(x) + len(y) - shared)
        assert may_be_similar(cell_counts(x), cell_counts(y), 80) or not similar
    assert n < 250 or not may_be_similar(cell_counts(pool[:n]), cell_counts(pool[n // 2 : n // 2 + n]), 80)


def test_rows_that_share_an_id_are_compared_by_their_own_texts(spark):
    first, second = (" ".join(f"{name}{k}" for k in range(60)) for name in ("a", "b"))
    rows = [(7, first), (7, second), (8, second + " end"), (9, first + " end"), (None, second + " more")]
    df = spark.createDataFrame([(*r, 4, "x", None) for r in rows], SCHEMA)
    assert {r.component_id for r in jaccard_groups(df).collect()} == {7}
    # Of two rows with one id, only the one that is a copy goes.
    rows = [(1, first), (7, second), (7, first + " end"), (7, first + " end"), (9, second + " end"), (3, None), (3, None)]
    kept = near_duplicates_dropped(spark.createDataFrame([(*r, 4, "x", None) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, first), (7, second)] and len(kept) == 3
