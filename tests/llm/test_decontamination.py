"""Benchmark passages planted in made-up documents."""

import random

import numpy as np

from lakeshore.llm.decontamination import benchmark_overlaps, benchmark_passages, contaminated_dropped, passages

pick = random.Random(3)
WORDS = [f"w{k}" for k in range(400)]


def prose(n):
    return [pick.choice(WORDS) for _ in range(n)]


def test_substitutions_are_tolerated_and_clean_texts_left_alone(spark):
    items = [prose(n) for n in (40, 25, 14, 9, 5)]
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(items[0])]
    docs = {
        1: prose(30) + items[0] + prose(30), 2: prose(7) + changed, 3: items[1][3:20] + prose(50), 4: items[2], 5: prose(9) + items[3] + prose(2),
        10: prose(5000), 11: items[0][:7] + prose(40), 12: items[4], 13: [], 14: items[3][:8] + prose(9), 15: ["x"] * 50_000,
    }
    schema = "doc_id long, text string, item_id string, words int"
    df = spark.createDataFrame([*((k, " ".join(t), "a", 1) for k, t in docs.items()), (16, None, None, None)], schema)
    bench = spark.createDataFrame([*((k, " ".join(t).upper()) for k, t in enumerate(items)), (9, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.end_word, r.same_words) for r in benchmark_overlaps(df, bench).collect()}
    assert found[1, 0] == (30, 70, 40) and found[3, 1] == (0, 17, 17) and found[4, 2] == (0, 14, 14) and found[5, 3] == (9, 18, 9)
    assert found[2, 0][:2] == (7, 47) and found[12, 4] == (0, 5, 5) and {d for d, _ in found} == {1, 2, 3, 4, 5, 12}
    kept = contaminated_dropped(df.unionByName(df), bench)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted([10, 11, 13, 14, 15, 16] * 2)
    assert benchmark_overlaps(df.limit(0), bench).collect() == [] and benchmark_overlaps(df, bench.limit(0)).collect() == []


def test_every_passage_of_short_long_and_repetitive_items_is_reported(spark):
    long, short = prose(60), ["only", "these", "three"]
    docs = {
        1: long[:20] + prose(40) + long[40:] + prose(5) + long,
        2: short + prose(4) + short + short + short[:2],
        3: ["same"] * 50_000 + prose(3),
        4: long[:15] + prose(25) + long[40:],
    }
    texts = spark.createDataFrame([(k, " ".join(t)) for k, t in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate((long, short, ["same"] * 30))], "item_id long, text string")
    found = sorted(tuple(r) for r in benchmark_overlaps(texts, items).collect())
    exact = [r for r in found if r[:2] != (1, 0) and r[:2] != (4, 0)]
    assert exact == [(2, 1, 0, 3, 3), (2, 1, 7, 10, 3), (2, 1, 10, 13, 3), (3, 2, 0, 50_000, 50_000)]
    for doc, passages_in_it in ((1, [(0, 20), (60, 80), (85, 145)]), (4, [(0, 15), (40, 60)])):
        rows = [r for r in found if r[0] == doc]
        assert len(rows) == len(passages_in_it)
        assert all(r[2] <= a and b <= r[3] < b + 6 for r, (a, b) in zip(rows, passages_in_it))


def test_passages_cover_every_word_that_a_plain_search_finds():
    draw = np.random.default_rng(5)
    for _ in range(300):
        item = draw.integers(0, 9, draw.integers(4, 30)).astype(np.uint64)
        words = draw.integers(0, 9, draw.integers(1, 60)).astype(np.uint64)
        at = int(draw.integers(0, len(words)))
        words[at : at + len(item)] = item[: len(words) - at]
        shifts, least = range(1 - len(item), len(words)), min(6, len(item))
        found = passages(words, item, shifts, 100, least)
        covered = {k for a, b, _ in found for k in range(a, b)}
        runs = [(a, a + least) for a in range(len(words) - least + 1) for k in range(len(item) - least + 1) if (words[a : a + least] == item[k : k + least]).all()]
        assert covered == {k for a, b in runs for k in range(a, b)} and all(same == b - a for a, b, same in found)


def test_every_exact_passage_in_the_documents_is_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, bench = (spark.read.parquet(f"{folder}/{name}.parquet").select("*").collect() for name in ("documents", "benchmark"))
    exact = {d.doc_id for d in docs for b in bench if b.text and len(b.text.split()) >= 12 and b.text in (d.text or "")}
    found = {r.doc_id for r in benchmark_passages(spark, folder).collect()}
    assert exact and exact <= found and len(found) < 0.1 * len(docs)
