"""Licence phrases against a plain search, and notices that were altered."""

import re

from lakeshore.llm.license_notices import PHRASES, document_licenses, license_notices

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    found = [(k, p.label) for p in PHRASES for k in range(len(words)) if words[k : k + len(p.text.split())] == p.text.split()]
    places = [k for k, _ in found] or [None]
    return len(words), len(found), min(places), max(places), ",".join(sorted({label for _, label in found}))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id]), r
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_matches_a_plain_search_on_awkward_texts(spark):
    texts = [
        None, "", " ", "cc", "CC-BY", "cc by cc by", "by cc", "All rights reserved. all Rights, reserved!", "all rights all rights reserved",
        "GENERAL PUBLIC LICENSE", "general public licenses", "é cc by", "écc by", "cc by", "İcc by", "😀 cc by", "x " * 60_000 + "cc by", "cc by " * 20_000, "a" * 300_000,
    ]
    texts = dict(enumerate(texts))
    df = spark.createDataFrame([(k, t, "x", 1, None) for k, t in texts.items()], "doc_id long, text string, label string, words int, text_key string")
    check(license_notices(df).collect(), texts)
    assert license_notices(df.limit(0)).collect() == []


def test_altered_notices_are_found_and_others_not(spark):
    rows = [
        (1, "Kindly distributed under the MIT License, see below", "mit"),
        (2, "Permission is hereby granted, free of charge, to each person obtaining a copy of this fine software", "mit"),
        (3, "Licensed under the Apache License (the License), Version 2.0", "apache"),
        (4, "Released under the watchful eye of the MIT board", ""),
        (5, "This work is licensed under the GNU General Public License, version 3.", "gpl"),
        (6, "Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
        (7, "We were granted leave to use the forms with or without the terms of the house", ""),
        (None, "cc by", "cc-by"),
        (1, "no notice here", ""),
        (5, "This work is licensed under the GNU General Public License, version 3.", "gpl"),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.labels) for r in license_notices(df).collect()))
    assert got == sorted((k or 0, want) for k, _, want in rows)


def test_no_python_runs_on_the_data(spark, small_dir):
    assert "Python" not in (plan := document_licenses(spark, small_dir)._jdf.queryExecution().toString()) and "Arrow" not in plan


def test_matches_a_plain_search_on_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        check(document_licenses(spark, folder).collect(), dict(map(tuple, docs)))
