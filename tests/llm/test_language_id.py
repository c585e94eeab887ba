"""Language identification on held-out documents and odd rows."""

from lakeshore.llm.language_id import document_languages, fit, languages_of, without_language_dropped


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    told = document_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert told.count() == docs.count()
    rows = told.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    learned = [(k, "the thing that they think" if k % 2 else "der schöne schnee schmilzt", "en" if k % 2 else "de", None) for k in range(40)]
    filters = fit(spark.createDataFrame([*learned, (50, None, "en", None), (51, "x", None, None)], schema))
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "É"), (5, "they think " * 50_000), (6, "Schnee"), (None, "the"), (6, "Schnee")]
    df = spark.createDataFrame([(*r, "zz", "x") for r in rows], schema)
    found = languages_of(df, filters).collect()
    assert all(0 <= r.score <= 1 and (r.score == 0 or r.lang_pred != "und") for r in found)
    told = [(r.doc_id, r.lang_pred) for r in found]
    assert [x for x in told if x[0] in (1, 2, 3)] == [(1, "und"), (2, "und"), (3, "und")]
    assert dict(told)[4] in ("de", "en") and dict(told)[5] == "en" and dict(told)[None] == "en"
    assert told.count((6, "de")) == 2
    nothing = fit(df.limit(0))
    assert {r.lang_pred for r in languages_of(df, nothing).collect()} == {"und"}
    assert languages_of(df.limit(0), filters).collect() == []


def test_many_languages_share_the_filters(spark):
    rows = [(k, f"{chr(0x4E00 + k)}{chr(0x5E00 + k)} " * 5, f"l{k:02}") for k in range(70)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in languages_of(df, fit(df)).collect()} == {k: lang for k, _, lang in rows}


def test_texts_without_language_are_dropped(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    junk = docs.limit(3).selectExpr("doc_id + 1000000 doc_id", "'12 34 !!' text", "lang", "source", "n_chars")
    kept = without_language_dropped(docs.unionByName(junk))
    assert kept.columns == docs.columns and kept.where("doc_id >= 1000000").count() == 0
    assert kept.count() == docs.where("text rlike '[A-Za-z]'").count()
