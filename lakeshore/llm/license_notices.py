"""Find licence notices in texts by letting runs of words vote for where a template lies.

Every run of words in a text is looked up among those of a few known notices. A hit says where
the notice would begin: at the run's place in the text less its place in the notice, its
diagonal. Hits of one notice pile up on one diagonal, or on neighbouring ones where words were
added or left out. Neighbouring diagonals are merged, and a stretch counts if it holds enough of
the notice's words. Short phrases must be there word for word, on one diagonal. Everything here
is Spark expressions; no Python runs on the data. Only hits are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.blocks import saved

# ASCII digits and letters and all other characters beyond ASCII, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
RUN = 3


@dataclass(frozen=True)
class Notice:
    """A label and the words that earn it; ``exact`` ones must stand in the text word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
)

# Customary notices, as authors are told to put them into their works.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2.0"),
    Notice("apache", "you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("bsd", "released under the bsd license"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    Notice("cc-by-nc", "licensed under cc by nc 4.0"),
    Notice("cc-by-sa", "licensed under cc by sa 4.0"),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mit", "released under the mit license"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("reserved", "no part of this publication may be reproduced without the prior permission of the publisher"),
)


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))


def _runs(words: Column, length: int) -> Column:
    """(place, length, hash) of every run of ``length`` words."""
    places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))

    def run(place: Column) -> Column:
        key = F.xxhash64(*(F.get(words, place + k) for k in range(length)))
        return F.struct(place.alias("place"), F.lit(length).alias("length"), key.alias("hash"))

    return F.coalesce(F.transform(places, run), F.expr("cast(array() as array<struct<place:int,length:int,hash:bigint>>)"))


def _template_runs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """The runs of all notices: a small table, whatever the corpus holds."""
    rows = [(number, n.label, n.exact, n.text) for number, n in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, text string").withColumn("notice_words", words_of(F.col("text")))
    runs = F.when(F.size("notice_words") < RUN, _runs(F.col("notice_words"), 2)).otherwise(_runs(F.col("notice_words"), RUN))
    return table.select("notice", "label", "exact", "notice_words", F.explode(runs).alias("r")).select(
        "notice", "label", "exact", F.size("notice_words").alias("notice_size"), F.col("r.place").alias("at"),
        F.col("r.length").alias("length"), F.col("r.hash").alias("hash"), F.expr("slice(notice_words, r.place + 1, r.length)").alias("run"),
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, words); rows that agree in the first two are equal."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), words_of(text).alias("words"))


def notice_spans(docs: DataFrame, notices: tuple[Notice, ...], slack: int = 2, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where notices stand in texts: (doc_id, text_key, label, exact, first, last, cover).

    ``first`` and ``last`` are the places of a span's first and last word, from 0, ``cover`` the share of the
    notice's words in it. Diagonals up to ``slack`` words apart are merged, and a span needs
    the share ``least`` and at most half as many words again as the notice. Equal rows give
    their spans once.
    """
    lengths = sorted({min(RUN, max(2, len(n.text.split()))) for n in notices})
    texts = _keyed(docs, id_col, text_col)
    runs = texts.select("doc_id", "text_key", "words", F.explode(F.concat(*(_runs(F.col("words"), k) for k in lengths))).alias("r"))
    known = F.broadcast(_template_runs(docs.sparkSession, notices)).alias("t")
    same = (F.col("r.hash") == F.col("t.hash")) & (F.col("r.length") == F.col("t.length"))
    hits = runs.join(known, same & (F.expr("slice(words, r.place + 1, r.length)") == F.col("run")))
    votes = hits.groupBy("doc_id", "text_key", "notice", (F.col("r.place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("places"), *(F.first(c).alias(c) for c in ("label", "exact", "notice_size", "length"))
    )

    # Diagonals of one notice in one text, so a window never holds more than one text's hits.
    by_place = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.when(F.col("exact"), 0).otherwise(slack)
    merged = votes.withColumn("opens", F.when(apart, 1).otherwise(0)).withColumn("span", F.sum("opens").over(by_place))
    ends = F.transform("places", lambda at: F.col("diagonal") + at)
    merged = merged.groupBy("doc_id", "text_key", "notice", "span").agg(
        F.min(F.array_min(ends)).alias("first"),
        (F.max(F.array_max(ends) + F.col("length")) - 1).alias("last"),
        F.array_distinct(F.flatten(F.collect_list(F.flatten(F.transform("places", lambda at: F.sequence(at, at + F.col("length") - 1)))))).alias("held"),
        *(F.first(c).alias(c) for c in ("label", "exact", "notice_size")),
    )
    cover = F.size("held") / F.col("notice_size")
    enough = F.when(F.col("exact"), cover == 1).otherwise((cover >= least) & (F.col("last") - F.col("first") < 1.5 * F.col("notice_size")))
    return merged.where(enough).select("doc_id", "text_key", "label", "exact", "first", "last", cover.alias("cover"))


def license_notices(
    docs: DataFrame,
    phrases: tuple[Notice, ...] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score): how
    often the exact ``phrases`` occur, the first and last word where one starts (from 0, else
    null) and their labels; ``labels`` adds those of ``notices``. Labels are sorted and joined
    by commas. ``score`` is the share of its notice that the best span holds, 0 without any.
    Null and empty texts have no words and no labels. Repeated rows are all reported.
    """
    spans = notice_spans(docs, phrases + notices, id_col=id_col, text_col=text_col)
    base = F.when(F.col("exact"), F.col("first"))
    labels = [F.array_join(F.array_sort(F.collect_set(c)), ",") for c in (F.when(F.col("exact"), F.col("label")), F.col("label"))]
    found = saved(
        spans.groupBy("doc_id", "text_key").agg(
            F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
            labels[0].alias("base_labels"), labels[1].alias("labels"), F.max("cover").alias("score"),
        ),
        "license-notices",
    )
    texts = _keyed(docs, id_col, text_col).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = texts.doc_id.eqNullSafe(found.doc_id) & (texts.text_key == found.text_key)
    return texts.join(found, same, "left").select(
        texts.doc_id, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in the whole table of documents."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
