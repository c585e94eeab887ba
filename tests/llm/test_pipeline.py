"""What the whole pipeline keeps, drops and packs. The added documents are made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_planted_documents(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    english = docs.where("lang = 'en' and text is not null").orderBy(F.length("text").desc(), "doc_id").select("doc_id", "text").limit(20).collect()
    words = [w for row in english for w in row.text.split()]
    draw = random.Random(4)

    def fresh(n):
        return " ".join(draw.choices(words, k=n))

    item = max((r.text for r in benchmark.select("text").collect() if r.text), key=len)
    base = fresh(300)
    edited = base.split()
    edited[150] = "edited"
    planted = {
        900_001: base,
        900_002: base,
        900_003: " ".join(edited),
        900_004: f"{fresh(150)} {item} {fresh(150)}",
        900_005: f"{fresh(200)} write to someone@example.org today",
        900_006: fresh(5_000),
        900_007: None,
        900_008: "12 34 !!",
    }
    pattern = docs.where(F.col("doc_id") == english[0].doc_id).limit(1).drop("doc_id", "text")
    added = spark.createDataFrame(list(planted.items()), "doc_id long, text string").crossJoin(pattern)
    added = added.withColumn("n_chars", F.length("text")).select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])
    docs.union(added).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert kept & planted.keys() == {900_001, 900_005, 900_006}

    length = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == length.get(r.doc_id, 0)
        length[r.doc_id] = r.start + r.length
    assert length[900_006] > 1024
    end = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 1024
