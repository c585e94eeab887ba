"""Quality scores on held-out labels and odd rows."""

from lakeshore.llm.quality import document_quality, learned, quality_scores


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    told = document_quality(spark, folder)
    rows = told.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    better = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    print("area", better, "accuracy", right)
    assert better > 0.95 and right > 0.93


def test_odd_rows(spark):
    rows = [(k, ("fine words in a row " if k % 2 else "## $$ ## ") * 9, k % 2) for k in range(200)]
    network = learned(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    odd = [(1, None), (2, ""), (3, "## $$ ## " * 40_000), (4, "fine words in a row " * 9), (4, "fine words in a row " * 9), (None, "é")]
    df = spark.createDataFrame([(*r, "x") for r in odd], "doc_id long, text string, score string")
    scores = [(r.doc_id, r.score) for r in quality_scores(df, network).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for _, s in scores)
    assert dict(scores)[3] < 0.3 < dict(scores)[4] and dict(scores)[1] == dict(scores)[2]
    assert quality_scores(df.limit(0), network).collect() == []
    assert {r.score for r in quality_scores(df, learned(df.selectExpr("doc_id", "text", "1 quality").limit(0))).collect()} == {0.5}
