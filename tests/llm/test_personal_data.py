"""Personal data against plain regular expressions; all addresses and numbers are made up for the test."""

import hashlib
import re

from lakeshore.llm.personal_data import document_personal_data, personal_data, personal_data_masked

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    spans = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m.group())
    ]
    return ",".join(s for *_, s in sorted(spans))


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        want = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (row, want)
        counts = [sum(s.startswith(kind) for s in want.split(",")) for kind in PATTERNS]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts


def test_matches_patterns_on_awkward_texts(spark):
    parts = [
        "é😀 a.b@c.d", "x@y.z@q.r", "a@b.cx_@d.e", "@.@", "a@b", "1.2.3.4.5.6.7.8", "300.1.2.3.4", "0255.1.1.1", "1.2.3",
        "99999999999999999999999999999999999999999999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111-1", "4111  1111",
        "41111111111111111111111", "+1 (555) 010-9999 2", "+1 555", "+12345678901234567", "1 +49.30.123456-78.", "12", "00000000000000",
    ]
    texts = dict(enumerate([*parts, " ".join(parts), "".join(parts), None, "", "a" * 9_000 + "@", "1" * 5_000, "7 " * 40_000, "a@b" + ".c" * 200_000]))
    df = spark.createDataFrame([(k, t, "x", None) for k, t in texts.items()], "doc_id long, text string, kind string, spans string")
    check(personal_data(df).collect(), texts)
    assert personal_data(df.limit(0)).collect() == []


def test_terms_that_reveal_an_address_are_masked(spark):
    rows = [(k, f"note {w} asks Quixotal about it: zed@example.org wrote {w} again", 1) for k, w in enumerate("oak elm fir ash".split())]
    rows += [(10, "They say quixotal left, and that was all", 1), (11, "plain note about it again", 1), (11, "plain note about it again", 1)]
    rows += [(20 + k, "note about it: again it asks, wrote", None) for k in range(9)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    told = {r.doc_id: r.spans for r in personal_data(df).collect()}
    assert told[10] == "term:9:17" and told[11] == "" and told[0] == "term:14:22,email:33:48"
    clean = personal_data_masked(df)
    assert clean.columns == df.columns and clean.count() == len(rows)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[10] == "They say <term> left, and that was all" and texts[None] is None
    assert texts[0] == "note oak asks <term> about it: <email> wrote oak again"


def test_matches_patterns_on_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        check(document_personal_data(spark, folder).collect(), dict(map(tuple, docs)))
