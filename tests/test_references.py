"""Links between tables, on rows made up for the test."""

from lakeshore.plans.references import Reference, orphan_references


def test_every_link_keeps_its_row(spark):
    people = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    notes = spark.createDataFrame([("a", "b"), ("x", None), ("x", "a"), ("y", "a"), (None, "a")], "person string, author string")
    accounts = spark.createDataFrame([("bsc", "1"), (None, "2"), ("uni", "3")], "company string, number string")
    lines = spark.createDataFrame(
        [("bsc", "1"), ("BSC", "1"), ("uni", "1"), (None, "2"), (None, "2"), ("uni", None)] + [("bsc", "9")] * 500, "company string, account string"
    )
    tables = {"people": people, "notes": notes, "accounts": accounts, "lines": lines, "none": notes.limit(0)}
    links = [
        Reference("notes", "person", "people", "id"),
        Reference("notes", "author", "people", "id"),
        Reference("people", "id", "people", "id"),
        Reference("none", "person", "people", "id"),
        Reference("lines", "account", "accounts", "number", within=("company",)),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in orphan_references(tables, links).collect()}
    assert got == {
        ("notes", "person", "people"): (5, 1, 3, 2),
        ("notes", "author", "people"): (5, 1, 0, 0),
        ("people", "id", "people"): (4, 1, 0, 0),
        ("none", "person", "people"): (0, 0, 0, 0),
        ("lines", "account", "accounts"): (506, 1, 504, 4),
    }
