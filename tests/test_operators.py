"""Operators on small hand-made rows, including nulls, repeats and awkward text.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.functions import calendar, text
from lakeshore.operators import graph, rollup, sequence
from lakeshore.operators.upsert import merge_latest, read_current
from lakeshore.plans import admissions


def test_strip_and_title_follow_python(spark):
    values = ["ac/dc", "  hello wORLD ", None, "o'neil-smith 3rd", "\t\n", "ÉCOLE d'été", "x "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(text.strip_text("s").alias("a"), text.title_text("s").alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == (None if v is None else v.strip())
        assert r.b == (None if v is None else v.title())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab C\t .-'éß1", max_size=12), min_size=1, max_size=8))
def test_strip_matches_python_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.a for r in df.select(text.strip_text("s").alias("a")).collect()]
    assert got == [v.strip() for v in values]


def test_whole_number_text(spark):
    rows = [("12.0",), ("-1.0",), ("0.0",), ("1000001.0",), ("12.5",), ("abc",), (None,), ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(text.whole_number_text_to_long("s").alias("v")).collect()]
    assert got == [12, -1, 0, 1000001, None, None, None, None]


def test_intake_calendar(spark):
    names = ["OCT-2016", "ENE-2017", " oct-2018 ", "OCT2016", "Oct-16", "TBD", "", "SEPT-2019", "DIC-2020", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(
        calendar.intake_date("n").alias("d"), calendar.academic_year(calendar.intake_date("n")).alias("y")
    ).collect()
    assert [r.d for r in got] == [
        dt.date(2016, 10, 1), dt.date(2017, 1, 1), dt.date(2018, 10, 1), None, None, None, None, None, dt.date(2020, 12, 1), None
    ]
    assert [r.y for r in got][:3] == ["2016/2017", "2016/2017", "2018/2019"]


def _days(ranges):
    out = set()
    for s, e in ranges:
        d = s
        while d < e:
            out.add(d)
            d += dt.timedelta(days=1)
    return out


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(1, 30), st.sampled_from(["a", "b"])),
        min_size=1,
        max_size=25,
    )
)
def test_merge_intervals_covers_the_same_days(spark, raw):
    base = dt.date(2020, 1, 1)
    rows = [(k, base + dt.timedelta(days=s), base + dt.timedelta(days=s + n)) for s, n, k in raw]
    df = spark.createDataFrame(rows, "k string, s date, e date")
    segs = sequence.merge_intervals(df, "k", "s", "e").collect()
    for key in {r[0] for r in rows}:
        mine = sorted((r.seg_start, r.seg_end) for r in segs if r.k == key)
        assert _days(mine) == _days([(s, e) for k, s, e in rows if k == key])
        for (s1, e1), (s2, e2) in zip(mine, mine[1:]):
            assert e1 < s2


@pytest.mark.parametrize("buckets", [1, 5, 40])
def test_large_groups_are_numbered_across_buckets(spark, buckets):
    rows = [("g1", i) for i in range(50)] + [("g2", i) for i in range(7)] + [(None, 3), (None, 1)] + [("g3", 4)] * 30
    df = spark.createDataFrame(rows, "g string, v int")
    out = sequence.number_in_large_groups(df, ["g"], ["v"], "n", buckets=buckets)
    assert dict(out.dtypes)["n"] == "int"
    got = sorted((r.g or "", r.v, r.n) for r in out.collect())
    want = []
    for g in {r[0] for r in rows}:
        want += [(g or "", v, i) for i, v in enumerate(sorted(v for k, v in rows if k == g), 1)]
    assert got == sorted(want)


def test_global_row_number_pages_cover_each_row_once(spark):
    rows = [(i % 7, i) for i in range(200)] + [(3, 5)] * 3 + [(None, 1)]
    df = spark.createDataFrame(rows, "a int, b int")
    full = sequence.global_row_number(df, ["a", "b"], "n", buckets=5).collect()
    assert sorted(r.n for r in full) == list(range(1, len(rows) + 1))
    ordered = sorted(full, key=lambda r: r.n)
    keys = [((r.a is not None), r.a if r.a is not None else 0, r.b) for r in ordered]
    assert keys == sorted(keys)
    page = sequence.global_row_number(df, ["a", "b"], "n", first=11, last=20, buckets=5).collect()
    assert sorted(r.n for r in page) == list(range(11, 21))


def test_connected_components_follow_chains(spark):
    members = spark.createDataFrame(
        [("c1", "e:x"), ("c2", "e:x"), ("c2", "p:1"), ("c3", "p:1"), ("c4", "e:y"), ("c5", None)],
        "n string, a string",
    )
    got = {r.n: r.component for r in graph.connected_components(members, "n", "a").collect()}
    assert got == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c4"}


def test_follow_links_with_cycles(spark):
    rows = [("a", "b"), ("b", "c"), ("c", None), ("d", "d"), ("e", "zz"), ("f", "g"), ("g", "h"), ("h", "g"), ("i", "f")]
    df = spark.createDataFrame(rows, "id string, core string")
    got = {r.id: (r.root_id, r.hops) for r in graph.follow_links(df, "id", "core").collect()}
    assert got == {
        "a": ("c", 2), "b": ("c", 1), "c": ("c", 0), "d": ("d", 0), "e": ("e", 0),
        "f": ("g", 1), "g": ("g", 0), "h": ("g", 1), "i": ("g", 2),
    }


def test_key_set_membership_counts_null(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",)], "k string")
    b = spark.createDataFrame([(None,), ("y",), ("z",)], "k string")
    got = sorted(
        (r.k or "", r.in_a, r.in_b) for r in rollup.key_set_membership(a, b, "k").collect()
    )
    assert got == [("", True, True), ("x", True, False), ("y", True, True), ("z", False, True)]


def test_merge_latest_is_idempotent_and_order_free(spark, tmp_path):
    schema = "k string, v int, ts timestamp"
    t0 = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([("a", 1, t0), ("b", 1, t0)], schema)
    new = spark.createDataFrame([("a", 2, t0 + dt.timedelta(days=1)), ("c", 1, t0)], schema)
    table = str(tmp_path / "current")
    for batch in [new, old, new, old]:
        merge_latest(batch, table, ["k"], "ts")
    got = sorted((r.k, r.v) for r in read_current(spark, table).collect())
    assert got == [("a", 2), ("b", 1), ("c", 1)]


def test_top_n_pivot_fills_missing_slots(spark):
    df = spark.createDataFrame([("x", "n1", 5), ("x", "n2", 9), ("y", "m", 1)], "k string, name string, amt int")
    out = rollup.top_n_pivot(df, "k", [F.col("amt").desc()], 3, {"name": "name_{k}"})
    got = {r.k: (r.name_1, r.name_2, r.name_3) for r in out.collect()}
    assert got == {"x": ("n2", "n1", None), "y": ("m", None, None)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abZ éÉ'/-1_\tçÑ", max_size=14), min_size=1, max_size=8))
def test_title_matches_python_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.a for r in df.select(text.title_text("s").alias("a")).collect()]
    assert got == [v.title() for v in values]


@pytest.mark.parametrize("buckets", [1, 3, 40])
def test_neighbours_across_buckets(spark, buckets):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 3, "y"), ("b", 5, "z"), (None, 1, "n"), (None, 2, "m")]
    rows += [("c", i, f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, t int, v string")
    out = sequence.with_neighbours(df, ["g"], ["t"], {"before": "v"}, {"after": "v", "when": "t"}, seq="n", buckets=buckets)
    assert out.columns == ["g", "t", "v", "n", "before", "after", "when"]
    values = {(g, t): v for g, t, v in rows}
    first = {"a": 1, "b": 5, None: 1, "c": 0}
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n == r.t - first[r.g] + 1
        assert r.before == values.get((r.g, r.t - 1)) and r.after == values.get((r.g, r.t + 1))
        assert r.when == (r.t + 1 if (r.g, r.t + 1) in values else None)


def test_connected_components_long_chain(spark):
    # A made-up chain of 300 nodes, each sharing one attribute with the next, in shuffled order.
    import random

    pairs = [(f"n{i:04d}", f"a{i}") for i in range(300)] + [(f"n{i + 1:04d}", f"a{i}") for i in range(299)]
    random.Random(5).shuffle(pairs)
    members = spark.createDataFrame(pairs, "n string, a string")
    got = {r.component for r in graph.connected_components(members, "n", "a").collect()}
    assert got == {"n0000"}


def test_pages_match_first_rows(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)] + [(None, 7)], "a int, b int")
    top = {r.pos: (r.a, r.b) for r in sequence.first_rows(df, ["a", "b"], 120, "pos").collect()}
    page = {r.pos: (r.a, r.b) for r in sequence.global_row_number(df, ["a", "b"], "pos", first=101, last=120).collect()}
    assert top[1] == (None, 7) and page == {pos: top[pos] for pos in range(101, 121)}


def test_long_chains_and_cycles_are_followed(spark):
    # Made-up links: a chain of 40, and a tail of 5 smaller keys that runs into a cycle of 7.
    chain = [(i, i + 1) for i in range(100, 140)] + [(140, None)]
    cycle = [(i, i + 1) for i in range(1, 6)] + [(i, 200 + (i - 199) % 7) for i in range(200, 207)]
    cycle = [(a, 203 if a == 5 else b) for a, b in cycle]
    df = spark.createDataFrame(chain + cycle, "id int, core int")
    got = {r.id: (r.root_id, r.hops) for r in graph.follow_links(df, "id", "core").collect()}
    assert {i: got[i] for i in range(100, 141)} == {i: (140, 140 - i) for i in range(100, 141)}
    assert {i: got[i] for i in range(200, 207)} == {i: (200, (207 - i) % 7) for i in range(200, 207)}
    assert {i: got[i] for i in range(1, 6)} == {i: (200, 5 - i + 1 + 4) for i in range(1, 6)}


def test_a_hot_attribute_is_split(spark):
    # Made-up rows: one contact owns a third of all opportunities.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    contacts = spark.range(3000).selectExpr(
        "cast(id as string) contactid", "timestamp'2024-01-01' modifiedon", "0 statecode",
        "1 ie_initialcontactcategory", "'web' ie_initialcontact",
    )
    opportunities = spark.range(0, 60000, 1, 8).selectExpr(
        "uuid() opportunityid", "cast(if(id % 3 = 0, 7, id % 3000) as string) contactid", "timestamp'2024-01-01' modifiedon",
        "timestamp'2024-01-01' createdon", "'p' ie_programid", "'o' ie_offeringname", "1 statuscode", "0 statecode",
        "date'2024-01-01' ie_startdate", "date'2024-01-01' ie_enddate", "date'2024-01-01' ie_onlineapplicationdate",
        "1 ie_onlineapplicationprogress", "1 ie_initialcontactcategory", "'web' ie_initialcontact",
    )
    labels = spark.createDataFrame(
        [("opportunity", "statuscode", 1033, 1, "Open")],
        "objecttypecode string, attributename string, langid int, attributevalue int, value string",
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        mart = admissions.opportunity_mart(opportunities, contacts, labels)
        assert len(mart.collect()) == 60000
        assert "skew=true" in mart._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
