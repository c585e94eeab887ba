"""List, set, map and slice helpers against Python's own semantics (made-up values)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.functions import collections as C


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet="abc-é€", max_size=12), st.integers(-15, 15), st.integers(-15, 15))
def test_py_slice_matches_python(spark, s, a, b):
    df = spark.createDataFrame([(s,)], "s string")
    r = df.select(
        C.py_slice("s", a, b).alias("ab"), C.py_slice("s", None, b).alias("b"), C.py_slice("s", a).alias("a"),
        C.find("s", "-").alias("f"),
    ).first()
    assert (r.ab, r.b, r.a, r.f) == (s[a:b], s[:b], s[a:], s.find("-"))


def test_list_helpers(spark):
    df = spark.createDataFrame([(["x", "", "y", "", None], ["p", "q"])], "a array<string>, b array<string>")
    r = df.select(
        C.remove_at("a", 1).alias("ra"),
        C.remove_first("a", "").alias("rf"),
        C.replace_at("a", 0, "z").alias("rp"),
        C.extend("a", "b").alias("ex"),
        C.zip_lists("a", "b").alias("zp"),
        C.enumerate_list("b").alias("en"),
        C.range_list(3, lambda i: i * 2).alias("rg"),
        C.element_or_null("a", 9).alias("e9"),
        C.element_or_null("b", -1).alias("last"),
        C.split_fields(F.lit("a.b|c"), "|").alias("sp"),
    ).first()
    a, b = ["x", "", "y", "", None], ["p", "q"]
    first_empty = list(a)
    first_empty.remove("")
    assert r.ra == a[:1] + a[2:]
    assert r.rf == first_empty
    assert r.rp == ["z"] + a[1:]
    assert r.ex == a + b
    assert [tuple(p) for p in r.zp] == list(zip(a, b))
    assert [tuple(p) for p in r.en] == list(enumerate(b))
    assert r.rg == [i * 2 for i in range(3)]
    assert r.e9 is None and r.last == "q"
    assert r.sp == "a.b|c".split("|")


def test_set_and_map_helpers(spark):
    df = spark.createDataFrame([(["a", "b", "a"], ["b", "c"])], "s array<string>, t array<string>")
    r = df.select(
        F.array_sort(C.to_set("s")).alias("st"),
        F.array_sort(C.set_add("s", "z")).alias("ad"),
        C.set_discard("s", "a").alias("dc"),
        F.array_sort(C.set_union("s", "t")).alias("un"),
        C.set_intersection("s", "t").alias("it"),
    ).first()
    assert (r.st, r.ad, r.dc, r.un, r.it) == (["a", "b"], ["a", "b", "z"], ["b"], ["a", "b", "c"], ["b"])
    m = spark.createDataFrame([({"k1": 1, "k2": 2},)], "m map<string,int>")
    r = m.select(
        C.map_get("m", "k1").alias("g"),
        C.map_get("m", "zz").alias("miss"),
        C.map_has("m", "k2").alias("has"),
        C.map_put("m", "k1", 9).alias("put"),
        C.map_delete("m", "k2").alias("dele"),
        F.size(C.map_items("m")).alias("n"),
    ).first()
    assert (r.g, r.miss, r.has, r.put, r.dele, r.n) == (1, None, True, {"k1": 9, "k2": 2}, {"k1": 1}, 2)
