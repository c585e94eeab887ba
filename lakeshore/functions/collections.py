"""List, set, map and slicing expressions with Python's semantics, as native Spark functions.

Spark's own functions differ from Python's list and string operations in ways that
matter for correct results: ``array_remove`` removes every match where ``list.remove``
removes the first, ``arrays_zip`` pads where ``zip`` truncates, a bad index raises under
ANSI mode, and ``substring`` counts from 1. These helpers state the Python meaning
explicitly; all of them stay inside Spark's expression engine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.columns import col_of


# ---------------------------------------------------------------------------------------
# Text slices and searches


def py_slice(c: Column | str, start: int | None = None, stop: int | None = None) -> Column:
    """``s[start:stop]`` with 0-based, end-exclusive and negative bounds."""
    s = col_of(c)
    n = F.length(s)

    def bound(b: int | None, default: Column) -> Column:
        if b is None:
            return default
        if b >= 0:
            return F.least(F.lit(b), n)
        return F.greatest(n + F.lit(b), F.lit(0))

    lo, hi = bound(start, F.lit(0)), bound(stop, n)
    return F.substring(s, lo + 1, F.greatest(hi - lo, F.lit(0)))


def find(c: Column | str, needle: str) -> Column:
    """``s.find(needle)``: 0-based index of the first occurrence, -1 when absent."""
    return (F.instr(col_of(c), needle) - 1).cast("int")


def split_fields(c: Column | str, sep: str) -> Column:
    """``s.split(sep)`` for a literal separator (regex characters are escaped)."""
    return F.split(col_of(c), re.escape(sep))


# ---------------------------------------------------------------------------------------
# Lists


def remove_at(arr: Column | str, index: int | Column) -> Column:
    """The list without its element at 0-based ``index`` (unchanged when out of range)."""
    i = F.lit(index) if isinstance(index, int) else index
    return F.filter(col_of(arr), lambda x, j: j != i)


def remove_first(arr: Column | str, value) -> Column:
    """``list.remove(value)`` without the error: only the first equal element goes."""
    a = col_of(arr)
    pos = F.array_position(a, value)
    return F.filter(a, lambda x, j: (j + 1) != pos)


def replace_at(arr: Column | str, index: int, value) -> Column:
    """The list with the element at 0-based ``index`` replaced."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.transform(col_of(arr), lambda x, j: F.when(j == index, v).otherwise(x))


def extend(arr: Column | str, other: Column | str) -> Column:
    """``list + other``."""
    return F.concat(col_of(arr), col_of(other))


def zip_lists(a: Column | str, b: Column | str) -> Column:
    """``zip(a, b)``: pairs up to the shorter list (``arrays_zip`` would pad with nulls)."""
    x, y = col_of(a), col_of(b)
    n = F.least(F.size(x), F.size(y))
    return F.arrays_zip(F.slice(x, 1, n), F.slice(y, 1, n))


def enumerate_list(arr: Column | str) -> Column:
    """``list(enumerate(arr))`` as an array of (index, value) structs."""
    return F.transform(col_of(arr), lambda x, j: F.struct(j.alias("index"), x.alias("value")))


def range_list(n: int | Column, f=None) -> Column:
    """``[f(i) for i in range(n)]`` (``f`` a Column function; identity by default)."""
    count = F.lit(n) if isinstance(n, int) else n
    seq = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, f) if f is not None else seq


def element_or_null(arr: Column | str, index: int) -> Column:
    """``arr[index]`` that gives null out of range instead of failing (negative counts from the end)."""
    a = col_of(arr)
    if index >= 0:
        return F.get(a, index)
    return F.get(a, F.size(a) + index)


# ---------------------------------------------------------------------------------------
# Sets


def to_set(arr: Column | str) -> Column:
    return F.array_distinct(col_of(arr))


def set_add(arr: Column | str, value) -> Column:
    v = value if isinstance(value, Column) else F.lit(value)
    return F.array_distinct(F.array_append(col_of(arr), v))


def set_discard(arr: Column | str, value) -> Column:
    return F.array_remove(F.array_distinct(col_of(arr)), value)


def set_union(a: Column | str, b: Column | str) -> Column:
    return F.array_union(col_of(a), col_of(b))


def set_intersection(a: Column | str, b: Column | str) -> Column:
    return F.array_intersect(col_of(a), col_of(b))


# ---------------------------------------------------------------------------------------
# Maps


def map_get(m: Column | str, key) -> Column:
    """``d.get(key)``: null when the key is absent."""
    k = key if isinstance(key, Column) else F.lit(key)
    return F.try_element_at(col_of(m), k)


def map_has(m: Column | str, key) -> Column:
    k = key if isinstance(key, Column) else F.lit(key)
    return F.map_contains_key(col_of(m), k)


def map_put(m: Column | str, key, value) -> Column:
    """``d[key] = value``: the old entry is filtered out first, since a repeated key fails."""
    k = key if isinstance(key, Column) else F.lit(key)
    v = value if isinstance(value, Column) else F.lit(value)
    kept = F.map_filter(col_of(m), lambda mk, mv: mk != k)
    return F.map_concat(kept, F.create_map(k, v))


def map_delete(m: Column | str, key) -> Column:
    k = key if isinstance(key, Column) else F.lit(key)
    return F.map_filter(col_of(m), lambda mk, mv: mk != k)


def map_items(m: Column | str) -> Column:
    """``list(d.items())`` as an array of (key, value) structs."""
    return F.map_entries(col_of(m))
