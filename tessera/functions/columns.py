"""Column transforms over strings, numbers, arrays and maps, all Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_palindrome(s: Column) -> Column:
    t = F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]", "")
    return t == F.reverse(t)


def third_letter(s: Column) -> Column:
    """Sort key used for ordering words by a later letter."""
    return F.substring(s, 3, 1)


def round_half_even(x: Column, digits: int = 0) -> Column:
    return F.bround(x, digits)


def row_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v) / F.size(arr)


def arg_max(arr: Column) -> Column:
    """0-based position of the first maximum."""
    return F.array_position(arr, F.array_max(arr)) - 1


def map_from_pairs_first_wins(keys: Column, values: Column) -> Column:
    """Map from parallel arrays where the first occurrence of a key wins."""
    entries = F.arrays_zip(keys.alias("k"), values.alias("v"))
    firsts = F.filter(entries, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["k"], e["v"])))


def map_lookup(m: Column, key) -> Column:
    return F.try_element_at(m, F.lit(key) if not isinstance(key, Column) else key)


def map_update_existing(m: Column, key: str, value) -> Column:
    """Replace the value of ``key`` only when it is already present."""
    return F.transform_values(m, lambda k, v: F.when(k == F.lit(key), F.lit(value)).otherwise(v))


def tally(arr: Column) -> Column:
    """Map value -> occurrences for a small array (e.g. words of one title)."""
    d = F.array_distinct(arr)
    return F.map_from_arrays(d, F.transform(d, lambda x: F.size(F.filter(arr, lambda y: y == x))))
