"""Sparse statistic maps built from leaderboard entry lists, as column expressions.

A statistics entry list holds ``struct<name, value>`` items in the source's
order. The sparse map keeps the entries with a positive value; when a stat name
repeats among those, the last one in list order wins. Keys are kept exactly
(case and spaces matter) and values keep 64 bits. An empty or all-unranked
list gives an empty map, never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_null_value(entries: Column, value_field: str) -> Column:
    """True when the list is null or holds a null entry, name or value.

    Such a list cannot be reduced to a map: comparing a missing value fails.
    """
    return entries.isNull() | F.exists(
        entries, lambda e: e.isNull() | e["name"].isNull() | e[value_field].isNull())


def add_positive_entries(df: DataFrame, entries: str, value_field: str, out: str) -> DataFrame:
    """Add ``out``: the entries with a positive value, keeping only the last of
    each repeated name, in list order.

    Few lists repeat a name, and only those are searched for repeats. There, an
    entry is the last of its name when its position equals the list size minus
    the name's first position in the reversed name list.
    """
    kept = f"_{out}_kept"
    staged = df.withColumn(kept, F.filter(F.col(entries), lambda e: (e[value_field] > 0) & e["name"].isNotNull()))
    names = F.col(kept)["name"]
    last = F.filter(F.col(kept), lambda e, i: (F.size(F.col(kept)) - F.array_position(F.reverse(names), e["name"])) == i)
    unique = F.size(F.array_distinct(names)) == F.size(names)
    return staged.withColumn(out, F.when(unique, F.col(kept)).otherwise(last)).drop(kept)


def entries_to_map(entries: Column, value_field: str) -> Column:
    """Name-to-value map of entries whose names are already unique."""
    return F.map_from_arrays(entries["name"], entries[value_field].cast("array<bigint>"))


def add_positive_map(df: DataFrame, entries: str, value_field: str, out: str) -> DataFrame:
    """Add ``out``: the sparse map of the positive entries, the last repeated name winning."""
    tmp = f"_{out}_entries"
    return (add_positive_entries(df, entries, value_field, tmp)
            .withColumn(out, entries_to_map(F.col(tmp), value_field)).drop(tmp))
