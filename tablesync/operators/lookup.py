"""Select the rows whose key is, or is not, in a set of keys, without shuffling all rows.

A bitmap of hashed keys is broadcast first.  A row whose bit is not set cannot
have a listed key; only the others are shuffled and compared exactly.  The
bitmap has at most ``PLACES`` rows however many keys there are, and it only
saves work: the more keys there are, the more rows are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of 64 bits in a full bitmap.
PLACES = 1 << 19


def _place_and_bit(key: tuple[str, ...]) -> tuple[Column, Column]:
    h = F.xxhash64(*key)
    return h.bitwiseAND(F.lit(PLACES - 1)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(h, 32).bitwiseAND(F.lit(63)).cast("int"))


def split(rows: DataFrame, keys: DataFrame, key: tuple[str, ...], nulls_match: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``keys``, and those whose key is not.

    A key with a missing part is not among them, unless ``nulls_match``.
    """
    types = {f.name: f.dataType for f in rows.select(*key).schema}
    place, bit = _place_and_bit(key)
    bitmap = keys.select(*[F.col(c).cast(types[c]).alias(c) for c in key]).select(
        place.alias("_place"), bit.alias("_bit")).groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumns({"_place": place, "_bit": bit}).join(F.broadcast(bitmap), "_place", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    if not nulls_match:
        hit = reduce(lambda a, c: a & F.col(c).isNotNull(), key, hit)
    return marked.where(hit).select(*rows.columns), marked.where(~hit).select(*rows.columns)


def rows_with(rows: DataFrame, keys: DataFrame, key: tuple[str, ...], few_keys: bool = False) -> DataFrame:
    """All rows whose key is listed in ``keys``; with ``few_keys`` these are known to fit a broadcast."""
    if few_keys:
        return rows.join(F.broadcast(keys.select(*key)), list(key), "left_semi").select(*rows.columns)
    return split(rows, keys, key)[0].join(keys.select(*key), list(key), "left_semi").select(*rows.columns)


def rows_without(rows: DataFrame, keys: DataFrame, key: tuple[str, ...], few_keys: bool = False) -> DataFrame:
    """All rows whose key is not listed in ``keys``; with ``few_keys`` these are known to fit a broadcast."""
    if few_keys:
        return rows.join(F.broadcast(keys.select(*key)), list(key), "left_anti").select(*rows.columns)
    others, strays = parts_without(rows, keys, key)
    return others.unionByName(strays)


def parts_without(rows: DataFrame, keys: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """All rows whose key is not listed in ``keys``, in two parts: those that were not shuffled, and the rest."""
    perhaps, others = split(rows, keys, key)
    # Most of these rows have a listed key; only the few that share a bit with one are needed whole.
    strays = perhaps.select(*key).distinct().join(keys.select(*key), list(key), "left_anti")
    return others, rows_with(perhaps, strays, key)
