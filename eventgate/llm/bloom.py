"""Joins in which few rows of the large side have a partner.

A blocked Bloom filter of the small side's keys is broadcast.  It has a fixed number of
blocks, so its size is known beforehand.  Only rows that may have a partner are shuffled
for the exact join, which removes the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 16
WORDS = 4


def _place(key: Column) -> tuple[Column, list[Column]]:
    """The block of a key and one bit in each of its 64-bit words."""
    code = F.xxhash64(key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(BLOCKS)), bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """Filter over the first column of ``keys``: at most ``BLOCKS`` rows."""
    block, bits = _place(F.col(keys.columns[0]))
    words = [f"_w{i}" for i in range(WORDS)]
    return keys.select(block.alias("_block"), *(b.alias(w) for b, w in zip(bits, words))).groupBy("_block").agg(*(F.bit_or(w).alias(w) for w in words))


def flag_possible(rows: DataFrame, key: str, keys: DataFrame, flag: str = "_may") -> DataFrame:
    """Adds whether the key may be among ``keys``; it is never false for one that is."""
    block, bits = _place(F.col(key))
    hit = F.lit(True)
    for i, bit in enumerate(bits):
        hit = hit & (F.col(f"_w{i}").bitwiseAND(bit) != 0)
    flagged = rows.withColumn("_block", block).join(F.broadcast(bloom_filter(keys)), "_block", "left")
    return flagged.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_block", *(f"_w{i}" for i in range(WORDS)))


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` joined with ``few`` on a column that both have; ``how`` is left or inner."""
    flagged = flag_possible(rows, key, few.select(key))
    joined = flagged.where("_may").drop("_may").join(few, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(flagged.where("NOT _may").drop("_may"), allowMissingColumns=True)
