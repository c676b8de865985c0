"""Exact nearest-rank quantiles per group without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's
memory; a group holding a third of the data would not fit.  Here the rank is
found by refinement over value buckets instead: count values per (group, bucket),
find the bucket holding the wanted rank, then repeat inside that bucket with finer
buckets.  Each level is an ordinary partially aggregated ``groupBy``; windows only
run over bucket counts (at most 2^22 per group and fraction), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_LONG = -(2 ** 63)

# Buckets are the top bits of the value in unsigned order: the top 22 bits, then the
# next 21, then the value itself.
LEVEL_SHIFTS = (42, 21, 0)


def _bucket(v: Column, shift: int) -> Column:
    if shift == 0:
        # Within one prefix of the unsigned order, signed order is the same.
        return v
    return F.shiftrightunsigned(v.bitwiseXOR(F.lit(MIN_LONG)), shift)


def nearest_rank(df: DataFrame, group: list[str], value: str, fractions: list[float]) -> DataFrame:
    """Per group and fraction ``p``: the smallest ``value`` with at least ceil(p * n) rows <= it.

    ``value`` is read as bigint; nulls are not counted.  Returns ``group..., p, n, q``
    with one row per group and fraction.
    """
    v = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("bigint").alias("__v"))
    n = v.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    want = n.select(*group, "__n", F.explode(F.array(*[F.lit(float(p)) for p in fractions])).alias("p"))
    want = want.withColumn("__r", F.greatest(F.ceil(F.col("p") * F.col("__n")), F.lit(1)).cast("bigint"))
    sel = None  # per (group, p): prefix bucket of the previous level and the rank left in it
    prev = None
    for shift in LEVEL_SHIFTS:
        b = _bucket(F.col("__v"), shift).alias("__b")
        if sel is None:
            counts = v.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__c"))
            cand = counts.join(want.select(*group, "p", "__n", "__r"), group)
        else:
            prefixes = sel.select(*group, "__pre").distinct()
            rows = v.withColumn("__pre", _bucket(F.col("__v"), prev)).join(prefixes, group + ["__pre"], "left_semi")
            counts = rows.groupBy(*group, "__pre", b).agg(F.count(F.lit(1)).alias("__c"))
            cand = counts.join(sel, group + ["__pre"]).drop("__pre")
        w = Window.partitionBy(*group, "p").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = cand.withColumn("__cum", F.sum("__c").over(w))
        hit = cum.where((F.col("__cum") >= F.col("__r")) & (F.col("__cum") - F.col("__c") < F.col("__r")))
        sel = hit.select(
            *group, "p", "__n", F.col("__b").alias("__pre"),
            (F.col("__r") - (F.col("__cum") - F.col("__c"))).alias("__r"),
        )
        prev = shift
    return sel.select(*group, "p", F.col("__n").alias("n"), F.col("__pre").alias("q"))
