"""Mix of document sources by weight, chosen by hash thresholds instead of sorting.

Each source gets a share of the wanted total by its weight, but at most ``repeats``
times its own words; what it can't use is shared again by weight.  A source then gives
all its documents a whole number of times, plus those documents once more whose hash lies
below a threshold.  The threshold comes from histograms of words by source and hash
bucket: the bucket in which the budget is reached is split again, until it holds a
single hash value.  Every row is only counted and filtered, never sorted.

The hash depends on the id alone, so reruns agree.  Null texts have no words, a null
source is a source of its own, and rows that repeat an id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BITS, LEVELS = 10, 4


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col), 64 - BITS * LEVELS).alias("hash"),
    )


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources take the weights in order of their names, null last.  Ordered by how soon a
    source is used up, the level at which all later ones can still pay is the common
    price of a unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most"))
        .drop("weight", "most", "level")
    )


def hash_thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole ``rounds`` of all documents and the ``threshold`` below which a hash counts once more."""
    bounds = (
        targets.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long"))
    )
    kept = ["source", "source_size", "target", "rounds"]
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bounds = stored(bounds, "mix-bounds")
        bucket = F.shiftright("m.hash", shift)
        inside = measured.alias("m").join(
            bounds.alias("b"), F.col("m.source").eqNullSafe(F.col("b.source")) & (F.shiftright("m.hash", shift + BITS) == F.col("b.bucket"))
        ).where("m.size > 0")
        sums = inside.groupBy(*(F.col(f"b.{c}") for c in kept), "b.budget", bucket.alias("bucket")).agg(F.sum("m.size").alias("words"))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        bounds = (
            sums.withColumn("up_to", up_to).where("up_to > budget")
            .groupBy(*kept).agg(F.min_by(F.struct("bucket", "words", (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget")), "bucket").alias("at"))
            .select(*kept, "at.*")
        )
    nearest = F.col("bucket") + F.when(F.col("budget") * 2 > F.col("words"), 1).otherwise(0)
    return stored(bounds.select(*kept, nearest.alias("threshold")), "mix-thresholds")


def mix_plan(measured: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    return hash_thresholds(measured, stored(source_targets(sources, weights, share, repeats), "mix-targets"))


def _with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    joined = measured.alias("m").join(plan.alias("p"), F.col("m.source").eqNullSafe(F.col("p.source")), "left")
    return joined.select(
        "m.*", F.coalesce("p.source_size", F.lit(0)).alias("source_size"), F.coalesce("p.target", F.lit(0.0)).alias("target"),
        F.coalesce(F.col("p.rounds") + (F.col("m.hash") < F.col("p.threshold")).cast("long"), F.lit(0)).alias("copies"),
    )


def mix_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` in words, ``taken`` with repeats."""
    measured = stored(_measured(docs, id_col, text_col, source_col), "mix-sizes")
    return _with_copies(measured, mix_plan(measured, weights, share, repeats)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, all columns kept.  Documents without words are left out."""
    plan = mix_plan(stored(_measured(docs, id_col, text_col, source_col), "mix-sizes"), weights, share, repeats)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(source_col).alias("source"),
                       F.shiftrightunsigned(F.xxhash64(id_col), 64 - BITS * LEVELS).alias("hash"), F.rlike(F.col(text_col), F.lit(WORD)).alias("worded"))
    taken = _with_copies(rows.where("worded"), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the weighted mix of sources takes."""
    return mix_amounts(read_table(spark, folder, "documents"))
