"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id in reach) for every id in the links ``a, b``.

    Alternates two steps until nothing changes: larger neighbours of an id are linked to
    its smallest neighbour, then smaller ones.  Every round about halves the distances.
    Smallest neighbours come from partial aggregation, and the joins may be split where
    one id has very many links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        wide = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(links.select("a", "b")
                      .join(least.withColumnRenamed("least", "l"), "a").where("l = b").select("a", "b")).distinct(), "links")
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*").where("a <> b")
        links = stored(narrow.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
