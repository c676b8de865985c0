"""Exact duplicates of documents, with frequent texts settled before the shuffle.

Texts are equal when they are identical after white space is removed.  Every row is
reduced to the SHA-256 digest of that text.  A Misra-Gries summary with ``counters``
entries finds the digests that many rows share.  Their exact winners are computed with
partial aggregation and broadcast, so their copies never meet in one task.  No digest
that is left has more than ``2 / counters`` of the rows, and those are shuffled as usual.

Of equal texts the longest original stays, then the smallest id.  A null text counts as
an empty one.  A null id counts as larger than every other id.  Rows that repeat an id
and its text share one verdict; `drop_exact_copies` keeps one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.storage import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTERS = 1024

EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       text_sha256
FROM t
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def _length(text: Column) -> Column:
    return F.coalesce(F.char_length(text), F.lit(0)).cast("long")


def frequent_items(batches: Iterator[pd.DataFrame], column: str, counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition: at most ``counters`` values with lower bounds of their counts."""
    counts: dict = {}
    for batch in batches:
        for value, n in batch[column].value_counts().items():
            counts[value] = counts.get(value, 0) + n
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = {value: n - cut for value, n in counts.items() if n > cut}
    yield pd.DataFrame({column: list(counts), "at_least": pd.Series(list(counts.values()), dtype="int64")})


def _frequent_winners(rows: DataFrame, counters: int) -> DataFrame:
    """Winner and size of each frequent digest: ``counters`` + 1 rows at most, as the lower bounds sum to the row count."""
    least = rows.count() / (counters + 1)
    frequent = (
        rows.select("digest")
        .mapInPandas(lambda it: frequent_items(it, "digest", counters), "digest binary, at_least long")
        .groupBy("digest").agg(F.sum("at_least").alias("at_least"))
        .where(F.col("at_least") >= least).where("at_least > 1").select("digest")
    )
    winners = (
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    )
    return rows.sparkSession.createDataFrame(winners.collect(), winners.schema)


def _ranked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rank = F.struct((-_length(F.col(text_col))).alias("shorter"), F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    return docs.select(rank.alias("rank"), _digest(F.col(text_col)).alias("digest"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = stored(_ranked(docs, id_col, text_col), "digests")
    winners = _frequent_winners(rows, counters)
    seen = rows.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (
        seen.where("best IS NULL")
        .withColumn("best", F.min("rank").over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return seen.where("best IS NOT NULL").unionByName(rest).select(
        F.col("rank.id").alias("doc_id"),
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("rank.id").eqNullSafe(F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The documents without exact copies, all columns kept."""
    winners = _frequent_winners(stored(_ranked(docs, id_col, text_col), "digests"), counters)
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        _digest(F.col(text_col)).alias("digest"), (-_length(F.col(text_col))).alias("shorter"), F.col(id_col).alias("id"),
    )
    left = row.join(F.broadcast(winners), "digest", "left").where("best IS NULL OR best.id <=> id")
    first = Window.partitionBy("digest").orderBy("shorter", F.col("id").asc_nulls_last())
    return left.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("row.*")


def exact_copies(spark, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts in ``documents``."""
    return exact_groups(read_table(spark, folder, "documents"))
